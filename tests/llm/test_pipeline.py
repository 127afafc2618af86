"""The corpus pipeline on the smallest tables: every stage's decisions take effect on what it was given."""

import corpus_pipeline


def test_stages_pass_on_what_they_keep(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, sf001).checkpoint()
        sizes.append(out.count())
        assert out.join(docs, "doc_id", "left_anti").isEmpty()
        if name != "packing":
            assert out.columns == columns
            docs = out
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] == sizes[4] == sizes[5] > sizes[0] // 2
    packed = corpus_pipeline.run(spark, sf001)
    assert {"doc_id", "text", "n_tokens", "batch_id"} <= set(packed.columns)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: r.text for r in packed.collect()} == texts


def test_stages_take_empty_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).collect() == []
