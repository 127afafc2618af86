"""Rearranged texts against a plain reading of the rules; all texts are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from billfold.llm import fill_in_middle
from billfold.llm.fill_in_middle import arrangement, restored

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _expected(key, text, rate=50, suffix_first=80, seed=42):
    text = text or ""
    tokens = TOKEN.findall(text)
    name = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(name[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(tokens), "plain", None, None, text
    spm = h[3] % 100 < suffix_first
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(tokens), "spm" if spm else "psm", len(prefix), len(middle), output


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(3)
    odd = [None, "", " ", "\n\t x", "a", "é", "a ", "ab<P>c d e", "< P> <P <S <M", "<", "P> <S", "\x1f\x85   x", "字" * 50, "🙂 a 🙂\r\n"]
    rows = [(i, odd[i % len(odd)]) for i in range(8 * len(odd))]
    rows += [(1000 + i, "".join(rnd.choice("aé🙂 \n<>PSM") for _ in range(rnd.randint(0, 60)))) for i in range(600)]
    rows += [(5000 + i, "word é " * 400_000) for i in range(6)] + [rows[3], (None, "no id here"), (None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("form", F.lit("own")).repartition(3).cache()


@pytest.mark.parametrize("options", [{}, {"rate": 100, "suffix_first": 30, "seed": 7}, {"rate": 0}])
def test_texts_are_rearranged_by_the_rules_and_restored(docs, options):
    form, parts = arrangement(**options)
    found = docs.select("doc_id", "text", form.alias("f"), parts.alias("a"))
    rows = found.select("*", restored("a.output", "f").alias("back")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.a.n_tokens, r.f, r.a.prefix_chars, r.a.middle_chars, r.a.output) == _expected(r.doc_id, r.text, **options)
        assert r.back == (r.text or "")
    assert {r.f for r in rows} == ({"plain"} if options.get("rate") == 0 else {"plain", "psm", "spm"})


def test_all_rows_and_columns_stay(docs):
    out = fill_in_middle.fill_in_middle(docs)
    assert out.columns == docs.columns
    assert sorted(r.text for r in out.collect()) == sorted(_expected(r.doc_id, r.text)[4] for r in docs.collect())
    assert fill_in_middle.fill_in_middle(docs.limit(0)).collect() == []


def test_digests_are_those_of_output_and_text(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for r in fill_in_middle.arranged_documents(spark, sf001).collect():
        n, form, prefix, middle, output = _expected(r.doc_id, texts[r.doc_id])
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, digest(output), digest(texts[r.doc_id] or ""))
