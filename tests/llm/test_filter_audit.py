"""The filter audit against running the filters one after another; all texts are made up for the tests."""

import random
import re
from collections import defaultdict
from itertools import permutations

import pytest

from billfold.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _failed(text):
    words = WORD.findall(text)
    return {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
    }


def _one_by_one(docs, labels):
    """Applies every order to the documents themselves; ``docs`` are (doc_id, text, lang)."""
    first = {}
    for key, text, _ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", key)
    parts = defaultdict(list)
    for key, text, lang in docs:
        fails = _failed(text or "") | {"E": first[text or ""] < key}
        parts[lang or ""].append((fails, *labels.get(key, (0, 0))))
    out = {}
    for part, rows in parts.items():
        shapley = defaultdict(int)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[0][f]]
                left = [r for r in left if not r[0][f]]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(r[0][f] for r in rows) - len(gone),
                    sum(r[0][f] and sum(r[0].values()) == 1 for r in rows), sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone),
                ]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def _audited(spark, docs, labels):
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, lang string").selectExpr("*", "'x' as part", "1 as failed", "'y' as name", "0 as toxic")
    known = spark.createDataFrame([(k, q, t) for k, (q, t) in labels.items()], "doc_id bigint, quality int, toxic int")
    rows = filter_audit.audit(filter_audit.failure_counts(frame.repartition(4), known), "ABCDE").collect()
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_every_order_equals_running_the_filters(spark):
    rnd = random.Random(4)
    words = ["a", "b\x1fc", "É", "LOUD", "Aa", "x|y", "50%"] + [f"w{i}" for i in range(400)]
    docs = []
    for i in range(300):
        pool = words[rnd.choice([0, 3, 4, 7]) : rnd.choice([8, 60, 400])]
        text = rnd.choice([" ", "\n\t", "  "]).join(rnd.choice(pool) for _ in range(rnd.choice([1, 99, 100, 130])))
        docs.append((i, rnd.choice([text, text.upper(), " " + text]), rnd.choice(["en", "fr", "", None])))
    docs += [(1000 + i, docs[rnd.randrange(300)][1], rnd.choice(["en", "fr"])) for i in range(200)]
    docs += [(-5, docs[7][1], "de"), (2000, None, "en"), (2001, "", "fr"), (2002, None, None), (2003, " ", "en")]
    labels = {k: (rnd.choice([0, 1, None]), rnd.choice([0, 1, None])) for k, _, _ in docs if rnd.random() < 0.6}
    assert _audited(spark, docs, labels) == _one_by_one(docs, labels)


@pytest.mark.parametrize("docs", [[], [(1, None, None)]])
def test_few_documents(spark, docs):
    assert _audited(spark, docs, {}) == _one_by_one(docs, {})


def test_later_rows_with_the_same_id_and_text_are_copies(spark):
    docs = [(1, "same", "en"), (1, "same", "en"), (None, "other", "en"), (3, "other", "en")]
    found = _audited(spark, docs, {})
    assert found["en", "EABCD", 1][:2] == (2, 2)


def test_registered_audit_covers_the_table(spark, sf001):
    docs = [(r.doc_id, r.text, r.lang) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = filter_audit.document_filter_audit(spark, sf001).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == _one_by_one(docs, labels)
