"""Ranked search against scoring every document for every text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from revcycle.llm import search
from tests.llm.brute import LOWER


def terms(text) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def ranking(docs, texts, best=10):
    """(text id, rank, doc id, score) of the best documents, by the formula."""
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    some, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    found = Counter()
    for text_id, text in texts:
        scored = []
        for doc, c in counted:
            m = 10 + 90 * c.total() * some // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * some + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t]
            )
            scored.append((-score, doc is None, doc or 0, doc))
        for rank, (score, _, _, doc) in enumerate(sorted(scored)[:best], 1):
            if score < 0:
                found[text_id, rank, doc, -score] += 1
    return found


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(8)
    vocabulary = [f"{c}{i}" for i in range(300) for c in ("w", "É", "Z")]
    usual = [0.5 / (i + 1) for i in range(len(vocabulary))]

    def text(n):
        return rng.choice([" ", ", ", "-"]).join(rng.choices(vocabulary, usual, k=n))

    docs = [(i, text(rng.choice([1, 5, 40, 200]))) for i in range(900)]
    docs += [(2000, None), (2001, ""), (2002, "?!"), (None, text(30)), (2003, "w1 " * 90_000)]
    docs += [(3000 + i, docs[7][1]) for i in range(300)]
    texts = [(i, text(12)) for i in range(40)] + [(90, None), (91, "..."), (92, "unheard"), (93, docs[7][1]), (94, "W1 w1"), (None, "w2 z3")]
    return docs, texts


@pytest.mark.parametrize("small_blocks", [False, True])
def test_ranking_equals_scoring_all_documents(spark, tables, small_blocks, monkeypatch):
    if small_blocks:
        monkeypatch.setattr(search, "BLOCK_ROWS", 50)
        monkeypatch.setattr(search, "BATCH_ROWS", 7)
    docs, texts = tables
    documents = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS batch").repartition(3)
    found = search.rank_documents(documents, spark.createDataFrame(texts, "item_id long, text string").coalesce(2))
    assert Counter(tuple(r) for r in found.collect()) == ranking(docs, texts)


def test_text_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([("b", "x y"), ("a", "x y"), ("c", "z")], "doc_id string, text string")
    texts = spark.createDataFrame([("q", "y")], "item_id string, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in search.rank_documents(docs, texts).orderBy("rank").collect()] == [("q", 1, "a"), ("q", 2, "b")]
    assert search.rank_documents(docs.limit(0), texts).count() == 0
    assert search.rank_documents(docs, texts.limit(0)).count() == 0
