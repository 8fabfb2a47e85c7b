"""Operators that compare texts, against plain-Python versions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from revcycle.llm import decontamination, ngram_scores
from revcycle.llm.fm_index import FMIndex
from revcycle.llm.near_duplicates import near_duplicate_groups
from revcycle.llm.repeated_passages import remove_repeated_passages
from tests.llm import brute

DOCUMENTS = "doc_id long, text string, hit_spans string"


def letters(seed: int, texts: int, length: int) -> list[tuple]:
    """Made-up texts of few different words, with empty ones, nulls and copies among them."""
    pick = random.Random(seed)
    rows = [" ".join(pick.choice("abcdeF") for _ in range(pick.randint(0, length))) for _ in range(texts)]
    rows += [None, "", " \t\n", rows[0], rows[1].upper(), "É 1 ", "x" * 5000]
    return [(i, text, "extra") for i, text in enumerate(rows)]


def table(spark, data_root, name):
    docs = spark.read.parquet(f"{data_root}/{name}/documents.parquet").select("doc_id", "text")
    return docs, [tuple(r) for r in docs.collect()]


def test_suffix_index_finds_every_occurrence():
    random_ = np.random.default_rng(1)
    for trial in range(60):
        text = np.tile(random_.integers(trial % 2, 4, 50), 1 + trial % 3)
        text[-1] = 0
        index = FMIndex(text, bits=2, sample=3)
        phrases = random_.integers(1, 4, (20, 1 + trial % 5))
        for phrase, low, high in zip(phrases, *index.search(phrases)):
            want = [i for i in range(len(text) - len(phrase) + 1) if (text[i : i + len(phrase)] == phrase).all()]
            assert sorted(index.locate(np.arange(low, high))) == want


@pytest.mark.parametrize("phrase_bytes", [1 << 20, 8])
def test_benchmark_passages(spark, phrase_bytes):
    rows = letters(1, 30, 40)
    items = [(1, "a b c d e"), (2, "b, A"), (3, None), (4, ""), (5, "b a"), (6, "f f f f f f")]
    docs, bench = spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, bench, window=4, phrase_bytes=phrase_bytes)
    assert found.columns == ["doc_id", "text", "n_words", "hit_spans", "item_ids"]
    want = brute.benchmark_hits([r[:2] for r in rows], items, 4)
    for row in found.collect():
        assert (row.n_words, sum(s.end - s.start for s in row.hit_spans), sorted(row.item_ids)) == want[row.doc_id]
    assert decontamination.find_benchmark_passages(docs, bench.limit(0)).where("size(item_ids) > 0").count() == 0
    assert decontamination.find_benchmark_passages(docs.limit(0), bench).count() == 0


@pytest.mark.parametrize("window", [1, 2, 5])
def test_repeated_passages_of_small_rows(spark, window):
    rows = letters(window, 12, 30)
    kept = remove_repeated_passages(spark.createDataFrame(rows, DOCUMENTS), window).collect()
    want = brute.without_repeats([r[:2] for r in rows], window)
    assert {r.doc_id: tuple(r)[1:] for r in kept} == want and len(kept) == len(rows)


def test_repeated_passages_of_documents(spark, data_root):
    docs, rows = table(spark, data_root, "sf0.001")
    assert {r.doc_id: tuple(r)[1:] for r in remove_repeated_passages(docs).collect()} == brute.without_repeats(rows, 35)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_an_item_without_id_leaves_large_ids_exact(spark):
    items = spark.createDataFrame([(2**53 + 1, "a b c"), (None, "a b c"), (None, "c d")], "item_id long, text string")
    found = decontamination.find_benchmark_passages(spark.createDataFrame([(1, "x A b, c d")], "doc_id long, text string"), items).first()
    assert found.item_ids == [2**53 + 1, None] and [tuple(s) for s in found.hit_spans] == [(1, 5)]


def test_near_duplicates(spark, data_root):
    docs, rows = table(spark, data_root, "sf0.01")
    assert {r.doc_id: tuple(r)[1:] for r in near_duplicate_groups(docs).collect()} == brute.duplicate_groups(rows)


def test_near_duplicates_of_small_rows(spark):
    pick = random.Random(3)
    base = [pick.choice("abcdefghijklmnop") + str(pick.randint(0, 99)) for _ in range(80)]
    edits = [" ".join(["changed" if pick.random() < 0.04 else w for w in base]) for _ in range(60)]
    rows = letters(2, 5, 6) + [(100 + i, text, None) for i, text in enumerate(edits)]
    found = near_duplicate_groups(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == brute.duplicate_groups([r[:2] for r in rows])
    assert near_duplicate_groups(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_documents_that_share_a_template_are_told_apart_by_their_own_words(spark):
    template = " ".join(f"t{i}" for i in range(300))
    own = [" ".join(f"d{d}w{i}" for i in range(100)) for d in range(150)]
    rows = [(d, f"{template} {text}", None) for d, text in enumerate(own)] + [(1000 + d, f"{template} {own[d]} more", None) for d in range(5)]
    found = near_duplicate_groups(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r.doc_id: r.component_id for r in found} == {d: d % 1000 for d, *_ in rows}


@pytest.mark.parametrize("order", [1, 2, 3])
def test_backoff_scores(spark, order, monkeypatch):
    monkeypatch.setattr(ngram_scores, "BLOCK_BYTES", 200)
    rows = letters(4, 40, 30)
    want = brute.backoff_scores([r[:2] for r in rows], order)
    found = ngram_scores.score_documents(spark.createDataFrame(rows, DOCUMENTS), order).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.n_words == want[row.doc_id][0] and row.log_score == pytest.approx(want[row.doc_id][1], rel=1e-5)
    assert ngram_scores.score_documents(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_scores_look_two_words_back_by_default(spark):
    rows = letters(5, 40, 30)
    want = brute.backoff_scores([r[:2] for r in rows], 3)
    found = ngram_scores.score_documents(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r.doc_id: r.log_score for r in found} == pytest.approx({doc: score for doc, (_, score) in want.items()}, rel=1e-5)


def test_repeated_passages_of_rows_without_or_with_equal_ids(spark):
    texts = [text for _, text, _ in letters(6, 40, 30)] + ["p q r s t u v w", "z q r s t y", "p q r s t u v w", "k l m n o", "n o"]
    ids = [None if i % 3 == 0 else i % 7 for i in range(len(texts))]
    kept = remove_repeated_passages(spark.createDataFrame([(d, t, "") for d, t in zip(ids, texts)], DOCUMENTS), 4).collect()
    want = brute.without_repeats(list(enumerate(texts)), 4)
    assert sorted(map(str, map(tuple, kept))) == sorted(str((ids[i], *row)) for i, row in want.items())
