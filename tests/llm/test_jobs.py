"""The corpus jobs over a small folder of tables: every column against plain Python, and empty tables."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from revcycle.llm import jobs
from tests.llm import brute

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn int, role string, text string",
}


def made_up_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    words = [f"{c}{i}" for c in ("w", "É", "T") for i in range(60)]
    passage = " ".join(rng.choices(words, k=50))
    texts = [None, "", " \t", "?!", "one", "1 2"] + [" ".join(rng.choices(words, k=rng.choice([3, 40, 120]))) for _ in range(50)]
    texts += [f"{t} {passage} end{i}" for i, t in enumerate(texts[10:16])] + texts[20:26] + [texts[30].replace(" ", "\n", 3)]
    documents = [(7 * i, t, rng.choice(["en", "fr", None]), rng.choice(["web", "web", "books", None]), len(t or "")) for i, t in enumerate(texts)]
    benchmark = [(1, passage), (2, texts[12]), (3, "?"), (4, None), (10, "w1 unheard"), (5, "one")]
    pages = [(i, f"http://a/{i}", h) for i, h in enumerate([None, "", "x", "x", "é" * 50, "é" * 50, "é" * 49, "y" * 300, "y" * 300, "y" * 300])]
    return {"documents": documents, "benchmark": benchmark, "pages": pages, "labels": [(7, 1, 0), (70, 0, 1)], "conversations": [(1, 0, "user", "hi")]}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    for name, rows in made_up_tables().items():
        spark.createDataFrame(rows, TABLES[name]).coalesce(2).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def docs():
    return [row[:2] for row in made_up_tables()["documents"]]


def by_id(frame) -> dict:
    rows = frame.collect()
    found = {row[0]: tuple(row)[1:] for row in rows}
    assert len(found) == len(rows)
    return found


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_near_duplicate_documents(spark, folder, docs):
    assert by_id(jobs.near_duplicate_documents(spark, folder)) == brute.duplicate_groups(docs)


def test_repeated_passages(spark, folder, docs):
    expected = {doc: (n, gone, hashed(kept)) for doc, (n, gone, kept) in brute.without_repeats(docs, 35).items()}
    assert by_id(jobs.repeated_passages_removed(spark, folder)) == expected
    assert sum(gone > 0 for _, gone, _ in expected.values()) > 10


def test_benchmark_overlap(spark, folder, docs):
    expected = {}
    for doc, (n, hit, items) in brute.benchmark_hits(docs, made_up_tables()["benchmark"], 13).items():
        names = ",".join(sorted(map(str, items)))
        expected[doc] = (n, hit, len(items), hashed(names), hit > 0 and 20 * hit >= n)
    assert by_id(jobs.benchmark_overlap(spark, folder)) == expected


def test_document_shards(spark, folder, docs):
    found = by_id(jobs.document_shards(spark, folder))
    texts = {doc: (text or "").encode() for doc, text in docs}
    assert {doc: row[:3] for doc, row in found.items()} == {doc: (len(t) + 1, zlib.crc32(t), "bytes") for doc, t in texts.items()}
    slots, sizes = defaultdict(list), Counter()
    for size, _, _, shard, slot, grown in found.values():
        slots[shard].append(slot)
        sizes[shard] += size
        assert grown is None
    assert all(sorted(s) == list(range(len(s))) and 0 <= shard < 16 for shard, s in slots.items())
    assert max(sizes.values()) - min(sizes[s] for s in range(16)) <= max(len(t) for t in texts.values()) + 1


def test_source_mix(spark, folder, docs):
    found = by_id(jobs.source_mix(spark, folder))
    source = {doc: s for doc, _, _, s, _ in made_up_tables()["documents"]}
    size = {doc: len(brute.words(text)) for doc, text in docs}
    total, taken = Counter(), Counter()
    for doc, n in size.items():
        total[source[doc]] += n
    for doc, (n, source_size, target, used) in found.items():
        assert (n, source_size) == (size[doc], total[source[doc]]) and used <= 3 * n
        taken[source[doc], target] += used
    assert len(found) == len(size) and all(abs(used - target) <= 1 for (_, target), used in taken.items())


def test_document_languages(spark, folder, docs):
    found = by_id(jobs.document_languages(spark, folder))
    lettered = {doc for doc, text in docs if any(c.isalpha() for c in text or "")}
    assert {doc: row[0] for doc, row in found.items()} == {doc: zlib.crc32(str(doc).encode()) % 5 == 0 for doc, _ in docs}
    assert all((lang in ("en", "fr")) == (doc in lettered) and 0 <= score <= 1 for doc, (_, lang, score) in found.items())


def test_archived_pages(spark, folder):
    first, expected = {}, {}
    for page, _, html in made_up_tables()["pages"]:
        payload = (html or "").encode()
        original = first.setdefault(payload, page) if len(payload) >= 100 else page
        expected[page] = (len(payload), sha256(payload).hexdigest(), *(("response", None) if original == page else ("revisit", original)))
    assert by_id(jobs.archived_pages(spark, folder)) == expected


JOBS = [
    jobs.near_duplicate_documents, jobs.document_scores, jobs.document_shards, jobs.benchmark_overlap, jobs.source_mix, jobs.chat_texts, jobs.document_languages,
    jobs.archived_pages, jobs.repeated_passages_removed, jobs.fingerprint_groups, jobs.benchmark_search, jobs.filter_interactions,
]


def test_empty_tables_give_no_rows(spark, folder, tmp_path):
    for name, columns in TABLES.items():
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in JOBS:
        empty = job(spark, str(tmp_path))
        assert empty.count() == 0 and empty.dtypes == job(spark, folder).dtypes, job.__name__
