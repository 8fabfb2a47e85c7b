"""Remove passages that occur more than once in a corpus.

A window is a run of words of fixed length; each word that a repeated window
covers goes.  Comparing all windows would shuffle the corpus several times over,
so each window is filed under its anchor: the word sequence in it with the
smallest hash.  Equal windows have equal anchors, neighbouring windows mostly
share theirs, and an anchor that occurs once settles all its windows at once.
Of the others, most belong to runs of windows that recur as a whole.  Only where
a run is unique but its anchor isn't are single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.llm.words import Words, mix, run_hashes, slices, split_words
from revcycle.session import new_workspace

#: Words in a window.
WINDOW = 35
#: Low bits of a sort key that hold a position.
_PLACE_BITS = 30
#: What tells texts apart: the document's id (0 if it has none) and a hash of the text.
_TEXT = ["id", "text_hash"]


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all windows, their hashes, and the hashes and places of their anchors."""
    length = max(1, window // 3)
    at, hashes = words.ngrams(window)
    if not len(at):
        return at, hashes, np.empty((2, 0), np.uint64)
    grams = run_hashes(words.hashes, length)
    low = np.uint64(_PLACE_BITS)
    least = (grams >> low << low) | np.arange(len(grams), dtype=np.uint64)
    width, size = window - length + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    place = np.minimum(least[at], least[at + width - size]) & np.uint64((1 << _PLACE_BITS) - 1)
    return at, hashes, np.stack([grams[place.astype(np.int64)], place])


def _runs(documents: DataFrame, window: int) -> DataFrame:
    """Runs of neighbouring windows with one anchor: their place, anchor and a hash of the windows."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"])
            at, hashes, (anchor, place) = _anchors(words, window)
            new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(place.astype(np.int64), prepend=-1) != 0))
            document = np.searchsorted(words.offsets, at[new], "right") - 1
            count = np.diff(new, append=len(at))
            content = mix(np.add.reduceat(mix(hashes), new) + count.astype(np.uint64)) if len(new) else hashes
            yield pa.RecordBatch.from_pydict({
                **{name: batch[name].take(pa.array(document)) for name in _TEXT},
                "first": pa.array((at[new] - words.offsets[document]).astype(np.int32)),
                "windows": pa.array(count.astype(np.int32)),
                "anchor": pa.array(anchor[new].view(np.int64)),
                "content": pa.array(content.view(np.int64)),
            })

    return documents.mapInArrow(cut, "id long, text_hash long, first int, windows int, anchor long, content long")


def _with_runs(documents: DataFrame, runs: DataFrame, name: str) -> DataFrame:
    """Add the runs of each text; rows that repeat a text under one id share them."""
    return documents.join(runs.groupBy(*_TEXT).agg(F.collect_set(F.struct("first", "windows")).alias(name)), _TEXT, "left")


def _places(runs: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one windows of the runs listed for each document."""
    owner = np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy())
    first = runs.flatten().field("first").to_numpy() + offsets[owner]
    return first, first + runs.flatten().field("windows").to_numpy()


def _single_windows(texts: DataFrame, window: int) -> DataFrame:
    """Every window of the runs in ``runs``: its document, place and hash."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"])
            first, upto = _places(batch["runs"], words.offsets)
            counts = upto - first
            at = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
            document = np.searchsorted(words.offsets, at, "right") - 1
            hashes = run_hashes(words.hashes, window)[at] if len(at) else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_pydict({
                **{name: batch[name].take(pa.array(document)) for name in _TEXT},
                "first": pa.array((at - words.offsets[document]).astype(np.int32)),
                "hash": pa.array(hashes.view(np.int64)),
            })

    return texts.where("runs IS NOT NULL").mapInArrow(cut, "id long, text_hash long, first int, hash long")


def repeated_runs(documents: DataFrame, window: int) -> DataFrame:
    """Text, ``first`` and ``windows`` of all windows that also start anywhere else."""
    spark = documents.sparkSession
    folder = new_workspace(spark, "passages")
    runs = _runs(documents, window)
    anchors = runs.groupBy("anchor").count().where("count > 1").select("anchor")
    runs.join(anchors, "anchor", "left_semi").write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    contents = runs.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct(*_TEXT, "first", "windows")).alias("run"))
    contents.write.parquet(f"{folder}/contents")
    contents = spark.read.parquet(f"{folder}/contents")
    whole = runs.join(contents.where("copies > 1").select("content"), "content", "left_semi")
    varied = contents.groupBy("anchor").agg(F.count("*").alias("n"), F.min("copies").alias("fewest")).where("n > 1 AND fewest = 1")
    compared = contents.join(varied, "anchor", "left_semi").select("run.*")
    texts = _with_runs(documents, compared, "runs")
    single = _single_windows(texts, window)
    again = single.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    parts = single.join(again, "hash", "left_semi").select(*_TEXT, "first", F.lit(1).alias("windows"))
    return whole.select(*_TEXT, "first", "windows").unionByName(parts)


def kept_bytes(words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of each document joined by one space: bytes and document offsets."""
    document = words.document_of()[kept]
    last = np.diff(document, append=-1) != 0
    starts, ends = words.starts[kept], words.ends[kept]
    edges = np.zeros(len(words.data) + 2, np.int8)
    edges[starts] += 1
    edges[ends + ~last] -= 1
    data = words.data.copy()
    data[ends[~last]] = 0x20
    sizes = np.bincount(document, ends - starts + ~last, len(words.offsets) - 1).astype(np.int64)
    return data[np.cumsum(edges[: len(data)], dtype=np.int8).astype(bool)], np.concatenate([[0], np.cumsum(sizes)])


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept_text`` of every document.

    Windows are judged on the input, so all copies of a passage go.  Kept words
    are joined by one space.  Null and empty texts have no words and an empty
    kept text.  Rows without an id and rows that share one are documents like any
    other.  Other columns are ignored.
    """
    number = F.col("doc_id").cast("long")
    documents = documents.select(number.alias("doc_id"), "text", F.coalesce(number, F.lit(0)).alias("id"), F.xxhash64("text").alias("text_hash"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"])
            first, upto = _places(batch["repeated"], words.offsets)
            edges = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(edges, first, 1)
            np.add.at(edges, upto + window - 1, -1)
            removed = np.cumsum(edges[:-1]) > 0
            data, offsets = kept_bytes(words, ~removed)
            text = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets), pa.py_buffer(data))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_words": pa.array(words.counts),
                "n_removed": pa.array(np.bincount(words.document_of(), removed, batch.num_rows).astype(np.int64)),
                "kept_text": text.cast(pa.string()),
            })

    repeated = _with_runs(documents, repeated_runs(documents, window), "repeated").select("doc_id", "text", "repeated")
    return repeated.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_text string")
