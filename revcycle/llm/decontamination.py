"""Find benchmark passages in a training corpus with one FM-index for each shard.

A shard is as much text as a task handles at once.  Its words become symbols:
one for each word that the benchmark uses, and a separator for everything
between.  Every 13-word window of a benchmark item is then searched backward in
the shard's index, its occurrences are located, and what they cover is merged
into spans.  The corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcycle.llm.fm_index import FMIndex
from revcycle.llm.words import PUNCTUATION, slices, split_words

#: Words in a window; a shorter item is one window.
WINDOW = 13
#: Benchmark text searched in one pass over the corpus.  About three times as much is sent to each task.
PHRASE_BYTES = 4 << 20


class Phrases:
    """The windows of some benchmark items, as symbols, by length."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), PUNCTUATION, lower=True)
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
        self.words = symbols.astype(np.int32) + 1
        self.bits = len(self.vocabulary).bit_length()
        item, counts = words.document_of(), words.counts
        self.groups = []
        for length in np.unique(np.minimum(counts[counts > 0], window)):
            at, _ = words.ngrams(int(length))
            at = at[(length == window) | (counts[item[at]] == length)]
            _, example, window_of = np.unique(self.windows(at, length), axis=0, return_index=True, return_inverse=True)
            order = np.argsort(window_of, kind="stable")
            first = np.searchsorted(window_of[order], np.arange(len(example) + 1))
            self.groups.append((int(length), *(a.astype(np.int32) for a in (at[example], first, item[at][order]))))

    def windows(self, starts: np.ndarray, length: int) -> np.ndarray:
        """The symbols of the windows at some words; cut where they are used, as they overlap."""
        return self.words[starts[:, None] + np.arange(length)].astype(np.int64)

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """1 and up for words of the benchmark, 0 for others."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of several ranges, and the range of each."""
    sizes = last - first
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) + (first - np.cumsum(sizes) + sizes)[owner], owner


def _occurrences(symbols: np.ndarray, offsets: np.ndarray, phrases: Phrases) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """First words of a length's occurrences, the length, and the documents and items that met."""
    known = np.flatnonzero(symbols)
    if not len(known):
        return
    starts_document = np.zeros(len(symbols) + 1, bool)
    starts_document[offsets] = True
    broken = (np.diff(known, append=-1) != 1) | starts_document[known + 1]
    place = np.arange(len(known)) + np.cumsum(broken) - broken
    text = np.zeros(len(known) + int(broken.sum()), np.int64)
    text[place] = symbols[known]
    word_at = np.zeros(len(text), np.int64)
    word_at[place] = known
    index = FMIndex(text, phrases.bits)
    for length, starts, first, items in phrases.groups:
        rows, window = _ranges(*index.search(phrases.windows(starts, length)))
        words = word_at[index.locate(rows)]
        document = np.searchsorted(offsets, words, "right") - 1
        met = np.unique(np.stack([document, window]), axis=1)
        item, pair = _ranges(first[met[1]], first[met[1] + 1])
        yield words, length, met[0][pair], items[item]


def _searcher(phrases: Phrases, text_column: str, keep: list[str]) -> Callable:
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            words = split_words(batch[text_column], PUNCTUATION, lower=True)
            symbols = phrases.symbols(words.hashes) if len(phrases.vocabulary) else np.zeros(len(words.hashes), np.int64)
            offsets = words.offsets
            edges = np.zeros(len(symbols) + 1, np.int64)
            known_spans, known_items = batch["hit_spans"], batch["item_ids"]
            owner = np.repeat(np.arange(batch.num_rows), known_spans.value_lengths().to_numpy())
            for edge, sign in (("start", 1), ("end", -1)):
                np.add.at(edges, known_spans.flatten().field(edge).to_numpy() + offsets[owner], sign)
            documents = [np.repeat(np.arange(batch.num_rows), known_items.value_lengths().to_numpy())]
            items = [known_items.flatten()]
            for starts, length, document, item in _occurrences(symbols, offsets, phrases):
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + length, -1)
                documents.append(document)
                items.append(phrases.item_ids.take(pa.array(item)))
            hit = np.cumsum(edges[:-1]) > 0
            first = np.zeros(len(hit) + 1, bool)
            first[offsets] = True
            begins = np.flatnonzero(hit & (first[:-1] | ~np.concatenate([[False], hit[:-1]])))
            ends = np.flatnonzero(hit & (first[1:] | ~np.concatenate([hit[1:], [False]]))) + 1
            owner = np.searchsorted(offsets, begins, "right") - 1
            spans = pa.StructArray.from_arrays(
                [pa.array((begins - offsets[owner]).astype(np.int32)), pa.array((ends - offsets[owner]).astype(np.int32))], ["start", "end"]
            )
            found = pa.table({"document": np.concatenate(documents), "item": pa.concat_arrays(items)})
            found = found.group_by(["document", "item"]).aggregate([]).sort_by([("document", "ascending"), ("item", "ascending")])
            rows = np.arange(batch.num_rows + 1)
            added = {
                "n_words": pa.array(words.counts),
                "hit_spans": pa.ListArray.from_arrays(np.searchsorted(owner, rows).astype(np.int32), spans),
                "item_ids": pa.ListArray.from_arrays(
                    np.searchsorted(found["document"].to_numpy(), rows).astype(np.int32), found["item"].combine_chunks()
                ),
            }
            yield pa.RecordBatch.from_pydict({name: batch[name] for name in keep if name not in added} | added)

    return search


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, window: int = WINDOW, text_column: str = "text", phrase_bytes: int = PHRASE_BYTES
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (words from and to) and ``item_ids`` to every document.

    A word is hit if any occurrence of a benchmark window covers it; spans are
    disjoint.  ``benchmark`` has ``item_id`` and ``text``.  ``keep`` names the
    columns to return besides (all if not given).  Null texts have no words, an
    empty benchmark hits nothing, items under one id count as one item, those
    without an id as one with a null id, and input columns with the added names
    are replaced.
    """
    keep = [c for c in keep or documents.columns if c not in ("n_words", "hit_spans", "item_ids")]
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // phrase_bytes))
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    found = documents.select(
        *dict.fromkeys([*keep, text_column]),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(T.ArrayType(span)).alias("hit_spans"),
        F.array().cast("array<long>").alias("item_ids"),
    )
    for number in range(passes):
        some = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).toArrow()
        columns = list(dict.fromkeys([*keep, *([text_column] if number + 1 < passes else [])]))
        fields = [*(found.schema[c] for c in columns), *found.schema.fields[-3:]]
        found = found.mapInArrow(_searcher(Phrases(some, window), text_column, columns), T.StructType(fields))
    return found


def hit_words() -> Column:
    """Number of words that benchmark windows cover."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(share: int = 20) -> Column:
    """Whether at least one word in ``share`` is covered."""
    return (hit_words() > 0) & (hit_words() * share >= F.col("n_words"))
