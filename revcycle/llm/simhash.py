"""Group documents whose SimHash fingerprints differ in a few bits.

A bit of a document's 64-bit fingerprint is set if it is set in over half of the
hashes of its four-word shingles, so similar wording gives similar fingerprints.

Links are found by multi-index hashing.  Fingerprints are cut into segments, and
each segment's table holds every fingerprint under its value there.  Two
fingerprints that differ in four bits differ in at most one bit of some segment,
so looking up the small Hamming ball around each segment value finds every
partner; whole fingerprints are compared where they meet.

Near copies of one text fill a small region densely, where pairs would grow with
the square of its size.  So all fingerprints at most two bits apart are grouped
first, by the points that lie at most one bit from both, and lookups only link
different groups.  Where a table entry is crowded all the same, points at most
two bits from both take the place of lookups: their number does not depend on
how many fingerprints lie close together.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcycle.llm.components import connected_components
from revcycle.llm.words import WHITE_SPACE, Words, slices, split_words
from revcycle.session import new_workspace

SHINGLE = 4
SEED = 42
BITS = 64
#: Fingerprints are linked if they differ in at most so many bits.
LIMIT = 4
#: Tables.  Fewer tables have longer keys and larger balls; two suit over a billion different texts.
SEGMENTS = 3
#: Fingerprints under one key from which on points take the place of lookups.
CROWDED = 4096
#: Text hashed at once; its hashes fit a processor's cache.
_HASHED_BYTES = 1 << 20


def shingle_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of four words, joined by one space, and the number of runs in each document.

    A document of fewer words, but not none, has one run of all its words.
    """
    counts, n = words.counts, SHINGLE
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    document = np.repeat(np.arange(len(counts)), runs)
    first = np.arange(len(document)) + (words.offsets[:-1] - np.cumsum(runs) + runs)[document]
    last = first + np.minimum(counts, n)[document] - 1
    ends = np.cumsum(words.ends - words.starts + 1) - 1
    spaced = np.full(len(words.data) + len(ends) + 1, 0x20, np.uint8)
    is_letter = np.zeros(len(spaced), bool)
    is_letter[: ends[-1] if len(ends) else 0] = True
    is_letter[ends] = False
    spaced[is_letter] = words.data[~WHITE_SPACE[words.data]]
    text = spaced.tobytes()
    starts = np.concatenate([[0], ends + 1])
    spans = zip(starts[first].tolist(), ends[last].tolist())
    return np.fromiter((xxhash.xxh64_intdigest(text[a:b], SEED) for a, b in spans), np.uint64, len(first)), runs


def simhash(words: Words) -> np.ndarray:
    """The fingerprint of every document; zero without words."""
    hashes, runs = shingle_hashes(words)
    some = np.flatnonzero(runs)
    prints = np.zeros(len(runs), np.uint64)
    if len(some):
        starts = (np.cumsum(runs) - runs)[some]
        for bit in np.arange(BITS, dtype=np.uint64):
            votes = np.add.reduceat((hashes >> bit & np.uint64(1)).view(np.int64), starts)
            prints[some] |= (2 * votes > runs[some]).astype(np.uint64) << bit
    return prints


def with_fingerprints(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The id and ``fingerprint``, as a signed 64-bit integer, of every document."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=_HASHED_BYTES):
            prints = simhash(split_words(batch["text"], lower=True))
            yield pa.RecordBatch.from_arrays([batch[id_column], pa.array(prints.view(np.int64))], [id_column, "fingerprint"])

    kept = documents.select(id_column, "text")
    schema = kept.select(id_column).schema.add("fingerprint", "long")
    return kept.mapInArrow(sign, schema)


def segments(count: int = SEGMENTS) -> list[tuple[int, int, int]]:
    """First bit, width and radius of each segment.

    Fingerprints within the limit cannot exceed every segment's radius, as each
    excess takes radius + 1 bits and these sum to more than the limit.
    """
    edges = [BITS * i // count for i in range(count + 1)]
    share, more = divmod(LIMIT + 1, count)
    return [(low, high - low, share + (i < more) - 1) for i, (low, high) in enumerate(zip(edges, edges[1:]))]


def ball(value: str, width: int, radius: int) -> Column:
    """All values that differ from the ``width``-bit ``value`` in at most ``radius`` bits."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in itertools.combinations(range(width), n)]
    signed = ",".join(str(mask - (1 << BITS) if mask >> BITS - 1 else mask) for mask in masks)
    return F.transform(F.split(F.lit(signed), ",").cast("array<long>"), lambda mask: F.col(value).bitwiseXOR(mask))


def _links_through_points(prints: DataFrame, radius: int) -> DataFrame:
    """Links that connect the ``root`` of all fingerprints at most ``2 * radius`` bits apart.

    Such fingerprints have a point within ``radius`` of both.  Each is linked to
    the next one around the same point; no point has more around it than a ball holds.
    """
    around = prints.select("root", F.explode(ball("fingerprint", BITS, radius)).alias("point"))
    before = F.lag("root").over(Window.partitionBy("point").orderBy("root"))
    return around.select(before.alias("a"), F.col("root").alias("b")).where("a <> b").distinct()


def _links_through_tables(grouped: DataFrame, tables: int, crowded: int) -> DataFrame:
    """Links between different groups (``root``) of fingerprints within the limit."""
    spark = grouped.sparkSession
    entries, lookups = [], []
    for number, (low, width, radius) in enumerate(segments(tables)):
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1))
        rows = grouped.select("fingerprint", "root", F.lit(number).alias("segment"), value.alias("value"))
        entries.append(rows)
        lookups.append(rows.withColumn("value", F.explode(ball("value", width, radius))))
    entries, lookups = (functools.reduce(DataFrame.unionByName, rows) for rows in (entries, lookups))
    key = ["segment", "value"]
    folder = new_workspace(spark, "simhash-tables")
    entries.groupBy(*key).agg(F.count("*").alias("n")).where(F.col("n") > crowded).select(*key).write.parquet(folder)
    full = spark.read.parquet(folder)
    found = entries.join(full, key, "left_anti").withColumnsRenamed({"fingerprint": "other", "root": "other_root"})
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= LIMIT
    links = lookups.join(found, key).where(near & (F.col("root") < F.col("other_root"))).select(F.col("root").alias("a"), F.col("other_root").alias("b"))
    close = lookups.join(full, key, "left_semi").select("fingerprint", "root").distinct()
    return links.distinct().unionByName(_links_through_points(close, LIMIT // 2))


def simhash_groups(documents: DataFrame, tables: int = SEGMENTS, crowded: int = CROWDED) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most four bits;
    ``component_id`` is the smallest id that links lead to.  Documents without
    words (null text included) have fingerprint zero and are linked like any
    other.  Ids may be of any type that sorts.  Rows may share an id; those
    without one are in groups too, and a group of only such rows has a null
    ``component_id``.  Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = new_workspace(spark, "simhash")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored(with_fingerprints(documents), "documents")
    prints = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    close = connected_components(stored(_links_through_points(prints.withColumn("root", F.col("fingerprint")), 1), "close"))
    of_print = F.col("fingerprint") == F.col("id")
    grouped = stored(prints.join(close, of_print, "left").select("fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root")), "grouped")
    wider = connected_components(stored(_links_through_tables(grouped, tables, crowded), "wider"))
    grouped = grouped.join(wider.withColumnRenamed("root", "wider"), F.col("root") == F.col("id"), "left").withColumn("root", F.coalesce("wider", "root"))
    names = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = grouped.select("fingerprint", "root").join(names, "root").select("fingerprint", "component_id")
    digits = F.lpad(F.lower(F.hex("fingerprint")), BITS // 4, "0")
    return signed.join(found, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
