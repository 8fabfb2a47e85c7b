"""Group near-duplicate documents by the words they share.

A document is the set of its five-word shingles.  Documents with equal sets are
one node.  Candidates come from MinHash tables whose keys are tensored: each
document has two small collections of hashed bands, and every pair of one band
from each is a table key, so 96 minhashes serve 256 tables of six minhashes.
Two documents can only meet in a table if they share a band in both
collections, which rules most documents out before any key is formed.  Links
are then confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcycle.llm.components import connected_components
from revcycle.llm.words import Words, mix, slices, split_words
from revcycle.session import new_workspace

SHINGLE = 5
#: Per cent of the union that the intersection must reach.
SIMILARITY = 75
#: Bands in each of the two collections, and minhashes in a band.
BANDS, BAND = 16, 3

_FACTORS = mix(np.arange(1, 2 * BANDS * BAND + 1, dtype=np.uint64)) | np.uint64(1)
#: Text handled at once while hashing; its shingles fit a processor's cache.
_HASHED_BYTES = 1 << 20


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every document, sorted, and where each document's start.

    A document with fewer words than a shingle has one shingle of all its words.
    """
    at, hashes = words.ngrams(SHINGLE)
    counts = np.maximum(0, words.counts - SHINGLE + 1)
    sets = np.split(hashes, np.cumsum(counts)[:-1]) if len(counts) else []
    for n in range(1, SHINGLE):
        short = np.flatnonzero(words.counts == n)
        if len(short):
            starts, whole = words.ngrams(n)
            for document, one in zip(short, whole[np.searchsorted(starts, words.offsets[short])]):
                sets[document] = np.array([one])
    sets = [np.unique(s) for s in sets]
    return np.concatenate([np.empty(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)]).astype(np.int64)


def _signatures(documents: DataFrame) -> DataFrame:
    """Size and 128-bit digest of every document's set, and the bands of both collections."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=_HASHED_BYTES):
            hashes, offsets = shingle_sets(split_words(batch["text"], lower=True))
            sizes = np.diff(offsets)
            some = np.flatnonzero(sizes)
            digests = np.zeros((2, batch.num_rows), np.uint64)
            bands = np.zeros((batch.num_rows, 2 * BANDS), np.uint64)
            if len(some):
                starts = offsets[some]
                digests[:, some] = [np.add.reduceat(mix(hashes ^ f), starts) for f in _FACTORS[:2]]
                least = np.stack([np.minimum.reduceat((hashes ^ (f >> np.uint64(7))) * f, starts) for f in _FACTORS])
                for band in range(2 * BANDS):
                    key = np.full(len(some), band, np.uint64)
                    for row in least[band * BAND : (band + 1) * BAND]:
                        key = mix(key ^ row)
                    bands[some, band] = key
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(sizes),
                "digest1": pa.array(digests[0].view(np.int64)),
                "digest2": pa.array(digests[1].view(np.int64)),
                "bands": pa.ListArray.from_arrays(np.arange(0, bands.size + 1, 2 * BANDS, dtype=np.int32), pa.array(bands.ravel().view(np.int64))),
            })

    return documents.mapInArrow(sign, "doc_id long, n_shingles long, digest1 long, digest2 long, bands array<long>")


def _company(sets: DataFrame) -> DataFrame:
    """The bands of each collection that some other set has too, for sets that have both."""
    bands = sets.select("id", F.posexplode("bands").alias("band", "value"))
    shared = bands.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    first, second = (F.collect_list(F.when(side, F.col("value"))) for side in (F.col("band") < BANDS, F.col("band") >= BANDS))
    kept = bands.join(shared, "value", "left_semi").groupBy("id").agg(first.alias("first"), second.alias("second"))
    return kept.where((F.size("first") > 0) & (F.size("second") > 0))


def _with_shingles(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the full shingle set of every candidate, ``id`` being its document."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, offsets = shingle_sets(split_words(batch["text"], lower=True))
            shingles = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "first": batch["first"], "second": batch["second"], "shingles": shingles})

    texts = documents.select(F.col("doc_id").alias("id"), "text")
    return candidates.join(texts, "id").mapInArrow(cut, "id long, first array<long>, second array<long>, shingles array<long>")


def _similar(a: str, b: str) -> Column:
    """Whether two shingle sets reach the similarity; sizes are compared first."""
    sizes = F.size(a), F.size(b)
    common = F.size(F.array_intersect(a, b))
    could = 100 * F.least(*sizes) >= SIMILARITY * F.greatest(*sizes)
    return could & ((100 + SIMILARITY) * common >= SIMILARITY * (sizes[0] + sizes[1]))


def _links_to_first(candidates: DataFrame) -> DataFrame:
    """Links between each set and the smallest id in each of its tables."""
    one = candidates.select("id", F.explode("first").alias("one"), "second")
    entries = one.select("id", "one", F.explode("second").alias("two")).select("id", F.xxhash64("one", "two").alias("table"))
    firsts = entries.groupBy("table").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1").select("table", "a")
    pairs = entries.join(firsts, "table").where("a <> id").select("a", F.col("id").alias("b")).distinct()
    sets = [candidates.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ab"]
    return pairs.join(sets[0], "a").join(sets[1], "b").where(_similar("set_a", "set_b")).select("a", "b")


def _links_between(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between sets that meet in a table but are in different groups so far.

    Sets are compared where they meet, in the first band that they share, and
    only links leave the join.
    """
    grouped = candidates.join(groups, "id", "left").withColumn("root", F.coalesce("root", "id"))
    bands = grouped.select("id", "root", F.explode("first").alias("one"))
    open_bands = bands.groupBy("one").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")).where("low < high AND n > 2")
    placed = bands.join(open_bands, "one", "left_semi").join(candidates, "id")
    a, b = (placed.select("one", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "root", "first", "second", "shingles")]) for side in "ab")
    meet = (F.col("root_a") < F.col("root_b")) & F.arrays_overlap("second_a", "second_b")
    once = F.array_min(F.array_intersect("first_a", "first_b")) == a["one"]
    return a.join(b, (a["one"] == b["one"]) & meet & once & _similar("shingles_a", "shingles_b")).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (its group's smallest id) and ``kept`` of every document.

    Two documents are linked if they share at least 75% of their distinct
    five-word shingles, A-Z in lower case; groups are what links connect.
    Documents without words are linked with nothing.  First every set is held
    against one other in each table, which joins nearly all groups; then sets
    from different groups that still meet in a table are held against each
    other.  Ids must be unique; rows without an id stay alone with a null group.
    Of two documents with exactly 75%, 3 in 10,000 never meet in a table; above
    80%, 2 in 100,000.
    """
    spark = documents.sparkSession
    folder = new_workspace(spark, "near-duplicates")
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    digest = ["digest1", "digest2"]

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored(_signatures(documents), "signatures")
    sets = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*digest).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    candidates = stored(_with_shingles(_company(sets), documents), "candidates")
    links = stored(_links_to_first(candidates), "links")
    groups = connected_components(links)
    more = stored(_links_between(candidates, groups), "more-links")
    groups = connected_components(links.unionByName(more))
    roots = sets.select(*digest, "id").join(groups, "id", "left").select(*digest, F.coalesce("root", "id").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", *digest).join(roots, digest, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
