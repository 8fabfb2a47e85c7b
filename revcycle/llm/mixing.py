"""Mix the sources of a corpus to target weights and deal the mix to outputs.

Each source lays its documents end to end in a fixed random order and takes
words from the start, going round again when its target exceeds its size.  The
taken stretch is cut into blocks.  How many blocks of each source go to which
output is drawn by halving the outputs again and again, each time with one
multivariate hypergeometric draw, so every output gets the composition that a
full shuffle would give it, without one.  Outputs then draw disjoint blocks
from each source's permuted blocks and shuffle only what they hold.

Rows are handled by DataFrame functions alone; the driver draws numbers from a
table with one row for each source.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Blocks in an output, about.
BLOCKS_PER_OUTPUT = 256
#: Parts of a source whose running sums are taken side by side.
PARTS = 1024


def source_targets(sources: DataFrame, weights: Sequence[int] = (5, 2, 1), limit: int = 3) -> DataFrame:
    """Words to take from each source, given ``source`` and ``source_size``.

    Sources by code point (null last) have the weights in turn and share the
    corpus's size by them.  None gives more than ``limit`` times its size; what
    is left over goes to the others by weight.  That ends at one common level:
    each target is the smaller of its limit and level times weight, where the
    level follows from the sources sorted by when they reach their limit.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("_full_at", "_rank")
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sources.withColumn("_rank", F.row_number().over(by_name))
        .withColumn("_weight", F.element_at(cycle, (F.col("_rank") - 1) % len(weights) + 1))
        .withColumn("_limit", F.col("source_size") * float(limit))
        .withColumn("_full_at", F.col("_limit") / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.sum("_weight").over(onwards))
        .withColumn("_level", F.min_by("_level", F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_rank"))).over(everything))
        .select("source", "source_size", F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))).alias("target"))
    )


def split_quotas(blocks: np.ndarray, outputs: int, seed: int) -> np.ndarray:
    """Deal each source's blocks to outputs of equal length: rows are outputs, columns sources."""
    random = np.random.default_rng(seed)
    room = np.full(outputs, blocks.sum() // outputs)
    room[: blocks.sum() % outputs] += 1

    def split(quota: np.ndarray, room: np.ndarray) -> list[np.ndarray]:
        if len(room) == 1:
            return [quota]
        half = len(room) // 2
        left = random.multivariate_hypergeometric(quota, room[:half].sum(), method="marginals")
        return split(left, room[:half]) + split(quota - left, room[half:])

    return np.array(split(blocks, room))


def mix_sources(
    documents: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    limit: int = 3,
    outputs: int = 16,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """One row for each time the mix takes a document, in whole or in part.

    Adds ``size`` (words), ``source_size``, ``target``, ``words`` (taken this
    time), ``taken`` (words taken in all rounds), ``round`` (from 0; every
    document has that one), ``output`` and ``place`` (sort by it within an
    output).  Only the
    last document that a source gives is cut short, so a source gives its
    target to the word.  Documents that the mix leaves out have 0 words and a
    null output.  Null texts have no words, null sources form one source, and
    rows without an id or with equal ids are separate documents.  Reruns give the
    same mix: documents are ordered by their id and text.
    Input columns with the added names are replaced.
    """
    spark = documents.sparkSession
    added = ("size", "source_size", "target", "words", "taken", "round", "output", "place")
    sized = (
        documents.drop(*added)
        .withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
        .withColumn("_order", F.xxhash64(F.lit(seed), id_column, "text"))
        .withColumn("_part", F.pmod(F.shiftrightunsigned("_order", 20), F.lit(PARTS)))
    )
    parts = sized.groupBy("source", "_part").agg(F.sum("size").alias("_part_size"))
    sources = parts.groupBy("source").agg(F.sum("_part_size").alias("source_size"))
    targets = source_targets(sources, weights, limit)
    known = targets.collect()
    total = sum(round(r.target) for r in known)
    block = max(1, -(-total // (outputs * BLOCKS_PER_OUTPUT)))
    counts = np.array([-(-round(r.target) // block) for r in known], np.int64)
    upto = np.cumsum(split_quotas(counts, outputs, seed), axis=0).T.tolist() if known else []
    quotas = spark.createDataFrame(
        [(r.source, r.source_size, r.target, round(r.target), n, u) for r, n, u in zip(known, counts.tolist(), upto)],
        "_source string, source_size long, target double, _take long, _blocks long, _upto array<long>",
    )
    dealt = (
        quotas.where("_blocks > 0")
        .select("_source", "_upto", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"))
        .withColumn("_drawn", F.row_number().over(Window.partitionBy("_source").orderBy(F.xxhash64(F.lit(seed), "_source", "_block"), "_block")) - 1)
        .select(F.col("_source").alias("_from"), F.col("_block").alias("_at"), F.size(F.filter("_upto", lambda u: u <= F.col("_drawn"))).alias("output"))
    )
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.withColumn("_base", F.coalesce(F.sum("_part_size").over(before), F.lit(0))).select(
        F.col("source").alias("_source_of_part"), F.col("_part").alias("_number"), "_base"
    )
    within = Window.partitionBy("source", "_part").orderBy("_order", id_column).rowsBetween(Window.unboundedPreceding, 0)
    return (
        sized.withColumn("_start", F.sum("size").over(within) - F.col("size"))
        .join(bases, F.col("source").eqNullSafe(F.col("_source_of_part")) & (F.col("_part") == F.col("_number")))
        .join(quotas, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_start", F.col("_start") + F.col("_base"))
        .withColumn("_rounds", F.transform(F.sequence(F.lit(0), F.lit(limit - 1)), lambda r: F.col("_start") + r * F.col("source_size")))
        .withColumn("_rounds", F.filter("_rounds", lambda start: (start < F.col("_take")) & (F.col("size") > 0)))
        .withColumn("taken", F.aggregate("_rounds", F.lit(0).cast("long"), lambda sum, start: sum + F.least("size", F.col("_take") - start)))
        .select("*", F.posexplode_outer("_rounds").alias("round", "_from_word"))
        .withColumns({"_start": F.col("_from_word"), "round": F.coalesce("round", F.lit(0))})
        .withColumn("words", F.when(F.col("_start").isNull(), 0).otherwise(F.least("size", F.col("_take") - F.col("_start"))))
        .join(dealt, F.col("source").eqNullSafe(F.col("_from")) & (F.floor(F.col("_start") / block) == F.col("_at")), "left")
        .withColumn("place", F.xxhash64(F.lit(seed), "_start", id_column))
        .select(*[c for c in documents.columns if c not in added], *added)
    )


def taken_text(text: str = "text") -> Column:
    """The text as the mix takes it: whole, or its first ``words`` words."""
    some = F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), 1, F.col("words").cast("int"))
    return F.when(F.col("words") < F.col("size"), F.array_join(some, " ")).otherwise(F.col(text))
