"""Split a corpus into shards of nearly equal bytes along sampled splitters.

Rows are ordered by the hash of their text, then by id.  A size-weighted sample
of that order gives candidate splitters; exact byte counts of the ranges
between them are then summed on Spark, and ranges that turn out too full are
sampled again and subdivided.  Shard borders are chosen among the range
borders, so equal texts share a shard unless their group alone is too large.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges a shard consists of, about; a shard's size is off by half a range at most.
RANGES_PER_SHARD = 128
#: A range holds about so many bytes at most, as one task sorts it.
RANGE_BYTES = 256 << 20
#: Sampled rows for each range.
SAMPLES_PER_RANGE = 8
#: A border may move by this share of a shard to keep equal texts together.
GROUP_SLACK = 0.02

_LOWEST = np.iinfo(np.int64).min


def stored_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end; null has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _range_of(keys: np.ndarray, ids: np.ndarray):
    """A column function giving the number of splitters at or before (key, id)."""

    @F.pandas_udf("int")
    def find(key: pd.Series, row_id: pd.Series) -> pd.Series:
        key, row_id = key.to_numpy(), row_id.to_numpy()
        found = np.searchsorted(keys, key, "left")
        upto = np.searchsorted(keys, key, "right")
        tied = np.flatnonzero(upto > found)
        tied = tied[np.argsort(found[tied], kind="stable")]
        for rows in np.split(tied, np.flatnonzero(np.diff(found[tied])) + 1) if len(tied) else []:
            first = found[rows[0]]
            found[rows] += np.searchsorted(ids[first : upto[rows[0]]], row_id[rows], "right")
        return pd.Series(found)

    return find


def _sample(rows: DataFrame, step: float, seed: int) -> pd.DataFrame:
    """Draw about one row for every ``step`` bytes; a row of that size or more always."""
    chance = (F.pmod(F.xxhash64("_id", "_key", F.lit(seed)), F.lit(1 << 30)) + 0.5) / (1 << 30)
    drawn = rows.where(chance * step < F.col("_bytes")).select("_key", "_id", F.greatest("_bytes", F.lit(step)).alias("weight"))
    return drawn.toPandas().sort_values(["_key", "_id"], ignore_index=True)


def _quantiles(sample: pd.DataFrame, width: float, within_key: bool) -> list[tuple[int, int]]:
    """A splitter wherever another ``width`` bytes have passed in the sample."""
    if sample.empty:
        return []
    steps = np.floor(np.cumsum(sample["weight"].to_numpy(float)) / width)
    at = np.flatnonzero(np.diff(steps) > 0) + 1
    return [(int(k), int(i) if within_key else _LOWEST) for k, i in sample.iloc[at][["_key", "_id"]].to_numpy()]


def find_splitters(rows: DataFrame, shards: int, seed: int) -> tuple[list[tuple[int, int]], pd.DataFrame]:
    """Splitters between ranges, and bytes and rows of every range, both in order.

    The driver sees a few sampled keys and one row of sums for each range.
    """
    total = rows.agg(F.sum("_bytes")).first()[0] or 0
    width = max(1.0, min(total / (shards * RANGES_PER_SHARD), RANGE_BYTES))
    splitters = sorted(set(_quantiles(_sample(rows, width / SAMPLES_PER_RANGE, seed), width, within_key=False)))
    while True:
        keys, ids = (np.array([s[i] for s in splitters], np.int64) for i in (0, 1))
        ranged = rows.withColumn("_range", _range_of(keys, ids)("_key", "_id"))
        sums = ranged.groupBy("_range").agg(
            F.sum("_bytes").alias("bytes"), F.count("*").alias("rows"), F.max("_bytes").alias("largest")
        )
        ranges = sums.toPandas().set_index("_range").reindex(range(len(splitters) + 1), fill_value=0)
        overfull = ranges.index[(ranges["bytes"] > 2 * width + ranges["largest"]) & (ranges["rows"] > 1)].tolist()
        seed += 1
        crowded = ranged.where(F.col("_range").isin(overfull))
        more = set(_quantiles(_sample(crowded, width / SAMPLES_PER_RANGE, seed), width, within_key=True)) if overfull else set()
        if more <= set(splitters):
            return splitters, ranges
        splitters = sorted({*splitters, *more})


def _borders(splitters: list[tuple[int, int]], ranges: pd.DataFrame, shards: int) -> np.ndarray:
    """The first range of shards 1, 2, ...: nearest to equal bytes, if possible between two texts."""
    ends = np.cumsum(ranges["bytes"].to_numpy(float))
    total, before = ends[-1], ends[:-1]
    between_texts = np.array([i == _LOWEST for _, i in splitters], bool)
    borders = []
    for shard in range(1, shards):
        off = np.abs(before - total * shard / shards)
        clean = np.where(between_texts, off, np.inf)
        best = clean if len(off) and clean.min() <= off.min() + GROUP_SLACK * total / shards else off
        borders.append(int(np.argmin(best)) + 1 if len(off) else 1)
    return np.maximum.accumulate(np.array(borders, np.int64)) if borders else np.empty(0, np.int64)


def shard_by_size(documents: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text", seed: int = 0) -> DataFrame:
    """Add ``size`` (bytes), ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by about the size of one document or 1/128 of a shard,
    whichever is more.  Null texts have size 1; rows equal in text and id lie
    side by side; an empty table gives no rows.  Input columns with the three
    names are replaced.
    """
    keyed = (
        documents.drop("size", "shard", "slot")
        .withColumn("_key", F.xxhash64(text_column))
        .withColumn("_id", F.coalesce(F.col(id_column).cast("long"), F.lit(0)))
        .withColumn("_bytes", stored_size(F.col(text_column)))
    )
    splitters, ranges = find_splitters(keyed.select("_key", "_id", "_bytes"), shards, seed)
    borders = _borders(splitters, ranges, shards)
    shard_of = np.searchsorted(borders, np.arange(len(ranges)), "right")
    rows_before = np.cumsum(ranges["rows"].to_numpy()) - ranges["rows"].to_numpy()
    first_row = rows_before[np.searchsorted(shard_of, shard_of, "left")]
    places = documents.sparkSession.createDataFrame(
        [(i, int(s), int(b)) for i, (s, b) in enumerate(zip(shard_of, rows_before - first_row))],
        "_range int, shard int, _before long",
    )
    keys, ids = (np.array([s[i] for s in splitters], np.int64) for i in (0, 1))
    in_range = Window.partitionBy("_range").orderBy("_key", "_id")
    return (
        keyed.withColumn("_range", _range_of(keys, ids)("_key", "_id"))
        .withColumn("_row", F.row_number().over(in_range))
        .join(places, "_range")
        .withColumn("slot", F.col("_before") + F.col("_row") - 1)
        .withColumnRenamed("_bytes", "size")
        .drop("_range", "_key", "_id", "_row", "_before")
    )
