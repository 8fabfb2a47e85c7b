"""Choosing one version per key.

A key's latest version is the row with the greatest ordering columns; rows that
tie are ordered by comparing their columns in table order with NULL lowest, so
the choice never depends on arrival order or partitioning.

The choice is a grouped ``max`` over a struct, so Spark combines partial maxima
before the shuffle: a key with many versions sends one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rank_sql(order: Sequence[str], columns: Sequence[str], prefix: str = "") -> str:
    """SQL struct comparing ordering columns first, then every column in table order.

    Struct comparison treats NULL fields as lowest.
    """
    fields = [f"`{prefix}{c}` AS _o{i}" for i, c in enumerate(order)]
    fields += [f"`{prefix}{c}` AS _c{i}" for i, c in enumerate(columns)]
    return f"struct({', '.join(fields)})"


def version_rank(order: Sequence[str], columns: Sequence[str], prefix: str = "") -> Column:
    """Column form of :func:`rank_sql`."""
    return F.expr(rank_sql(order, columns, prefix))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    tie_columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per non-NULL key: greatest ``order``, ties to the greatest row.

    ``tie_columns`` defaults to all columns in table order.  Rows with a NULL in
    any key column are dropped; callers that keep them handle them separately.
    """
    columns = list(df.columns)
    ties = list(tie_columns) if tie_columns is not None else columns
    rest = [c for c in columns if c not in ties]
    ranked_cols = ties + rest
    keyed = df.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    best = keyed.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
        F.expr(f"max({rank_sql(order, ranked_cols)}) AS _best")
    )
    index = {c: i for i, c in enumerate(ranked_cols)}
    return best.selectExpr(*[f"_best._c{index[c]} AS `{c}`" for c in columns])


#: Bits of the filter that tells which keys a set may hold: 8 MB in all.
FILTER_BITS = 1 << 26


def mark_hashed_keys(rows: DataFrame, hashes: DataFrame, key: str) -> DataFrame:
    """``rows`` with a column ``_met``: false only where the hash of ``key`` is not in ``hashes._hash``.

    The hashes are sent along as bitmaps of bounded size.  Keys that share a bit
    with another are marked too, the more the larger the set.
    """
    slot = f"pmod(xxhash64(`{key}`), {FILTER_BITS}L)"
    bits = hashes.selectExpr(f"pmod(_hash, {FILTER_BITS}L) AS _slot").groupBy(F.expr("bitmap_bucket_number(_slot)").alias("_bucket"))
    bits = bits.agg(F.expr("bitmap_construct_agg(bitmap_bit_position(_slot))").alias("_bits"))
    placed = rows.selectExpr("*", f"bitmap_bucket_number({slot}) AS _bucket", f"CAST(bitmap_bit_position({slot}) AS int) AS _bit")
    byte = "CAST(conv(hex(substring(_bits, _bit DIV 8 + 1, 1)), 16, 10) AS int)"
    met = f"coalesce(shiftright({byte}, _bit % 8) & 1, 0) = 1"
    return placed.join(F.broadcast(bits), "_bucket", "left").selectExpr(*[f"`{c}`" for c in rows.columns], f"{met} AS _met")


def mark_keys_in_batch(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """``history`` with a column ``_met``: false only where ``batch`` lacks the row's key."""
    kind = history.schema[key].dataType.simpleString()
    return mark_hashed_keys(history, batch.where(f"`{key}` IS NOT NULL").selectExpr(f"xxhash64(CAST(`{key}` AS {kind})) AS _hash"), key)


def latest_of_repeated_keys(df: DataFrame, key: str, order: Sequence[str] = (), tie_columns: Sequence[str] | None = None) -> DataFrame:
    """:func:`latest_per_key` for keys that seldom repeat: only rows whose key may repeat are shuffled.

    Keys are counted by their hashes first, which are all that is shuffled of the other rows.
    """
    keyed = df.where(f"`{key}` IS NOT NULL")
    repeated = keyed.groupBy(F.expr(f"xxhash64(`{key}`)").alias("_hash")).count().where("count > 1")
    marked = mark_hashed_keys(keyed, repeated, key)
    single, others = (marked.where(test).drop("_met") for test in ("NOT _met", "_met"))
    return single.unionByName(latest_per_key(others, [key], order, tie_columns))
