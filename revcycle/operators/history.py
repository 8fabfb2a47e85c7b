"""Type-2 history merges and in-place upserts as DataFrame operations.

A history table holds the staged data columns plus three audit columns: the
insert stamp, the modified stamp and the current flag.  A merge returns the
new history, or only its changes, as a DataFrame; the caller writes it to a new location.

Plan shape of :func:`scd2_merge`: history rows that are expired, or whose key
the batch can't hold, are passed through untouched and never enter the shuffle;
only the other current rows and the batch are shuffled, once, by key, in one full
outer join; each joined row emits one or two versions through ``inline``.  Rows with a NULL key never match a key,
so they are handled apart: a batch row with a NULL key is added only when no
stored NULL-key row has the same content.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcycle.operators.versions import mark_keys_in_batch, rank_sql


@dataclass(frozen=True)
class AuditColumns:
    """Names and type of the audit columns a history table appends."""

    inserted: str = "audit_insertdate"
    modified: str = "audit_modifieddate"
    current: str = "is_current"
    stamp_type: T.DataType = T.TimestampType()

    @property
    def names(self) -> list[str]:
        return [self.inserted, self.modified, self.current]


def history_schema(data_schema: T.StructType, audit: AuditColumns) -> T.StructType:
    return T.StructType(
        list(data_schema.fields)
        + [
            T.StructField(audit.inserted, audit.stamp_type, True),
            T.StructField(audit.modified, audit.stamp_type, True),
            T.StructField(audit.current, T.BooleanType(), True),
        ]
    )


def empty_history(spark: SparkSession, data_schema: T.StructType, audit: AuditColumns) -> DataFrame:
    return spark.createDataFrame([], history_schema(data_schema, audit))


def initial_history(batch: DataFrame, stamp: Column, audit: AuditColumns = AuditColumns()) -> DataFrame:
    """The result of merging ``batch`` into an empty history: every row inserted as current.

    Equal to :func:`scd2_merge` on an empty history, without the join.
    """
    stamp = stamp.cast(audit.stamp_type)
    return batch.select(
        "*", stamp.alias(audit.inserted), stamp.alias(audit.modified), F.lit(True).alias(audit.current)
    )


def rows_differ(left_prefix: str, right_prefix: str, columns: Sequence[str], null_safe: bool = True) -> Column:
    """True when some column differs between two prefixed copies of a row.

    ``null_safe`` treats two NULLs as equal and NULL versus a value as a change.
    Otherwise a comparison with a NULL on either side is never a change.
    """
    if not columns:
        return F.lit(False)
    tests = []
    for c in columns:
        a, b = F.col(left_prefix + c), F.col(right_prefix + c)
        tests.append(~a.eqNullSafe(b) if null_safe else F.coalesce(a != b, F.lit(False)))
    return reduce(lambda x, y: x | y, tests)


def _null_safe_match(left: DataFrame, right: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
    cond = reduce(lambda x, y: x & y, [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in columns])
    return left.alias("l").join(right.alias("r"), cond, how).select(*[F.col(f"l.{c}").alias(c) for c in left.columns])


def scd2_merge(
    history: DataFrame,
    batch: DataFrame,
    key: str,
    tracked: Sequence[str],
    stamp: Column,
    audit: AuditColumns = AuditColumns(),
    replace_changed: bool = True,
    newer_by: Sequence[str] | None = None,
    only_changes: bool = False,
) -> DataFrame:
    """Merge a batch with at most one row per non-NULL key into a type-2 history.

    * new key: inserted as current, both stamps ``stamp``;
    * key whose current row differs NULL-safely in ``tracked``: the current row
      is expired (flag false, modified stamp ``stamp``) and, when
      ``replace_changed``, the batch row inserted;
    * equal keys and keys absent from the batch: untouched (absence is not a delete);
    * NULL-key batch rows: added once per content not already stored.

    ``newer_by`` turns on a recency guard for out-of-order arrival: a batch row
    replaces the current one only if it ranks higher on these columns, then on
    the tracked columns in order (NULL lowest).

    ``only_changes`` leaves out the rows that stay as they are: what remains are
    the rows just expired, the only ones not current, and those inserted.
    """
    data_cols = list(batch.columns)
    hist_cols = data_cols + audit.names
    types = {f.name: f.dataType.simpleString() for f in history.schema.fields}
    stamp = stamp.cast(audit.stamp_type)
    cur = f"coalesce(`{audit.current}`, FALSE)"

    marked = mark_keys_in_batch(history, batch, key)
    to_match = f"{cur} AND `{key}` IS NOT NULL AND _met"
    untouched = marked.where(f"NOT ({to_match})").select(*hist_cols)
    live_keyed = marked.where(to_match)

    h = live_keyed.selectExpr(*[f"`{c}` AS `h_{c}`" for c in hist_cols], "TRUE AS _in_h")
    b = batch.where(f"`{key}` IS NOT NULL").selectExpr(*[f"`{c}` AS `b_{c}`" for c in data_cols], "TRUE AS _in_b")
    joined = h.join(b, F.col("h_" + key) == F.col("b_" + key), "right" if only_changes else "full_outer").withColumn("_stamp", stamp)

    differs = " OR ".join(f"NOT (`h_{c}` <=> `b_{c}`)" for c in tracked) or "FALSE"
    changed = f"(coalesce(_in_h, FALSE) AND coalesce(_in_b, FALSE) AND ({differs}))"
    if newer_by is not None:
        changed = f"({changed} AND {rank_sql(newer_by, tracked, 'b_')} > {rank_sql(newer_by, tracked, 'h_')})"
    joined = joined.selectExpr("*", f"{changed} AS _changed")

    def kept(c: str) -> str:
        if c == audit.current:
            v = f"CASE WHEN _changed THEN FALSE ELSE `h_{c}` END"
        elif c == audit.modified:
            v = f"CASE WHEN _changed THEN _stamp ELSE `h_{c}` END"
        else:
            v = f"`h_{c}`"
        return f"'{c}', CAST({v} AS {types[c]})"

    def inserted(c: str) -> str:
        if c == audit.current:
            v = "TRUE"
        elif c in (audit.inserted, audit.modified):
            v = "_stamp"
        else:
            v = f"`b_{c}`"
        return f"'{c}', CAST({v} AS {types[c]})"

    new_when = "coalesce(_in_b, FALSE) AND (NOT coalesce(_in_h, FALSE) OR _changed)" if replace_changed else (
        "coalesce(_in_b, FALSE) AND NOT coalesce(_in_h, FALSE)"
    )
    keep_when = "_changed" if only_changes else "coalesce(_in_h, FALSE)"
    keep_row = f"CASE WHEN {keep_when} THEN named_struct({', '.join(kept(c) for c in hist_cols)}) END"
    new_row = f"CASE WHEN {new_when} THEN named_struct({', '.join(inserted(c) for c in hist_cols)}) END"
    merged = joined.selectExpr(f"inline(filter(array({keep_row}, {new_row}), r -> r IS NOT NULL))")

    stored_null = history.where(f"`{key}` IS NULL").select(*data_cols)
    batch_null = batch.where(f"`{key}` IS NULL").dropDuplicates()
    new_null = _null_safe_match(batch_null, stored_null, data_cols, "left_anti").select(
        *data_cols,
        stamp.alias(audit.inserted),
        stamp.alias(audit.modified),
        F.lit(True).alias(audit.current),
    )
    changes = merged.unionByName(new_null)
    return changes if only_changes else untouched.unionByName(changes)


def upsert_in_place(
    table: DataFrame,
    batch: DataFrame,
    key: str,
    compare: Sequence[str],
    take_from_batch: Sequence[str],
    set_on_change: dict[str, Column] | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """Match on the key alone and overwrite changed rows in place; keep no history.

    New keys are inserted with the batch's columns.  For a stored key whose
    ``compare`` columns differ, the ``take_from_batch`` columns take the batch
    values and ``set_on_change`` columns take the given values; all other
    columns keep the stored values.  Equal and absent keys are untouched.
    """
    cols = list(table.columns)
    set_on_change = set_on_change or {}
    t = table.select(*[F.col(c).alias("t_" + c) for c in cols], F.lit(True).alias("_in_t"))
    b = batch.select(*[F.col(c).alias("b_" + c) for c in cols], F.lit(True).alias("_in_b"))
    joined = t.join(b, F.col("t_" + key) == F.col("b_" + key), "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))
    changed = in_t & in_b & rows_differ("t_", "b_", compare, null_safe=null_safe)
    types = {f.name: f.dataType for f in table.schema.fields}

    def pick(c: str) -> Column:
        stored = F.col("t_" + c)
        if c in take_from_batch:
            stored = F.when(changed, F.col("b_" + c)).otherwise(stored)
        elif c in set_on_change:
            stored = F.when(changed, set_on_change[c]).otherwise(stored)
        return F.when(in_t, stored).otherwise(F.col("b_" + c)).cast(types[c]).alias(c)

    return joined.select(*[pick(c) for c in cols])
