"""Operators checked against plain-Python versions on small built rows (NULLs, ties and repeats included)."""

from __future__ import annotations

import contextlib
import io
import random
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcycle.operators.history import AuditColumns, empty_history, mark_keys_in_batch, scd2_merge, upsert_in_place
from revcycle.operators.quality import current_clean_rows, quarantine_flag
from revcycle.operators.tree import TreeError, reachable_paths
from revcycle.operators.versions import latest_per_key
from revcycle.plans.checks import change_detection_comparison
from revcycle.plans.silver import TRANSACTION_SOURCE_COLUMNS

SCHEMA = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("d", T.IntegerType()),
        T.StructField("a", T.IntegerType()),
        T.StructField("b", T.StringType()),
    ]
)


def _rand_rows(rng: random.Random, n: int):
    return [
        (
            rng.choice(["k1", "k2", "k3", "k4", None]),
            rng.choice([1, 2, 3, None]),
            rng.choice([0, 1, None]),
            rng.choice(["x", "y", None]),
        )
        for _ in range(n)
    ]


def _null_low(v):
    return (0, 0) if v is None else (1, v)


def _latest_brute(rows):
    best = {}
    for r in rows:
        if r[0] is None:
            continue
        rank = (_null_low(r[1]),) + tuple(_null_low(v) for v in r)
        if r[0] not in best or rank > best[r[0]][0]:
            best[r[0]] = (rank, r)
    return Counter(v[1] for v in best.values())


@pytest.mark.parametrize("seed", range(4))
def test_latest_per_key_matches_brute_force(spark, seed):
    rows = _rand_rows(random.Random(seed), 40)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = Counter(tuple(r) for r in latest_per_key(df, ["k"], ["d"]).collect())
    assert got == _latest_brute(rows)


def _merge_brute(history, batch, stamp):
    """history rows: (k, d, a, b, inserted, modified, current); batch: <= 1 row per non-NULL key."""
    out = []
    by_key = {r[0]: r for r in batch if r[0] is not None}
    current_keys = set()
    for h in history:
        k, cur = h[0], h[6]
        if cur and k is not None and k in by_key:
            current_keys.add(k)
            b = by_key[k]
            if (h[2], h[3]) != (b[2], b[3]):
                out.append(h[:5] + (stamp, False))
                out.append(b + (stamp, stamp, True))
            else:
                out.append(h)
        else:
            out.append(h)
    for k, b in by_key.items():
        if k not in current_keys:
            out.append(b + (stamp, stamp, True))
    stored_null = {h[:4] for h in history if h[0] is None}
    for b in set(r for r in batch if r[0] is None):
        if b not in stored_null:
            out.append(b + (stamp, stamp, True))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_scd2_merge_matches_brute_force(spark, seed):
    rng = random.Random(100 + seed)
    audit = AuditColumns()
    history = empty_history(spark, SCHEMA, audit)
    brute: list = []
    for i in range(4):
        rows = _rand_rows(rng, 12)
        keyed = {}
        for r in rows:
            if r[0] is not None:
                keyed[r[0]] = r
        batch_rows = list(keyed.values()) + [r for r in rows if r[0] is None]
        stamp = datetime(2026, 1, 1 + i)
        batch = spark.createDataFrame(batch_rows, SCHEMA)
        history = scd2_merge(history, batch, "k", ["a", "b"], F.lit(stamp), audit).cache()
        brute = _merge_brute(brute, batch_rows, stamp)
        assert Counter(tuple(r) for r in history.collect()) == Counter(brute), f"batch {i}"
    # one current row per non-NULL key
    currents = history.where("is_current AND k IS NOT NULL").groupBy("k").count().where("count > 1")
    assert currents.count() == 0


def test_scd2_merge_without_replacement_only_expires(spark):
    audit = AuditColumns()
    history = scd2_merge(
        empty_history(spark, SCHEMA, audit), spark.createDataFrame([("k1", 1, 1, "x")], SCHEMA), "k", ["a", "b"],
        F.lit(datetime(2026, 1, 1)), audit,
    )
    merged = scd2_merge(
        history, spark.createDataFrame([("k1", 2, 2, "x"), ("k2", 2, 0, None)], SCHEMA), "k", ["a", "b"],
        F.lit(datetime(2026, 1, 2)), audit, replace_changed=False,
    )
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [
        ("k1", 1, 1, "x", datetime(2026, 1, 1), datetime(2026, 1, 2), False),
        ("k2", 2, 0, None, datetime(2026, 1, 2), datetime(2026, 1, 2), True),
    ]


def test_scd2_merge_recency_guard_keeps_newer_current(spark):
    audit = AuditColumns()
    history = scd2_merge(
        empty_history(spark, SCHEMA, audit), spark.createDataFrame([("k1", 5, 1, "new")], SCHEMA), "k", ["a", "b"],
        F.lit(datetime(2026, 1, 1)), audit,
    )
    late = spark.createDataFrame([("k1", 3, 0, "old")], SCHEMA)
    merged = scd2_merge(history, late, "k", ["d", "a", "b"], F.lit(datetime(2026, 1, 2)), audit, newer_by=["d"])
    assert [tuple(r) for r in merged.collect()] == [("k1", 5, 1, "new", datetime(2026, 1, 1), datetime(2026, 1, 1), True)]


def test_upsert_in_place_overwrites_changed_rows(spark):
    schema = "code STRING, descr STRING, current BOOLEAN"
    table = spark.createDataFrame([("A1", "old", True), ("B2", "same", True), ("C3", None, True)], schema)
    batch = spark.createDataFrame([("A1", "new", True), ("B2", "same", True), ("C3", None, True), ("D4", "added", True)], schema)
    out = upsert_in_place(table, batch, "code", ["descr"], ["descr"], {"current": F.lit(False)})
    assert sorted(tuple(r) for r in out.collect()) == [
        ("A1", "new", False), ("B2", "same", True), ("C3", None, True), ("D4", "added", True),
    ]


def test_quarantine_flag_marks_nulls_and_sentinels_never_null(spark):
    df = spark.createDataFrame(
        [("p1", "Ann"), ("p2", None), (None, "Bo"), ("p4", "NULL"), ("p5", "n/a"), ("p6", "Nullah")], "id STRING, name STRING"
    )
    flagged = quarantine_flag(df, ["id", "name"], {"name": ["null", "n/a"]})
    got = {r["id"]: r["is_quarantined"] for r in flagged.collect()}
    assert got == {"p1": False, "p2": True, None: True, "p4": True, "p5": True, "p6": False}
    assert [r["id"] for r in current_clean_rows(flagged).collect()] == ["p1", "p6"]


NODES = "url STRING, child ARRAY<STRING>"


def test_tree_walk_reaches_every_path(spark):
    nodes = spark.createDataFrame(
        [("r", ["a", "b"]), ("a", ["c"]), ("b", ["c", "d"]), ("c", None), ("d", []), ("unused", ["r"])], NODES
    )
    paths = reachable_paths(nodes, "r")
    got = sorted((r["url"], r["depth"], tuple(r["path"])) for r in paths.collect())
    assert got == [
        ("a", 1, ("r", "a")), ("b", 1, ("r", "b")), ("c", 2, ("r", "a", "c")), ("c", 2, ("r", "b", "c")),
        ("d", 2, ("r", "b", "d")), ("r", 0, ("r",)),
    ]


def test_tree_walk_reports_cycles_and_missing_children(spark):
    cyclic = spark.createDataFrame([("r", ["a"]), ("a", ["b"]), ("b", ["a"])], NODES)
    with pytest.raises(TreeError, match="cycle"):
        reachable_paths(cyclic, "r").collect()
    dangling = spark.createDataFrame([("r", ["a", "gone"]), ("a", None)], NODES)
    with pytest.raises(TreeError, match="gone"):
        reachable_paths(dangling, "r").collect()


def test_merge_leaves_rows_of_other_keys_out_of_the_join(spark):
    stored = spark.range(20_000).selectExpr("concat('key', id) AS k").union(spark.createDataFrame([(None,)], "k string"))
    batch = spark.range(0, 30_000, 100).selectExpr("concat('key', id) AS k").union(spark.createDataFrame([(None,)], "k string"))
    met = {r.k for r in mark_keys_in_batch(stored, batch, "k").where("_met AND k IS NOT NULL").collect()}
    assert {f"key{i}" for i in range(0, 20_000, 100)} <= met
    assert len(met) < 220


def _billing_lines(spark, rows):
    """Rows of (id, source, modified, amount, type) as billing lines whose other columns are NULL."""
    columns = {"TransactionID": 0, "datasource": 1, "ModifiedDate": 2, "Amount": 3, "AmountType": 4}
    kinds = {"ModifiedDate": "date", "VisitDate": "date", "ServiceDate": "date", "PaidDate": "date", "InsertDate": "date", "Amount": "double", "PaidAmount": "double"}
    filled = [tuple(r[columns[c]] if c in columns else None for c in TRANSACTION_SOURCE_COLUMNS) for r in rows]
    return spark.createDataFrame(filled, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in TRANSACTION_SOURCE_COLUMNS))


def test_the_two_latest_distinct_versions_are_compared(spark):
    rng = random.Random(5)
    ids = [None, *(f"t{n}" for n in range(60)), *["hot"] * 30]
    rows = [(rng.choice(ids), rng.choice(["a", "a", "b", None]), date(2026, 1, rng.randrange(1, 4)), rng.choice([None, 1.0, 2.0]), rng.choice([None, "x", "y"])) for _ in range(300)]
    rows += rows[:40] + [("once", "a", date(2026, 1, 1), 1.0, "x"), *[("copied", "a", date(2026, 1, 1), 1.0, None)] * 9]
    versions = {}
    for r in {r for r in rows if r[0] is not None and r[1] is not None}:
        versions.setdefault(f"{r[0]}-{r[1]}", []).append(r)
    expected = set()
    for key, found in versions.items():
        if len(found) > 1:
            *_, old, new = sorted(found, key=lambda r: [_null_low(v) for v in r[2:]])
            pairs = list(zip(old[3:], new[3:], strict=True))
            changed = sum(a != b for a, b in pairs)
            expected.add((key, any(None not in p and p[0] != p[1] for p in pairs), changed > 0, changed))
    assert Counter(tuple(r) for r in change_detection_comparison(_billing_lines(spark, rows)).collect()) == Counter(expected)


def test_versions_are_compared_without_joining_the_lines_to_themselves(spark):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        change_detection_comparison(_billing_lines(spark, [("t", "a", date(2026, 1, 1), 1.0, "x")])).explain("simple")
    assert "SortMergeJoin" not in plan.getvalue()
