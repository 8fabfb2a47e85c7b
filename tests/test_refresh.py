"""Refreshes merge into the stored tables, and a failed table stops the chain."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

import pytest

from revcycle import jobs
from revcycle.plans import refresh
from revcycle.plans.archives import difference
from revcycle.session import new_workspace
from revcycle.sources import store

FIRST, SECOND = (datetime(2026, 6, day, tzinfo=timezone.utc) for day in (1, 30))
AS_OF = date(2026, 6, 30)


@pytest.fixture(scope="module")
def refreshed(spark, data_root):
    """Tables after two loads under one root, after one load of everything, and the rows reported."""
    folder, twice, once = f"{data_root}/sf0.001", new_workspace(spark, "twice"), new_workspace(spark, "once")
    rows = refresh.incremental_refresh_run(spark, folder, twice, date(2026, 6, 1), FIRST, SECOND, AS_OF).collect()
    refresh.silver_gold_refresh_run(spark, folder, once, SECOND, AS_OF)
    return twice, once, {r.table_name: r for r in rows}


def test_later_batch_keeps_all_earlier_history(spark, refreshed):
    twice, once, rows = refreshed
    assert len(rows) == 16
    assert all(r.rows_after >= r.rows_before for r in rows.values() if r.table_name in refresh.SILVER_JOBS)
    assert rows["silver_transactions"].rows_after > rows["silver_transactions"].rows_before
    for name in ("silver_transactions", "silver_encounters", "silver_patients", "silver_claims"):
        kept, key = store.read_current(spark, f"{twice}/silver/{name}"), store.read_current(spark, f"{once}/silver/{name}").columns[0]
        assert kept.where(f"is_current AND {key} IS NOT NULL").groupBy(key).count().where("count > 1").count() == 0


def test_fact_equals_that_of_a_single_load(spark, refreshed):
    twice, once, _ = refreshed
    facts = [store.read_current(spark, f"{root}/gold/fact_transactions") for root in (twice, once)]
    columns = [name for name, kind in facts[0].dtypes if kind != "timestamp"]
    a, b = (fact.select(columns) for fact in facts)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_later_load_writes_only_changed_rows(spark, refreshed):
    twice, _, rows = refreshed
    for name in ("silver/silver_transactions", "silver/silver_claims", "gold/fact_transactions", "gold/dim_patient"):
        written = spark.read.parquet(store.version_path(f"{twice}/{name}", store.version_name(SECOND))).count()
        assert 0 < written < rows[name.split("/")[1]].rows_after / 2, name


def test_changes_replace_rows_of_earlier_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_CHANGES", 2)
    columns, root, noon = "k string, x int, at timestamp", str(tmp_path), datetime(2026, 6, 30, 12, tzinfo=timezone.utc)
    changes = f"{columns}, {store.REPLACED} string, {store.STORED} boolean"
    store.publish(spark.createDataFrame([("a", 1, FIRST), ("b", 1, FIRST), ("c", 1, FIRST), (None, 1, FIRST)], columns), root, "1")
    second = [("a", 2, SECOND, "a", True), ("d", 2, SECOND, None, True), (None, None, None, "b", False), (None, 1, SECOND, None, True)]
    assert store.takes_changes(spark, root)
    store.publish_changes(spark.createDataFrame(second, changes), root, "2", "k")
    assert store.takes_changes(spark, root)
    third = spark.createDataFrame([("b", 3, SECOND, None, True), (None, None, None, "a", False)], changes)
    found = store.publish_changes(third, root, "3", "k", stamps={"at": noon})
    assert sorted(map(str, (r[:2] for r in found.collect()))) == sorted(map(str, [("b", 3), ("c", 1), ("d", 2), (None, 1), (None, 1)]))
    assert found.where(found["at"] != noon).count() == 0 and not store.takes_changes(spark, root)
    assert store.read_version(spark, root, "2").count() == 5
    archived = store.archive_snapshot(spark, root, root, "things", SECOND)
    assert archived.columns == found.columns and difference(archived, found) == (5, 5, 0)


def test_failed_source_table_stops_the_chain(spark, data_root, monkeypatch):
    load = refresh.config_driven_load_run
    monkeypatch.setattr(refresh, "config_driven_load_run", lambda *a: load(*a).where("tablename <> 'dbo.transactions' OR data_source <> 'hos-a'"))
    stages = refresh.end_to_end_refresh_run(spark, f"{data_root}/sf0.001", new_workspace(spark, "failing"), SECOND, AS_OF).collect()
    assert [s.status for s in stages] == ["failed", "skipped", "skipped", "skipped"]


def test_backfill_with_an_earlier_run_becomes_current(spark):
    root = new_workspace(spark, "backfill")
    for run in (SECOND, FIRST):
        store.publish(spark.createDataFrame([(run.day,)], "day int"), root, store.version_name(run))
    assert store.read_current(spark, root).first().day == FIRST.day


def test_archives_rebuild_every_table(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    found = {r.table_name: r for r in jobs.rebuild_from_archives(spark, data_dir, [date(2026, 5, 1)], str(tmp_path)).collect()}
    assert len(found) == 16 and all(r.differing_rows == 0 and r.live_rows == r.rebuilt_rows > 0 for r in found.values())
    whole = jobs.fact_transactions(spark, data_dir)
    assert found["fact_transactions"].live_rows == whole.count()


def test_difference_counts_repeats(spark):
    a, b = (spark.createDataFrame(rows, "x int, y string") for rows in ([(1, None), (1, None), (2, "a")], [(1, None), (3, "a"), (3, "a")]))
    assert difference(a, b) == (3, 3, 4) and difference(a, a.limit(0)) == (3, 0, 3) and difference(a, a) == (3, 3, 0)
