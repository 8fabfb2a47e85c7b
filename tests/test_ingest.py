"""Loads: an interrupted load finishes as one run would, audit reset, dated archives, previews."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone

import pytest

from revcycle import jobs
from revcycle.plans.ingest import AUDIT_SCHEMA, AuditLog, config_driven_load
from revcycle.sources import store
from revcycle.sources.tables import read_table


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_resumed_load_equals_one_uninterrupted_run(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    assert _rows(jobs.resume_interrupted_load(spark, data_dir)) == _rows(jobs.emr_config_driven_load(spark, data_dir))


def test_audit_reset_leaves_an_empty_typed_table(spark, data_root):
    reset = jobs.audit_table_reset(spark, os.path.join(data_root, "odd"))
    assert reset.count() == 0
    assert [f.name for f in reset.schema.fields] == AUDIT_SCHEMA.fieldNames()


def test_archive_goes_to_unpadded_dated_folder_and_keeps_repeats(spark, tmp_path):
    source = str(tmp_path / "bronze")
    # made-up rows for the test, one repeated
    spark.createDataFrame([("t1", 1), ("t1", 1), ("t2", None)], "id STRING, n INT").write.parquet(source)
    run_ts = datetime(2026, 3, 5, 23, 30, tzinfo=timezone.utc)
    archived = store.archive_table(spark, source, str(tmp_path), "things", run_ts)
    assert _rows(archived) == Counter([("t1", 1), ("t1", 1), ("t2", None)])
    assert "/archive/2026/3/5/things/" in store.archive_path(str(tmp_path), "things", run_ts)
    assert store.archive_table(spark, str(tmp_path / "missing"), str(tmp_path), "things", run_ts) is None


def test_a_missing_table_archives_no_rows(spark, data_root, tmp_path):
    archived = jobs.archive_snapshot(spark, str(tmp_path))
    assert archived.count() == 0
    assert archived.dtypes == read_table(spark, os.path.join(data_root, "odd"), "emr_transactions").dtypes


def test_preview_rows_come_from_the_table(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    preview = jobs.bronze_preview(spark, data_dir)
    table = _rows(read_table(spark, data_dir, "emr_transactions"))
    got = _rows(preview)
    assert sum(got.values()) == 20
    assert all(table[r] >= n for r, n in got.items())


def test_every_active_table_is_loaded_and_logged_once(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    active = read_table(spark, data_dir, "load_config").where("is_active = '1'")
    logged = jobs.emr_config_driven_load(spark, data_dir)
    assert _rows(logged.select("data_source", "tablename")) == _rows(active.select("datasource", "tablename").distinct())
    assert logged.select("id").distinct().count() == logged.count()


def test_tables_that_share_a_target_folder_are_rejected(spark, tmp_path):
    config = spark.createDataFrame(
        [("h", "dbo.a", "Full", None, "1", "bronze/x"), ("h", "dbo.b", "Full", None, "1", "bronze/x")],
        "datasource string, tablename string, loadtype string, watermark string, is_active string, targetpath string",
    )
    with pytest.raises(ValueError, match="target folder"):
        config_driven_load(spark, config, None, str(tmp_path), AuditLog(spark, str(tmp_path / "audit")), datetime(2026, 1, 1))


def test_the_next_load_after_a_reset_sees_no_bookmark(spark, data_root, tmp_path):
    data_dir, root = os.path.join(data_root, "sf0.001"), str(tmp_path)
    jobs.audit_table_reset(spark, data_dir, root=root)
    logged = jobs.emr_config_driven_load(spark, data_dir, datetime(2026, 7, 1, tzinfo=timezone.utc), root)
    rows = {(r.data_source, r.tablename): r.numberofrowscopied for r in logged.collect()}
    lines = read_table(spark, data_dir, "emr_transactions").where("datasource = 'hos-a' AND ModifiedDate IS NOT NULL")
    assert rows["hos-a", "dbo.transactions"] == lines.count()
