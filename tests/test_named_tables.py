"""Tables under catalog names: declared types, replaced rows, questions in SQL; reports never reuse old tables."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime, timezone

import pytest

from revcycle import jobs
from revcycle.plans import reports
from revcycle.plans.gold import GOLD_TABLES
from revcycle.sources import store


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_a_second_run_replaces_all_rows(spark, data_root):
    first = jobs.gold_named_tables(spark, os.path.join(data_root, "odd")).collect()
    second = jobs.gold_named_tables(spark, os.path.join(data_root, "odd")).collect()
    assert first == second
    assert [(r.table_name, r.position) for r in first] == [
        (name, place) for name, columns in GOLD_TABLES.items() for place in range(1, columns.count(",") + 2)
    ]
    for name in GOLD_TABLES:
        column = next(r for r in first if r.table_name == name)
        assert spark.table(f"gold.{name}").count() == column.row_count > 0


def test_a_question_may_sort_and_name_parts(spark, data_root):
    question = "WITH a AS (SELECT Name FROM dim_department) SELECT upper(Name) AS n FROM a WHERE Name IS NOT NULL ORDER BY n DESC; "
    found = [r.n for r in jobs.star_sql_question(spark, os.path.join(data_root, "sf0.001"), question).collect()]
    assert found == sorted(found, reverse=True) and len(found) > 10
    assert not spark.catalog.tableExists("dim_department")


def test_reports_of_another_day_are_not_those_written_before(spark, data_root, tmp_path):
    data_dir, root = os.path.join(data_root, "sf0.001"), str(tmp_path)
    for as_of in (date(2026, 6, 30), date(2025, 1, 31)):
        found = jobs.published_star_reports(spark, data_dir, as_of, root)
        for report in (jobs.kpi_summary, jobs.aged_receivables):
            alone = report(spark, data_dir, as_of)
            assert _rows(found.where(f"report = '{report.__name__}'")) == _rows(reports.figures(alone, report.__name__, alone.columns[:1]))


def test_a_finished_run_is_not_written_again(spark, data_root, tmp_path):
    data_dir, run_ts = os.path.join(data_root, "sf0.001"), datetime(2026, 7, 1, tzinfo=timezone.utc)
    for _ in range(2):
        jobs.published_star_reports(spark, data_dir, root=str(tmp_path), run_ts=run_ts)
    assert len(store.committed_versions(spark, f"{tmp_path}/gold/fact_transactions")) == 1


def test_rows_are_counted_while_they_are_written(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count()
    for _ in range(2):
        written, n = store.publish_counted(rows, str(tmp_path), "1")
        assert n == 7 == written.count()
    assert store.publish_counted(rows.where("k < 0"), str(tmp_path), "2")[1] == 0
