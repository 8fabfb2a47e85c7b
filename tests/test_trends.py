"""Trends, registry drift, exports and published reports against small rows with known answers."""

from __future__ import annotations

import hashlib
import hmac
import os
from collections import Counter
from datetime import date

from revcycle import jobs
from revcycle.plans import reports, trends
from revcycle.plans.silver import TRANSACTIONS

D = date


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_payor_mix_shares_count_refunds_and_missing_amounts(spark):
    lines = spark.createDataFrame(
        [
            (D(2025, 1, 5), "A", 30.0, 30.0, True, False),
            (D(2025, 1, 9), "A", None, None, True, False),
            (D(2025, 1, 9), None, 60.0, -10.0, True, False),
            (D(2025, 1, 9), "A", 99.0, 99.0, False, False),
            (D(2025, 1, 9), "A", 99.0, 99.0, True, True),
            (D(2025, 2, 1), "A", None, 0.0, True, False),
        ],
        "ServiceDate date, LineOfBusiness string, Amount double, PaidAmount double, is_current boolean, is_quarantined boolean",
    )
    assert _rows(trends.payor_mix_trend(lines)) == Counter([
        ("2025-01", "A", 2, 30.0, 30.0, 33.33, 150.0),
        ("2025-01", None, 1, 60.0, -10.0, 66.67, -50.0),
        ("2025-02", "A", 1, None, 0.0, None, None),
    ])


DEPARTMENTS = [("D1-h", "Surgery"), ("D1-h", "Cardiology")]


def test_a_claim_counts_once_under_each_of_its_codes(spark):
    claims = spark.createDataFrame(
        [("C1", "h", "D1", " Denied "), ("C2", "h", "D1", "REJECTED"), ("C3", "h", None, "Paid"), ("C1", "g", "D1", None)],
        "SRC_ClaimID string, datasource string, DeptID string, ClaimStatus string",
    )
    fact = spark.createDataFrame(
        [("C1", "h", "7"), ("C1", "h", "7"), ("C1", "h", "8"), ("C2", "h", "7"), ("C3", "h", None)],
        "ClaimID string, datasource string, ProcedureCode string",
    )
    departments = spark.createDataFrame(DEPARTMENTS, "Dept_Id string, Name string")
    assert _rows(trends.denial_reasons_by_department(claims, fact, departments)) == Counter([
        ("h", "D1", "Cardiology", "7", 2, 1, 1, 100.0),
        ("h", "D1", "Cardiology", "8", 1, 1, 0, 100.0),
        ("h", None, None, None, 1, 0, 0, 0.0),
        ("g", "D1", None, None, 1, 0, 0, 0.0),
    ])


def test_encounters_lag_to_their_first_claim(spark):
    encounters = spark.createDataFrame(
        [("E1", "h", "D1", D(2025, 1, 10)), ("E2", "h", "D1", D(2025, 1, 10)), ("E3", "h", "D1", D(2025, 1, 10)), ("E1", "g", "D2", D(2025, 1, 1))],
        "SRC_EncounterID string, datasource string, DepartmentID string, EncounterDate date",
    )
    claims = spark.createDataFrame(
        [("E1", "h", D(2025, 1, 20)), ("E1", "h", D(2025, 1, 15)), ("E1", "h", None), ("E2", "h", D(2025, 1, 8))],
        "EncounterID string, datasource string, ClaimDate date",
    )
    departments = spark.createDataFrame(DEPARTMENTS, "Dept_Id string, Name string")
    assert _rows(trends.encounter_to_claim_lag(encounters, claims, departments)) == Counter([
        ("h", "D1", "Cardiology", 3, 2, 1.5, 1.5, 5),
        ("g", "D2", None, 1, 0, None, None, None),
    ])


def test_versions_count_on_their_own_load_day(spark):
    line = {c: None for c in ("ProviderID DeptID VisitType AmountType ClaimID PayorID ICDCode LineOfBusiness MedicaidID MedicareID").split()}
    line |= {"TransactionID": "T1", "EncounterID": "E", "PatientID": "P", "datasource": "h", "VisitDate": D(2025, 1, 1), "ModifiedDate": D(2025, 1, 1)}
    texts = [c for c, v in line.items() if not isinstance(v, date)]
    schema = ", ".join([*[f"{c} string" for c in texts], "ProcedureCode int, Amount double, PaidAmount double",
                        *[f"{c} date" for c in ("VisitDate", "ServiceDate", "PaidDate", "InsertDate", "ModifiedDate")]])
    changes = [{}, {}, {"PatientID": None, "ModifiedDate": D(2025, 1, 2)}, {"TransactionID": None}, {"TransactionID": None}, {"TransactionID": "T2", "ModifiedDate": None}]
    names = [part.split()[0] for part in schema.split(", ")]
    raw = spark.createDataFrame([tuple((line | c).get(n) for n in names) for c in changes], schema)
    daily = {"lines": trends.daily_versions(TRANSACTIONS, raw)}
    whole = {"codes": spark.createDataFrame([(None, True), (None, False)], "datasource string, is_quarantined boolean")}
    assert _rows(trends.quarantine_trend(daily, whole)) == Counter([
        ("lines", "h", D(2025, 1, 1), 2, 1),
        ("lines", "h", D(2025, 1, 2), 1, 1),
        ("lines", "h", None, 1, 0),
        ("codes", None, None, 2, 1),
    ])


def test_only_real_changes_of_a_registry_record_are_drift(spark):
    # made-up registry records for the test
    schema = """record_id long, extract_date date, number string, enumeration_type string,
        basic struct<first_name: string, last_name: string, organization_name: string, authorized_official_first_name: string, authorized_official_last_name: string>,
        taxonomies array<struct<code: string, desc: string, primary: boolean>>,
        addresses array<struct<address_purpose: string, address_1: string, address_2: string, city: string, postal_code: string>>"""
    home, office = ("MAILING", "1 Road", None, "Town", "1"), ("LOCATION", "2 Road", "", "Town", "1")
    ann, eve = ("Ann", "Lee", None, None, None), ("Eve", "Lee", None, None, None)
    march, april, may = D(2026, 3, 2), D(2026, 4, 1), D(2026, 5, 4)
    records = [
        (1, march, "1", "NPI-1", ann, [("a", "x", True), ("b", "x", None)], [home, office]),
        (2, april, "1", "NPI-1", ann, [("b", "y", False), None, ("a", "x", True)], [(*office[:2], None, *office[3:]), home, home]),
        (3, may, "1", "NPI-1", eve, None, [home]),
        (4, march, "2", "NPI-1", None, [], None),
        (6, may, "2", "NPI-1", ann, None, None),
        (5, may, "2", "NPI-1", None, None, None),
        (7, may, "3", "NPI-1", ann, None, None),
    ]
    assert _rows(trends.provider_registry_drift(spark.createDataFrame(records, schema))) == Counter([
        ("1", april, may, True, True, True),
        ("2", march, may, True, False, False),
    ])


def test_figures_keep_missing_values(spark):
    report = spark.createDataFrame([("x", None, 1, None, "good")], "Provider string, Department string, n int, rate double, rating string")
    assert _rows(reports.figures(report, "r", ["Provider", "Department"])) == Counter([("r", "x|", "n", 1.0), ("r", "x|", "rate", None)])


def test_reports_agree_over_raw_and_published_tables(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    found = jobs.published_star_reports(spark, data_dir)
    alone = reports.figures(jobs.kpi_summary(spark, data_dir), "kpi_summary", jobs.kpi_summary(spark, data_dir).columns[:1])
    assert _rows(found.where("report = 'kpi_summary'")) == _rows(alone)
    assert {r.report for r in found.select("report").distinct().collect()} == {r.__name__ for r in jobs.REPORTS}


def test_the_fact_of_the_last_day_is_todays(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    today = jobs.fact_transactions(spark, data_dir).drop("refreshed_at")
    assert _rows(jobs.fact_as_known_on(spark, data_dir, D(2100, 1, 1))) == _rows(today)
    assert jobs.fact_as_known_on(spark, data_dir, D(1900, 1, 1)).count() == 0
