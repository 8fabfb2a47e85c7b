"""Diagnosis code upserts over built batches: the kept-current form and the flag-clearing form."""

from __future__ import annotations

from datetime import date

from revcycle.plans.silver import ICD_SCHEMA, icd_upsert_as_written, silver_icd_codes

D1, D2, D3 = date(2026, 1, 1), date(2026, 2, 1), date(2026, 3, 1)


def _rows(spark, rows):
    return spark.createDataFrame([(c, "ICD-10", d, day, day, True) for c, d, day in rows], ICD_SCHEMA)


def _by_code(df):
    return {r["icd_code"]: (r["code_description"], r["inserted_date"], r["updated_date"], r["is_current_flag"]) for r in df.collect()}


def test_changed_description_overwrites_and_stays_current(spark):
    first = silver_icd_codes(None, _rows(spark, [("A00", "cholera", D1), ("A01", None, D1), ("A01", "typhoid", D1)]))
    assert _by_code(first) == {"A00": ("cholera", D1, D1, True), "A01": ("typhoid", D1, D1, True)}
    second = silver_icd_codes(first, _rows(spark, [("A00", "cholera, classic", D2), ("A01", "typhoid", D2), ("B00", "herpes", D2)]))
    assert _by_code(second) == {
        "A00": ("cholera, classic", D1, D2, True),
        "A01": ("typhoid", D1, D1, True),
        "B00": ("herpes", D2, D2, True),
    }


def test_as_written_form_clears_the_flag_for_good_and_ignores_nulls(spark):
    first = icd_upsert_as_written(None, _rows(spark, [("A00", "cholera", D1), ("A01", "typhoid", D1)]))
    second = icd_upsert_as_written(first, _rows(spark, [("A00", "cholera, classic", D2), ("A01", None, D2)]))
    assert _by_code(second) == {"A00": ("cholera, classic", D1, D2, False), "A01": ("typhoid", D1, D1, True)}
    third = icd_upsert_as_written(second, _rows(spark, [("A00", "cholera, classic", D3)]))
    assert _by_code(third)["A00"] == ("cholera, classic", D1, D2, False)
