"""Return visits and the drivers of changed collections against plain-Python versions."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from revcycle.plans import care, trends

AS_OF = date(2026, 6, 30)
ENCOUNTERS = "datasource string, PatientID string, EncounterDate date, DepartmentID string, EncounterType string, is_current boolean, is_quarantined boolean"
FACT = "datasource string, FK_DeptID string, VisitType string, ServiceDate date, PaidDate date, Amount double, PaidAmount double"


def test_return_visits(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(900):
        day = None if rng.random() < 0.03 else AS_OF - timedelta(rng.randrange(-5, 400))
        patient = "P0" if rng.random() < 0.3 else f"P{rng.randrange(80)}"
        rows.append((rng.choice("ab"), patient, day, rng.choice(["D1", "D2", None]), rng.choice(["Surgery", "ER"]), rng.random() < 0.95, rng.random() < 0.05))
    rows += rows[:20]
    days = defaultdict(set)
    clean = [r for r in rows if r[5] and not r[6] and r[2] and r[2] <= AS_OF]
    for source, patient, day, *_ in clean:
        days[source, patient].add(day)
    waits = defaultdict(list)
    for source, patient, day, department, kind, *_ in clean:
        if day + timedelta(30) <= AS_OF:
            later = [(d - day).days for d in days[source, patient] if 1 <= (d - day).days <= 30]
            waits[source, department, kind].append(min(later, default=None))
    found = care.return_visits(spark.createDataFrame(rows, ENCOUNTERS), AS_OF).collect()
    assert len(found) == len(waits)
    for row in found:
        all_waits = waits[row.datasource, row.DepartmentID, row.EncounterType]
        back = [w for w in all_waits if w is not None]
        assert (row.visit_count, row.returned_count) == (len(all_waits), len(back))
        assert row.return_rate == pytest.approx(len(back) / len(all_waits))
        assert row.avg_days_to_return == (pytest.approx(sum(back) / len(back)) if back else None)
    assert care.return_visits(spark.createDataFrame([], ENCOUNTERS), AS_OF).count() == 0


def drivers(spark, rows):
    departments = spark.createDataFrame([("D1", "Surgery"), ("D2", "Urology")], "Dept_Id string, Name string")
    return trends.collection_change_drivers(spark.createDataFrame(rows, FACT), departments, AS_OF)


def line(day, amount, paid, department="D1", kind="ER", source="a", wait=10):
    return (source, department, kind, day, day + timedelta(wait), float(amount), float(paid))


BEFORE, AFTER = date(2024, 10, 1), date(2025, 10, 1)


@pytest.mark.parametrize(
    ("later", "effects"),
    [
        ([(100, 50)] * 4, (100, 0, 0, 0)),
        ([(200, 100)] * 2, (0, 0, 100, 0)),
        ([(100, 80)] * 2, (0, 0, 0, 60)),
        ([(300, 60)] * 3, (50, 0, 300, -270)),
    ],
)
def test_each_driver_is_told_from_the_others(spark, later, effects):
    rows = [line(BEFORE, 100, 50)] * 2 + [line(AFTER, *amounts) for amounts in later]
    (row,) = drivers(spark, rows).collect()
    assert (row.volume_effect, row.mix_effect, row.price_effect, row.rate_effect) == pytest.approx(effects)


def test_share_moves_between_departments(spark):
    rows = [line(BEFORE, 100, 50)] * 2 + [line(BEFORE, 100, 50, "D2")] * 2 + [line(AFTER, 100, 50)] * 3 + [line(AFTER, 100, 50, "D2")]
    found = {r.FK_DeptID: (r.volume_effect, r.mix_effect) for r in drivers(spark, rows).collect()}
    assert found == {"D1": (0, 50), "D2": (0, -50)}


def test_effects_add_up_to_the_change(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(800):
        day = AS_OF - timedelta(rng.randrange(900))
        paid = None if rng.random() < 0.2 else day + timedelta(rng.randrange(150))
        rows.append((rng.choice("ab"), rng.choice(["D1", "D2", "D9", None]), rng.choice(["ER", "Ward", None]), day, paid, rng.choice([0.0, None, 12.5, 99.99]), rng.choice([0.0, None, 10.0])))
    rows += [line(AFTER, 100, 40, source="new"), line(BEFORE, 100, 40, source="closed"), line(BEFORE, 100, 40, source="late", wait=91)]
    collected = defaultdict(float)
    for source, department, kind, day, paid, _, amount in rows:
        if paid and amount and (paid - day).days <= 90:
            period = "after" if date(2025, 4, 1) < day <= date(2026, 4, 1) else "before" if date(2024, 4, 1) < day <= date(2025, 4, 1) else None
            collected[source, department, kind, period] += amount
    found = drivers(spark, rows).collect()
    assert {"new", "closed", "late"} <= {r.datasource for r in found}
    for r in found:
        group = (r.datasource, r.FK_DeptID, r.VisitType)
        assert (r.collected_before, r.collected_after) == pytest.approx((collected[*group, "before"], collected[*group, "after"]))
        assert r.volume_effect + r.mix_effect + r.price_effect + r.rate_effect == pytest.approx(r.collected_after - r.collected_before, abs=1e-6)
    assert drivers(spark, []).count() == 0
