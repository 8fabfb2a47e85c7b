"""Bundles, settlement, survival, reach, similar names and profiles against plain-Python versions."""

from __future__ import annotations

import contextlib
import io
import itertools
import os
import random
from collections import Counter, defaultdict, deque
from datetime import date, timedelta

import pytest

from revcycle import jobs
from revcycle.plans import care, payments, profile, registry
from revcycle.sources import store


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


# --- bundles ---------------------------------------------------------------------------


def bundles(baskets: list[set], least: int):
    """(other codes, expected code) -> counts, by trying every set of codes that some basket holds."""
    held = Counter(s for b in baskets for n in range(1, len(b) + 1) for s in itertools.combinations(sorted(b), n))
    found = {}
    for codes, n in held.items():
        if len(codes) > 1 and n >= least:
            for code in codes:
                others = tuple(c for c in codes if c != code)
                found[",".join(others), code] = (n, held[others] - n)
    return found, held


def test_bundles_equal_a_count_of_all_sets(spark):
    rng = random.Random(4)
    lines = [(f"E{e}", rng.choice("ab"), None if rng.random() < 0.1 else str(int(rng.expovariate(0.3)))) for e in range(400) for _ in range(rng.randrange(1, 6))]
    fact = spark.createDataFrame(lines + lines[:50], "EncounterID string, datasource string, ProcedureCode string")
    baskets = defaultdict(set)
    for encounter, source, code in lines:
        baskets[source, encounter] |= {code} - {None}
    encounters = care.encounter_codes(fact).cache()
    share = 0.01
    expected, held = bundles(list(baskets.values()), max(2, -(-len(baskets) // 100)))
    found = care.procedure_bundles(encounters, share).cache()
    assert {(r.other_codes, r.expected_code): (r.together_count, r.missing_count) for r in found.collect()} == expected
    for r in found.collect():
        confidence = r.together_count / (r.together_count + r.missing_count)
        assert r.confidence == pytest.approx(confidence)
        assert r.lift == pytest.approx(confidence / (held[(r.expected_code,)] / len(baskets)))
    lacking = Counter((r.other_codes, r.expected_code) for r in care.missing_codes(encounters, found, 0.3).collect())
    assert lacking == Counter({(r.other_codes, r.expected_code): r.missing_count for r in found.collect() if r.confidence >= 0.3 and r.missing_count})
    assert care.procedure_bundles(encounters.limit(0)).count() == 0


# --- settlement ---------------------------------------------------------------------------


def settle(lines):
    """Cents by paying and settled line, taking debts and credits from two queues."""
    debts, credits = defaultdict(list), defaultdict(list)
    for patient, line, billed, served, paid, paid_on in lines:
        for cents, on, more, less in ((billed, served, debts, credits), (paid, paid_on, credits, debts)):
            if cents:
                (more if cents > 0 else less)[patient].append((on is None, on or date.min, line, abs(cents)))
    moved = Counter()
    for patient in debts:
        owed, given = deque(sorted(debts[patient])), deque(sorted(credits[patient]))
        while owed and given:
            (*debt, left), (*credit, rest) = owed.popleft(), given.popleft()
            step = min(left, rest)
            moved[patient, credit[2], debt[2]] += step
            if left > step:
                owed.appendleft((*debt, left - step))
            if rest > step:
                given.appendleft((*credit, rest - step))
    return {(*key, cents) for key, cents in moved.items()}


@pytest.mark.parametrize("at_once", [5, 20_000])
def test_every_cent_settles_the_oldest_debt(spark, at_once):
    rng = random.Random(2)
    lines = []
    for n in range(600):
        patient = "hot" if n % 3 else f"p{n % 40}"  # one patient holds two thirds of all lines
        day = date(2025, 1, 1) + timedelta(rng.randrange(60))
        paid = rng.choice([None, 0, 500, 12345, -700])
        paid_on = rng.choice([None, day, day + timedelta(20)])
        lines.append((patient, f"L{n:04}", rng.choice([None, 0, 1, 999, 10_000, -300]), day, paid, paid_on))
    rows = [(p, line, None if b is None else b / 100, s, None if c is None else c / 100, d) for p, line, b, s, c, d in lines]
    fact = spark.createDataFrame(rows, "FK_PatientID string, TransactionID string, Amount double, ServiceDate date, PaidAmount double, PaidDate date")
    assert _rows(payments.payment_allocation(fact, at_once)) == Counter(settle(lines))
    assert payments.payment_allocation(fact.limit(0)).count() == 0


def test_settlement_joins_lines_only_once(spark):
    columns = "FK_PatientID string, TransactionID string, Amount double, ServiceDate date, PaidAmount double, PaidDate date"
    fact = spark.createDataFrame([("p", "t", 1.0, date(2026, 1, 1), 1.0, date(2026, 1, 2))], columns)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        payments.payment_allocation(fact).explain("simple")
    assert plan.getvalue().count("Join") == 1


def test_settlement_shuffles_the_entries_of_a_fact_once(spark):
    columns = "FK_PatientID string, TransactionID string, Amount double, ServiceDate date, PaidAmount double, PaidDate date"
    lines = [("p", "t", 1.0, date(2026, 1, 1), 1.0, date(2026, 1, 2)), (None, "u", 2.0, date(2026, 1, 1), 2.0, None)]
    found = payments.payment_allocation(spark.createDataFrame(lines, columns))
    assert [tuple(r) for r in found.collect()] == [("p", "t", "t", 100)]
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        found.explain("simple")
    assert "ReusedExchange" in plan.getvalue()


# --- survival and reach ---------------------------------------------------------------------


def test_open_lines_lower_the_number_at_risk_only(spark):
    d = date(2025, 1, 1)
    lines = [("A", d, d), ("A", d, d + timedelta(5)), ("A", d, None), ("A", date(2025, 1, 8), None), ("A", d, date(2030, 1, 1)), (None, d, date(2024, 1, 1))]
    table = spark.createDataFrame([(*line, True, False) for line in lines], "PayorID string, ServiceDate date, PaidDate date, is_current boolean, is_quarantined boolean")
    found = payments.payment_survival_curve(table, date(2025, 1, 10))
    assert _rows(found) == Counter([("A", 0, 5, 1, 0.8), ("A", 5, 3, 1, 0.8 * (1 - 1 / 3)), (None, 0, 1, 1, 0.0)])


def test_reach_is_close_to_exact_counts_for_every_span(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.1")
    found = jobs.patient_reach_by_period(spark, data_dir, str(tmp_path)).collect()
    seen, lines = defaultdict(lambda: defaultdict(set)), Counter()
    for r in jobs.fact_transactions(spark, data_dir).selectExpr("datasource AS s", "date_format(ServiceDate, 'yyyy-MM') AS m", "FK_PatientID AS p").collect():
        seen[r.s][r.m].add(r.p)
        lines[r.s, r.m] += 1
    assert len(found) == sum(len(months) * (len(months) + 1) // 2 for months in seen.values())
    for r in found:
        months = [m for m in seen[r.datasource] if r.from_month <= m <= r.to_month]
        assert r.line_count == sum(lines[r.datasource, m] for m in months)
        assert r.approx_patients == pytest.approx(len(set().union(*(seen[r.datasource][m] for m in months))), rel=0.05)
    assert store.read_current(spark, f"{tmp_path}/monthly_patients").count() == sum(map(len, seen.values()))


# --- similar names -----------------------------------------------------------------------------


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_names_match_within_two_edits(spark):
    rng = random.Random(6)
    firsts, lasts = ["Ana", " ana ", "Ann", "Zoë", "Zoe", None, "", "J"], ["Li", "Lie", "O'Neil", "Oneill", "García", "Garcia", None, "L"]
    people = [(str(n), rng.choice(firsts), rng.choice(lasts), rng.choice([None, "", "", "Clinic"])) for n in range(60)] + [("7", "Ana", "Li", "")]
    providers = [(f"P{n % 25}", rng.choice(firsts), rng.choice(lasts), rng.choice([3, 900 + n % 25])) for n in range(40)]
    found = registry.provider_name_match(
        spark.createDataFrame(providers, "ProviderID string, FirstName string, LastName string, NPI long"),
        spark.createDataFrame(people, "npi_id string, first_name string, last_name string, organisation_name string"),
    )

    def name(first, last):
        return f"{(first or '').strip()} {(last or '').strip()}".lower()

    expected = {}
    for provider, first, last, number in providers:
        if str(number) not in {p[0] for p in people}:
            expected.setdefault((provider, number), {})
            for npi, other_first, other_last, organisation in people:
                names = name(first, last), name(other_first, other_last)
                if not organisation and " " not in names and (d := edits(*names)) <= 2:
                    best = expected[provider, number]
                    best[npi] = min(d, best.get(npi, d))
    rows = Counter((*key, npi, d) for key, best in expected.items() for npi, d in (best or {None: None}).items())
    assert _rows(found) == rows
    assert any(r[2] is None for r in rows) and any(r[3] == 2 for r in rows)


# --- profile -------------------------------------------------------------------------------------


def test_profile_counts_values_exactly(spark):
    rows = [("b", 1, [1, None], ("x", None)), ("a", 1, [None, 1], ("x", None)), ("a", None, [], (None, "x")), ("b", 2, None, None), (" ", 2, [], None), (None, 2, [1, None], None)]
    things = spark.createDataFrame(rows, "t string, n int, l array<int>, s struct<p: string, q: string>")
    found = _rows(profile.column_profile({"things": things, "none": things.select("t").limit(0)}))
    assert found == Counter([
        ("things", "t", 6, 1, 1, 3, 2, "a"),
        ("things", "n", 6, 1, 0, 2, 3, None),
        ("things", "l", 6, 1, 0, 3, 2, None),
        ("things", "s", 6, 3, 0, 2, 2, None),
        ("none", "t", 0, 0, 0, 0, 0, None),
    ])


def test_profile_of_zeros_and_of_instants_that_share_a_local_time(spark):
    rows = spark.sql("SELECT explode(array(0.0D, -0.0D)) AS x").selectExpr("x", "timestamp_seconds(1761438600 + 3600 * monotonically_increasing_id()) AS t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert {r.column_name: r.distinct_count for r in profile.column_profile({"x": rows}).collect()} == {"x": 1, "t": 2}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
