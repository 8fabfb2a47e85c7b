"""History replay, streaming merges and identity resolution on small built rows."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from revcycle import jobs
from revcycle.models.identity import connected_labels, patient_identity_resolution
from revcycle.plans.replay import replay_by_merges, replay_history
from revcycle.plans.silver import HistorySpec
from revcycle.session import shared_dir
from revcycle.sources.tables import read_table

ROWS = "k STRING, d DATE, a INT, b STRING"


def _day_stamp(d):
    return F.to_timestamp(d)


def _spec() -> HistorySpec:
    return HistorySpec(key="k", stage=lambda df: df, order=["d"], exclude_from_compare=("d",))


def test_one_pass_replay_equals_day_by_day_merges(spark):
    shared_dir(spark)
    rng = random.Random(7)
    days = [date(2026, 1, i) for i in (1, 2, 3, 5)]
    rows = [
        (rng.choice(["k1", "k2", "k3", None]), rng.choice(days), rng.choice([0, 1, None]), rng.choice(["x", None]))
        for _ in range(60)
    ]
    # a key flipping back to an earlier content, and an exact repeat on a later day
    rows += [("k9", days[0], 1, "x"), ("k9", days[1], 2, "x"), ("k9", days[2], 1, "x"), ("k9", days[3], 1, "x")]
    staged = spark.createDataFrame(rows, ROWS)
    one_pass = Counter(tuple(r) for r in replay_history(_spec(), staged, "d", _day_stamp).collect())
    looped = Counter(tuple(r) for r in replay_by_merges(_spec(), staged, "d", _day_stamp).collect())
    assert one_pass == looped


def test_streams_read_tables_of_many_part_files(spark, data_root, tmp_path):
    small = os.path.join(data_root, "sf0.001")
    for name in ("claims_landing", "emr_transactions"):
        read_table(spark, small, name).repartition(5).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.claims_stream_ingest, jobs.transactions_stream_merge, jobs.streaming_daily_collections):
        assert Counter(map(tuple, job(spark, str(tmp_path)).collect())) == Counter(map(tuple, job(spark, small).collect()))


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for rid, key in edges:
        find(rid)
        parent[find(("key", key))] = find(rid)
    groups = {}
    for rid, _ in edges:
        groups.setdefault(find(rid), set()).add(rid)
    return {rid: min(g) for g in groups.values() for rid in g}


def test_connected_labels_match_union_find(spark):
    rng = random.Random(3)
    edges = {(f"r{i:03d}", f"key{rng.randrange(60)}") for i in range(120) for _ in range(rng.choice([1, 1, 2]))}
    # a long chain, so labels must travel many hops, and one hot key shared by many records
    edges |= {(f"c{i:03d}", f"chain{i}") for i in range(40)} | {(f"c{i + 1:03d}", f"chain{i}") for i in range(39)}
    edges |= {(f"r{i:03d}", "hot") for i in range(0, 120, 3)}
    df = spark.createDataFrame(sorted(edges), "rid STRING, key STRING")
    got = {r["rid"]: r["label"] for r in connected_labels(df).collect()}
    assert got == _components(edges)


PATIENTS = (
    "Patient_Key STRING, SRC_PatientID STRING, datasource STRING, SRC_ModifiedDate TIMESTAMP, FirstName STRING, "
    "LastName STRING, SSN STRING, PhoneNumber STRING, DOB DATE, Address STRING"
)


def test_identity_links_people_across_hospitals_despite_noise(spark):
    from datetime import datetime

    t1, t2 = datetime(2025, 1, 1), datetime(2026, 1, 1)
    dob = date(1980, 5, 17)
    # made-up patients for the test
    rows = [
        ("A1-hos-a", "A1", "hos-a", t1, "José", "Álvarez", "123-45-6789", "555-0100", dob, "1 Main St"),
        ("A1-hos-a", "A1", "hos-a", t2, "José", "Álvarez", "123-45-6789", "555-0199", dob, "9 Elm Rd"),
        ("B7-hos-b", "B7", "hos-b", t1, "Jose", "Alvarez", "123456789", "555-0300", dob, "2 Oak Ave"),
        ("B9-hos-b", "B9", "hos-b", t1, "Jose", "Alvares", None, "555-0400", dob, None),
        ("A2-hos-a", "A2", "hos-a", t1, "Maria", "Lopez", "987-65-4321", "555-0500", date(1990, 2, 3), "3 Pine"),
        ("B3-hos-b", "B3", "hos-b", t1, "Mario", "Lopes", "111-22-3333", None, date(1991, 2, 3), None),
        ("A3-hos-a", "A3", "hos-a", t1, None, None, None, None, None, None),
        ("A3-hos-a", "A3", "hos-a", t1, None, None, None, None, None, None),
    ]
    out = patient_identity_resolution(spark.createDataFrame(rows, PATIENTS)).collect()
    person = {}
    for r in out:
        person.setdefault(r["Patient_Key"], set()).add(r["person_id"])
    assert all(len(v) == 1 for v in person.values())
    pid = {k: next(iter(v)) for k, v in person.items()}
    assert pid["A1-hos-a"] == pid["B7-hos-b"] == pid["B9-hos-b"]
    assert len({pid["A1-hos-a"], pid["A2-hos-a"], pid["B3-hos-b"], pid["A3-hos-a"]}) == 4
    linked = [r for r in out if r["Patient_Key"] == "B7-hos-b"][0]
    assert (linked["person_records"], linked["person_hospitals"]) == (4, 2)
    assert sum(1 for r in out if r["Patient_Key"] == "A3-hos-a") == 1


def test_twins_who_share_a_phone_stay_apart(spark):
    # made-up patients for the test
    dob = date(2001, 4, 5)
    twins = [("A1", "Anna", "123-45-6789"), ("A2", "Peter", "123-45-6780")]
    rows = [(f"{i}-hos-a", i, "hos-a", None, name, "Berg", ssn, "555-0100", dob, "1 Main St") for i, name, ssn in twins]
    found = patient_identity_resolution(spark.createDataFrame(rows, PATIENTS))
    assert found.select("person_id").distinct().count() == 2


def test_namesakes_born_on_one_day_stay_apart(spark):
    # made-up patients for the test: two numbers, one name; who has no number could be either of them
    dob = date(2001, 4, 5)
    people = [("A1", "Anna", "Berg", "123-45-6789", "555-0101"), ("B1", "Ana", "Berg", "987-65-4321", "555-0102"), ("B2", "Anna", "Berg", None, "555-0103")]
    # this one is told from them by name, but linked to one by phone and to another record by name
    people += [("A3", "Anna", "Moss", None, "555-0101"), ("B3", "Ána", "Moss", "", None)]
    rows = [(f"{i}-hos-{i[0].lower()}", i, f"hos-{i[0].lower()}", None, first, last, ssn, phone, dob, None) for i, first, last, ssn, phone in people]
    found = patient_identity_resolution(spark.createDataFrame(rows, PATIENTS)).collect()
    person = {r.SRC_PatientID: r.person_id for r in found}
    assert len({person[i] for i in ("A1", "B1", "B2")}) == 3
    assert person["A1"] == person["A3"] == person["B3"]


@pytest.mark.parametrize("n", [1])
def test_identity_keeps_every_record(spark, data_root, n):
    from revcycle.plans.silver import staged_patients
    from revcycle.sources.tables import read_table

    folder = f"{data_root}/odd"
    staged = staged_patients(read_table(spark, folder, "patients_hosa"), read_table(spark, folder, "patients_hosb"))
    out = patient_identity_resolution(staged)
    distinct_records = staged.where("Patient_Key IS NOT NULL").dropDuplicates(
        ["Patient_Key", "SRC_ModifiedDate", "FirstName", "LastName", "SSN", "PhoneNumber", "DOB", "Address"]
    )
    assert out.count() == distinct_records.count()
    assert out.groupBy("Patient_Key").agg(F.countDistinct("person_id").alias("n")).where("n > 1").count() == 0
