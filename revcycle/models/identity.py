"""Linking patient records of the same person across hospitals and versions.

Every record (a distinct staged patient row: one hospital's version of one
patient) emits a few identity keys that survive typical noise.  Two prove that
records belong to one person:

* its own source key, so versions of one hospital patient stay together;
* SSN digits with birth date (the SSN's punctuation and spacing ignored).

Two are only signs of it, as namesakes may be born on one day:

* the phonetic codes (soundex) of first and last name, accents removed, with birth date;
* phone digits and the sound of the first name with birth date, so twins who
  share a phone stay apart.

Groups with an SSN are settled by proof alone.  Signs link groups without one to
each other, and to a group with an SSN if they point to no other such group, so
people with different numbers are never joined, not even by way of others.

The groups are the connected components of the record-key graph, found by label
propagation: each record starts with its own id as label; each round every key
takes the smallest label among its records and every record the smallest label
among its keys.  No record pairs are ever formed, so a key held by very many
records costs one aggregate, not a quadratic number of comparisons.  Labels are
checkpointed each round (into the shared checkpoint folder) to cut lineage.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.session import shared_dir

SSN = "ssn:"
#: Accented Latin letters, and each one's letter without the accent.
_ACCENTED = [chr(c) for c in range(0xC0, 0x250) if unicodedata.normalize("NFKD", chr(c))[0].isascii()]
_PLAIN = [unicodedata.normalize("NFKD", c)[0] for c in _ACCENTED]


def _letters(c: str):
    plain = F.translate(F.trim(F.col(c)), "".join(_ACCENTED), "".join(_PLAIN))
    return F.regexp_replace(F.lower(plain), "[^a-z]", "")


def _digits(c: str):
    return F.regexp_replace(F.col(c), "[^0-9]", "")


def identity_keys(records: DataFrame) -> DataFrame:
    """The identity keys of each record, ``rid``; keys with a missing part are skipped.

    ``is_proof`` tells keys that only one person has from mere signs.
    """
    first, last = _letters("FirstName"), _letters("LastName")
    ssn, phone = _digits("SSN"), _digits("PhoneNumber")
    dob = F.col("DOB").cast("string")
    proofs = [F.concat(F.lit("source:"), F.col("Patient_Key")), F.when(F.length(ssn) == 9, F.concat(F.lit(SSN), ssn, F.lit("|"), dob))]
    signs = [
        F.when((F.length(first) > 0) & (F.length(last) > 0), F.concat(F.lit("name:"), F.soundex(first), F.soundex(last), F.lit("|"), dob)),
        F.when((F.length(phone) >= 7) & (F.length(first) > 0), F.concat(F.lit("phone:"), phone, F.soundex(first), F.lit("|"), dob)),
    ]
    keys = F.array(*[F.struct(key.alias("key"), F.lit(is_proof).alias("is_proof")) for is_proof, some in ((True, proofs), (False, signs)) for key in some])
    return records.select("rid", F.inline(keys)).where("key IS NOT NULL").distinct()


def connected_labels(edges: DataFrame) -> DataFrame:
    """(rid, label): the smallest rid of each record's connected component in the record-key graph.

    Each round moves labels one hop through the keys and then jumps every label
    to its own label (pointer jumping), so long chains settle in a number of
    rounds that grows with the logarithm of their length.  Labels only ever
    decrease, so the loop always ends; it runs until no label changes.
    """
    shared_dir(edges.sparkSession)
    edges = edges.checkpoint()
    labels = edges.select("rid").distinct().withColumn("label", F.col("rid")).checkpoint()
    while True:
        key_label = edges.join(labels, "rid").groupBy("key").agg(F.min("label").alias("label"))
        proposed = edges.join(key_label, "key").groupBy("rid").agg(F.min("label").alias("proposed"))
        hopped = labels.join(proposed, "rid").select("rid", F.least("label", "proposed").alias("label"))
        jumped = (
            hopped.alias("r")
            .join(hopped.alias("l"), F.col("r.label") == F.col("l.rid"))
            .select(F.col("r.rid").alias("rid"), F.least(F.col("r.label"), F.col("l.label")).alias("label"))
            .checkpoint()
        )
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "rid").where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def person_labels(keys: DataFrame) -> DataFrame:
    """(rid, label): the person that each record's :func:`identity_keys` lead to."""
    keys = keys.checkpoint()
    proven = connected_labels(keys.where("is_proof").select("rid", "key")).withColumnRenamed("label", "group")
    grouped = keys.join(proven, "rid")
    numbered = grouped.where(F.col("key").startswith(SSN)).select("group").distinct()
    signs = grouped.where("NOT is_proof").select("group", "key").distinct()
    loose = signs.join(numbered, "group", "left_anti").select(F.col("group").alias("rid"), "key")
    clusters = connected_labels(loose).withColumnRenamed("label", "cluster")
    pointed_at = signs.join(numbered, "group", "left_semi").groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    hosts = loose.join(pointed_at, "key").join(clusters, "rid").groupBy("cluster").agg(F.min("low").alias("host"), F.max("high").alias("other"))
    hosts = hosts.where("host = other").select("cluster", "host")
    placed = clusters.join(hosts, "cluster", "left").select(F.col("rid").alias("group"), F.coalesce("host", "cluster").alias("person"))
    return proven.join(placed, "group", "left").select("rid", F.coalesce("person", "group").alias("label"))


def patient_identity_resolution(staged_patients: DataFrame) -> DataFrame:
    """One row per distinct patient record with ``person_id``, the group it belongs to."""
    told_apart_by = ["Patient_Key", "SRC_ModifiedDate", "FirstName", "LastName", "SSN", "PhoneNumber", "DOB", "Address"]
    records = staged_patients.where(F.col("Patient_Key").isNotNull()).dropDuplicates(told_apart_by)
    records = records.withColumn(
        "rid", F.concat_ws("|", F.col("Patient_Key"), F.col("SRC_ModifiedDate").cast("string"), F.xxhash64(*told_apart_by).cast("string"))
    )
    labels = person_labels(identity_keys(records))
    linked = records.join(labels, "rid")
    sizes = linked.groupBy("label").agg(
        F.count(F.lit(1)).alias("person_records"), F.countDistinct("datasource").alias("person_hospitals")
    )
    return linked.join(sizes, "label").select(
        "Patient_Key", "SRC_PatientID", "datasource", "SRC_ModifiedDate", "FirstName", "LastName", "DOB",
        F.col("label").alias("person_id"), "person_records", "person_hospitals",
    )
