"""Audit how text filters interact, in every order in which they can be applied.

Five filters give 120 orders of five steps, 600 in all.  What happens at each of
them to a document depends only on which filters it fails, so a document is
reduced to that set.  Every set has one big integer with a field for each
outcome at each step; the integers of a part's documents are added up and taken
apart again.  Fields hold 64 bits, more than any number of rows.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
ORDERS = list(itertools.permutations(range(len(FILTERS))))
STEPS = len(ORDERS) * len(FILTERS)
#: What a step can do to a document that was not simply removed before: one field each.
OUTCOMES = ("kept", "removed", "redundant")
FIELD_BYTES = 8

WORD = r"[^\x20\x09-\x0D]+"
RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(documents: DataFrame) -> DataFrame:
    """Add ``fails``: bits of the filters that a document's own text fails.

    A: under 200 words.  B: fewer than half of the words are different.  C: over
    3% capitals A-Z.  D: any of ``#$%&*|``.  Null text is empty.
    """
    measured = documents.withColumn("_words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    measured = measured.withColumns({"_n": F.size("_words"), "_different": F.size(F.array_distinct("_words"))}).drop("_words")
    tests = [
        F.col("_n") < 200,
        100 * F.col("_different") < 50 * F.col("_n"),
        100 * F.regexp_count("text", F.lit("[A-Z]")).cast("long") > 3 * F.char_length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    bits = functools.reduce(lambda a, b: a + b, (test.cast("int") * (1 << i) for i, test in enumerate(tests)))
    return measured.withColumn("fails", bits).drop("_n", "_different")


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good and toxic ones for each ``part`` and set of failed filters.

    Filter E fails for a text that a smaller id has too.  A row without an id
    passes it, and is smaller than none.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("part"))
    rows = text_failures(texts).select("doc_id", "part", "fails", F.sha2("text", 256).alias("digest"))
    first = rows.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.bool_or(F.col(c) == 1), F.lit(False)).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))])
    copied = F.col("doc_id").isNotNull() & F.col("first").isNull()
    judged = rows.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
    return judged.groupBy("part", (F.col("fails") + copied.cast("int") * 16).alias("fails")).agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )


def _pack(fields: Iterable[int]) -> int:
    return int.from_bytes(np.fromiter(fields, "<u8").tobytes(), "little")


def _unpack(packed: int) -> np.ndarray:
    """Fields as rows of one step each, with one column for each outcome."""
    return np.frombuffer(packed.to_bytes(STEPS * len(OUTCOMES) * FIELD_BYTES, "little"), "<u8").reshape(STEPS, -1).astype(np.int64)


@functools.cache
def outcomes(fails: int) -> int:
    """The big integer of a set of failed filters: 1 in the field of each outcome that happens."""
    fields = []
    for order in ORDERS:
        removed = False
        for step in order:
            failed = bool(fails >> step & 1)
            fields += [not removed and not failed, not removed and failed, removed and failed]
            removed |= failed
    return _pack(fields)


def _audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """All steps of one part, from its at most 32 rows of counts."""
    rows = list(counts[["fails", "documents", "good", "toxic"]].astype(object).itertuples(index=False))
    everyone, good, toxic = (_unpack(sum(outcomes(int(r.fails)) * int(getattr(r, which)) for r in rows)) for which in ("documents", "good", "toxic"))
    step_filter = np.array(ORDERS).ravel()
    alone = np.array([sum(int(r.documents) for r in rows if r.fails == 1 << i) for i in range(len(FILTERS))])
    by_filter = np.array([everyone[step_filter == i, 1].sum() for i in range(len(FILTERS))])
    return pd.DataFrame({
        "part": counts["part"].iloc[0],
        "filter_order": np.repeat(["".join(FILTERS[i] for i in order) for order in ORDERS], len(FILTERS)),
        "step": np.tile(np.arange(1, len(FILTERS) + 1), len(ORDERS)),
        **{name: everyone[:, i] for i, name in enumerate(OUTCOMES)},
        "unique_fails": alone[step_filter],
        "good_lost": good[:, 1],
        "toxic_lost": toxic[:, 1],
        "shapley": by_filter[step_filter],
    })


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part`` (language; null is empty text), filter order and step.

    ``kept`` and ``removed`` count the documents that remain after the step and go
    at it, ``redundant`` those that fail its filter but went earlier,
    ``unique_fails`` those that fail no other filter, ``good_lost`` and
    ``toxic_lost`` the labelled ones that go, and ``shapley`` what the filter
    removes in all orders together.  An id with several labels has each that any
    of them gives.  Without documents there are no rows.
    """
    return failure_counts(documents, labels).groupBy("part").applyInPandas(_audit_part, RESULT)
