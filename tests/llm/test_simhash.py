"""SimHash groups against fingerprints and links worked out in plain Python."""

from __future__ import annotations

import itertools
import random

import pytest
import xxhash

from revcycle.llm import simhash
from tests.llm.brute import words


def fingerprint(text) -> int:
    w = words(text, lower=True)
    runs = [" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def groups(prints: list[int]) -> list[int]:
    """The smallest row number that links of at most four bits lead to, for each row."""
    group = list(range(len(prints)))
    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def texts() -> list[str | None]:
    """Copies with a few changed words, short texts, odd white space, repeats, and rows without words."""
    rng = random.Random(5)
    found = [None, "", " \t\n", "one", "One", "one  two", "one two", "Été one two three", "x" * 200_000]
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([8, 60, 300]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(9)}"
            found.append(rng.choice([" ", "\n", "  \t"]).join(copy))
    return found


@pytest.mark.parametrize("options", [{}, {"tables": 2}, {"tables": 4, "crowded": 3}])
def test_groups_equal_a_comparison_of_all_pairs(spark, options):
    rows = [(f"{i:03}", text, "other") for i, text in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id string, text string, fingerprint string").repartition(5)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(docs, **options).collect()}
    prints = [fingerprint(text) for _, text, _ in rows]
    expected = {f"{i:03}": (f"{p:016x}", f"{g:03}") for i, (p, g) in enumerate(zip(prints, groups(prints)))}
    assert found == expected
    assert 3 < len({g for _, g in found.values()}) < len(rows) - 40


def test_fingerprints_at_the_limit_meet_in_some_table():
    for count in (2, 3, 4, 5):
        cut = simhash.segments(count)
        assert sum(width for _, width, _ in cut) == 64
        assert sum(radius + 1 for *_, radius in cut) == simhash.LIMIT + 1


def test_rows_without_id_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b"), (None, "else")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id) for r in simhash.simhash_groups(docs).collect() if r.fingerprint != f"{fingerprint('else'):016x}")
    assert found == [(0, 7), (7, 7), (7, 7)]
    assert simhash.simhash_groups(docs.where("doc_id IS NULL AND text = 'else'")).first().component_id is None
    assert simhash.simhash_groups(docs.limit(0)).count() == 0
