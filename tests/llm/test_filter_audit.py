"""The filter audit against applying every order of filters one after another."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from revcycle.llm.filter_audit import audit_filters
from tests.llm.brute import words


def failed(rows) -> list[str]:
    """The letters of the filters that each (id, text, lang) row fails."""
    found = []
    for doc, text, _ in rows:
        text = text or ""
        w = words(text)
        tests = {
            "A": len(w) < 200,
            "B": 100 * len(set(w)) < 50 * len(w),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in rows),
        }
        found.append("".join(name for name, fails in tests.items() if fails))
    return found


def audit(rows, labels):
    """Rows of the audit, from removing documents step by step."""
    good, toxic = ({doc for doc, *marks in labels if marks[i] == 1} for i in (0, 1))
    found = {}
    for part in {lang or "" for *_, lang in rows}:
        here = [(doc, fails) for (doc, _, lang), fails in zip(rows, failed(rows)) if (lang or "") == part]
        total = Counter()
        for order in itertools.permutations("ABCDE"):
            left = here
            for step, name in enumerate(order, 1):
                lost = [(doc, fails) for doc, fails in left if name in fails]
                left = [x for x in left if name not in x[1]]
                total[name] += len(lost)
                found[part, "".join(order), step] = [
                    len(left), len(lost), sum(name in f for _, f in here) - len(lost), sum(f == name for _, f in here),
                    sum(doc in good for doc, _ in lost), sum(doc in toxic for doc, _ in lost),
                ]
        for (p, order, step), row in found.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {key: tuple(row) for key, row in found.items()}


def test_audit_equals_applying_all_orders(spark):
    rng = random.Random(3)
    rows = [(None, "a b", "en"), (None, None, None), (0, "", "en"), (1, None, "en"), (2, "ÄÖ | é", ""), (2, "twice", "en"), (2, "twice", "en"), (9000, "X" * 50_000, "de")]
    for doc in range(10, 400):
        vocabulary = [f"w{i}" for i in range(rng.choice([30, 500]))]
        text = " ".join(rng.choices(vocabulary, k=rng.choice([20, 199, 200, 320])))
        rows.append((doc, text + rng.choice(["", "", " $5", " " + "LOUD " * 20]), rng.choice(["en", "en", "de", None])))
    rows += [(doc + 1000, text, rng.choice(["en", "fr"])) for doc, text, _ in rows[8:200] for _ in range(2)]
    labels = [(doc, rng.choice([0, 1, None]), rng.choice([0, 1])) for doc, *_ in rows if doc and doc % 3 == 0]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS part", "'x' AS good").repartition(4)
    found = audit_filters(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == audit(rows, labels)
    assert found.count() == 600 * 4
    assert len({f for f in failed(rows)}) > 12
    assert audit_filters(documents.limit(0), documents.selectExpr("doc_id", "1 AS quality", "1 AS toxic").limit(0)).count() == 0
