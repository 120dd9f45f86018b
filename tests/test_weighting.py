"""Weights that match the survey's mix to that of pay requests, against plain loops over the rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from paycast.operators.weighting import matching_weights
from paycast.plans.survey import clean_rows

COLUMNS = ["Country", "Age", "EdLevel", "DevType"]


def fitted(rows, wanted, rounds=10):
    weights = [1.0] * len(rows)
    for _ in range(rounds):
        for c in range(len(rows[0])):
            values = {r[c] for r in rows}
            target = Counter(w[c] for w in wanted if w[c] in values)
            held = defaultdict(float)
            for r, w in zip(rows, weights):
                held[r[c]] += w
            total, asked = sum(held.values()), sum(target.values())
            weights = [w and w * (target[r[c]] / asked) / (held[r[c]] / total) for r, w in zip(rows, weights)]
    return [w * len(rows) / sum(weights) for w in weights] if sum(weights) else [None] * len(rows)


def test_shares_follow_the_wanted_rows(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (3, "b", "x"), (4, "c", "y")], "id long, p string, q string")
    wanted = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "y"), ("b", "y"), ("unheard", "y")], "p string, q string")
    got = {r.id: r.weight for r in matching_weights(rows, wanted, "id", ["p", "q"], rounds=3).collect()}
    want = fitted([("a", "x"), ("a", "y"), ("b", "x"), ("c", "y")], [tuple(r) for r in wanted.collect()], 3)
    assert [got[i] for i in (1, 2, 3, 4)] == pytest.approx(want) and got[4] == 0 and sum(got.values()) == pytest.approx(4)
    assert {r.weight for r in matching_weights(rows, wanted.limit(0), "id", ["p", "q"], 1).collect()} == {None}
    assert matching_weights(rows.limit(0), wanted, "id", ["p", "q"], 1).count() == 0
