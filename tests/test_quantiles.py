"""Exact discrete quantiles and per-group medians against sorting in Python."""

from __future__ import annotations

import math
import random
from fractions import Fraction

from paycast.operators.quantiles import STAT_FRACTIONS, STAT_NAMES, discrete_quantiles, grouped_lower_median


def lower_median(xs):
    xs = sorted(xs)
    return xs[math.ceil(len(xs) / 2) - 1]


def test_grouped_lower_median_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(1, 500))) for _ in range(20000)]       # a third-of-the-table group
    rows += [("hot", 250.0)] * 5000                                            # with a repeated value
    rows += [(f"g{i}", float(rng.randint(1, 50))) for i in range(300) for _ in range(rng.randint(1, 30))]
    rows += [("one", 7.0), ("pair", 5.0), ("pair", 15.0), ("nulls", None), ("nulls", 3.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.respondents, r.median_x, r.max_x) for r in grouped_lower_median(df, "g", "x").collect()}
    groups = {}
    for g, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    assert got == {g: (len(xs), lower_median(xs), max(xs)) for g, xs in groups.items()}
    assert got["pair"][1] == 5.0


def test_discrete_quantiles_match_positions(spark):
    rng = random.Random(5)
    xs = [rng.choice([1.0, 2.0, 2.0, 1e6]) if i % 7 == 0 else rng.gauss(0, 1e4) for i in range(30000)]
    df = spark.createDataFrame([(x,) for x in xs] + [(None,)], "x double")
    got = {r.stat: r.value for r in discrete_quantiles(df, "x").collect()}
    s = sorted(xs)
    for name, frac in zip(STAT_NAMES, STAT_FRACTIONS):
        pos = max(1, math.ceil(Fraction(frac) * len(s)))
        assert got[name] == s[pos - 1], name
    assert got["max"] == s[-1]


def test_discrete_quantiles_of_nothing_are_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert all(r.value is None for r in discrete_quantiles(df, "x").collect())


def test_pay_quantiles_of_countries_and_bands(spark, small_dir):
    from paycast.plans import survey

    pay = {}
    for r in survey.clean_rows(spark, small_dir).collect():
        years = r.YearsCodeProNumeric
        band = ("Unknown" if years is None else "under 5" if years < 5 else "5 to 9" if years < 10
                else "10 to 19" if years < 20 else "20 or more")
        for key in ((r.Country, ""), ("", band), (r.Country, band)):
            pay.setdefault(key, []).append(r[survey.SPEC.label])
    got = {(r.Country, r.experience_band): tuple(r)[2:] for r in survey.grouped_pay_quantiles(spark, small_dir).collect()}
    assert got == {k: (len(xs), *(sorted(xs)[max(1, math.ceil(f * len(xs))) - 1] for f in STAT_FRACTIONS), max(xs))
                   for k, xs in pay.items()}


def test_large_numbers_keep_their_digits(spark):
    from paycast.functions.columns import fixed_decimal_text

    rows = spark.createDataFrame([(500000000000.3,), (0.9999999,)], "x double")
    assert [r[0] for r in rows.select(fixed_decimal_text("x", 6)).collect()] == ["500000000000.299988", "1.000000"]
