"""Column rules on small hand-built rows, including odd spellings."""

from __future__ import annotations

import math
import random
import sys

import pytest
from pyspark.sql import functions as F

from paycast.functions import columns as C
from paycast.spec import DEFAULT_SPEC


def values(spark, items, expr, kind="string"):
    df = spark.createDataFrame([(x,) for x in items], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_is_missing_trims_spaces_only(spark):
    items = [None, "", "NA", " NA ", "  ", "\t", "na", "N/A", "None", "-", "x"]
    got = values(spark, items, C.is_missing)
    assert got == [True, True, True, True, True, False, False, False, False, False, False]


def test_safe_cast_double_plain_decimals_only(spark):
    items = ["12", "-3.50", "85,000", "1e5", "+5", " 5", "$85000", "NaN", "5.", ".5", "007", "5\n", None]
    got = values(spark, items, C.safe_cast_double)
    assert got == [12.0, -3.5, None, None, None, None, None, None, None, None, 7.0, None, None]


def test_parse_amount_removes_every_comma(spark):
    got = values(spark, ["85,000", "1,2,3", ",", "1,000.50"], C.parse_amount)
    assert got == [85000.0, 123.0, None, 1000.5]


def test_sentinels_and_strict_years(spark):
    items = ["Less than 1 year", "More than 50 years", " 3", "7.5", "1e1", "04", "twenty", "-1", "less than 1 year"]
    got = values(spark, items, lambda c: C.parse_sentinel_number(c, DEFAULT_SPEC.sentinels))
    assert got == [0.5, 51.0, None, 7.5, None, 4.0, None, -1.0, None]


def python_lenient(text):
    """Reference rule: missing gives None, else commas removed and Python's float() where it accepts."""
    if text is None or text.strip(" ") in ("", "NA"):
        return None
    t = text.replace(",", "")
    if "_" in t:
        return None
    try:
        return float(t)
    except ValueError:
        return None


def test_lenient_matches_python_float(spark):
    items = ["85,000", "1e5", " 7 ", "+5", "-0.5e-3", "nan", "NaN", "-inf", "Infinity", "$5", "5d", "1_000",
             "0x10", ".5", "5.", "abc", "", "NA", " NA", None, "\t3\t", "1e", "e5"]
    got = values(spark, items, lambda c: C.parse_lenient_amount(c))
    for text, g in zip(items, got):
        want = python_lenient(text)
        if want is not None and math.isnan(want):
            assert g is not None and math.isnan(g), text
        else:
            assert g == want, text


def test_fixed_decimal_text_rounds_exact_binary_value(spark):
    rng = random.Random(7)
    xs = [rng.uniform(-1e6, 1e6) for _ in range(2000)] + [0.5, 1.5, 2.5, -0.00005, 0.125, -0.0, 1e-9,
                                                           0.0, 123456.78125, float("nan")]
    xs += [2.0**62, 2.0**63, -(2.0**63), 1.2345678901234567e25, -1e300, sys.float_info.max]
    xs += [math.ldexp(rng.uniform(-1, 1), rng.randint(55, 1024)) for _ in range(300)]
    for places in (0, 2, 4, 6):
        got = values(spark, xs, lambda c: C.fixed_decimal_text(c, places), "double")
        for x, g in zip(xs, got):
            want = "NaN" if math.isnan(x) else format(x, f".{places}f")
            assert g == want, (x, places)


def test_round_half_up_percent(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 0), (5, 40000)], "c long, t long")
    got = [r[0] for r in df.select(C.round_half_up_percent(F.col("c"), F.col("t"))).collect()]
    assert got == [12.5, 33.33, 66.67, 0.0, 0.01]


def test_invert_log1p(spark):
    got = values(spark, [None, 0.0, math.log1p(100.0), -5.0, float("nan"), float("inf")], C.invert_log1p, "double")
    assert got[0] == 0.0 and got[1] == 0.0 and got[2] == pytest.approx(100.0)
    assert got[3] == 0.0 and got[4] == 0.0 and got[5] == float("inf")


def test_unit_hash_is_stable_and_uniform(spark):
    df = spark.range(20000).select(C.unit_hash(F.col("id"), "42:split").alias("u"))
    stats = df.agg(F.min("u"), F.max("u"), F.avg("u")).collect()[0]
    assert 0.0 <= stats[0] and stats[1] < 1.0 and abs(stats[2] - 0.5) < 0.01
    again = spark.range(20000).repartition(7).select(C.unit_hash(F.col("id"), "42:split").alias("u"))
    assert sorted(r.u for r in df.collect()) == sorted(r.u for r in again.collect())


def test_utc_text_drops_trailing_fraction_zeros(spark):
    import datetime as dt
    rows = [(dt.datetime(2025, 3, 1, 1, 2, 3, 500000, tzinfo=dt.timezone.utc),),
            (dt.datetime(2025, 3, 1, 1, 2, 3, tzinfo=dt.timezone.utc),)]
    df = spark.createDataFrame(rows, "t timestamp")
    assert [r[0] for r in df.select(C.utc_text("t")).collect()] == ["2025-03-01 01:02:03.5", "2025-03-01 01:02:03"]
