"""Pay stated in local currency: its yearly amount, dollar rates learned from the survey, and answers that contradict it."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycast.functions import columns as C
from paycast.operators.quantiles import values_at
from paycast.spec import DEFAULT_SPEC, SurveySpec

PERIODS_A_YEAR = {"Yearly": 1, "Monthly": 12, "Weekly": 52}


def annual_local() -> Column:
    """Yearly pay in local currency; null where the amount or the pay period can't be read."""
    periods = F.create_map(*(F.lit(v) for pair in PERIODS_A_YEAR.items() for v in pair))
    return C.parse_amount("CompTotal") * F.try_element_at(periods, F.col("CompFreq"))


def paid_locally(raw: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Per respondent with positive local pay in a named currency: the key, Currency, the dollar label and ``annual_local``."""
    columns = [spec.key, "Currency", "CompTotal", "CompFreq", spec.target]
    return (raw.select(*columns).dropDuplicates([spec.key])
            .select(spec.key, "Currency", C.parse_amount(spec.target).alias(spec.label), annual_local().alias("annual_local"))
            .where((F.col("annual_local") > 0) & ~C.is_missing("Currency")))


def dollar_rates(paid: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """The usual dollar rate of each currency: the median of stated dollar pay over yearly local pay, where the former is plausible."""
    stated = paid.where(F.col(spec.label).between(spec.min_label, spec.max_label))
    rates = values_at(stated.select("Currency", (F.col(spec.label) / F.col("annual_local")).alias("rate")),
                      ["Currency"], "rate", {"median": Fraction(1, 2)})
    return rates.select("Currency", F.col("value").alias("dollar_rate"))


def find_contradictions(raw: DataFrame, rates: DataFrame, factor: float = 10.0, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Every row with the ``reasons`` why its answers can't all be true, none for most, and what they were judged by.

    ``pay``: stated dollar pay is over ``factor`` times what local pay comes to, or under that part of it.
    ``experience``: more years of professional coding than of coding.
    """
    expected = F.when(F.col("annual_local") > 0, F.col("annual_local") * F.col("dollar_rate"))
    judged = raw.withColumn("annual_local", annual_local()).join(rates, "Currency", "left").withColumns({
        "label": C.parse_amount(spec.target), "expected_pay": expected,
        "years_pro": C.parse_sentinel_number(spec.numeric_raw, spec.sentinels),
        "years_code": C.parse_sentinel_number("YearsCode", spec.sentinels)})
    label, expected = F.col("label"), F.col("expected_pay")
    pay = (label > 0) & ((label > factor * expected) | (label < expected / factor))
    reasons = F.array_compact(F.array(F.when(pay, "pay"), F.when(F.col("years_pro") > F.col("years_code"), "experience")))
    return judged.withColumn("reasons", reasons).drop("annual_local", "dollar_rate")
