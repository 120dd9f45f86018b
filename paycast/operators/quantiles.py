"""Exact and approximate discrete quantiles, of a whole column or of each group.

An exact quantile here is the element at 1-based position ``ceil(p * n)`` of the
n values in ascending order (repeats counted, no interpolation).  Repeated values
are collapsed to counts, the distinct ones sorted over range partitions, and the
partition holding each wanted position found from the partitions' totals.  Only
there are values counted one by one, so no task sees more than its partition,
however large the table or a single group is.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paycast.workspace import checkpoint_root

STAT_NAMES = ("p1", "p25", "p50", "p75", "p95", "p99")
STAT_FRACTIONS = (Fraction(1, 100), Fraction(25, 100), Fraction(50, 100),
                  Fraction(75, 100), Fraction(95, 100), Fraction(99, 100))


def rank_position(fraction: Fraction, n: Column) -> Column:
    """1-based position ``ceil(fraction * n)`` in whole numbers, at least 1."""
    top, bottom = fraction.numerator, fraction.denominator
    return F.greatest(F.lit(1), F.floor((n * top + (bottom - 1)).cast("decimal(38,0)") / bottom)).cast("long")


def _same(left: str, right: str, columns: list[str]) -> Column:
    """Equality of the columns on both sides of a join, nulls equal to nulls."""
    return F.expr(" and ".join(f"{left}.`{c}` <=> {right}.`{c}`" for c in columns))


def values_at(df: DataFrame, groups: list[str], value: str, fractions: dict[str, Fraction], count: str | None = None) -> DataFrame:
    """Per group (null is one) and named fraction: the groups, ``_n`` values in it, ``stat`` and the exact ``value``.

    With ``count``, a row stands for so many equal values.
    """
    checkpoint_root(df.sparkSession)
    counted = (df.select(*groups, F.col(value).cast("double").alias("_v"), (F.col(count) if count else F.lit(1)).alias("_c"))
               .where(F.col("_v").isNotNull()).groupBy(*groups, "_v").agg(F.sum("_c").alias("_c")))
    placed = counted.repartitionByRange(*groups, "_v").withColumn("_part", F.spark_partition_id()).checkpoint()
    whole = Window.partitionBy(*groups)
    totals = placed.groupBy(*groups, "_part").agg(F.sum("_c").alias("_in"))
    wanted = F.array(*(F.struct(F.lit(name).alias("stat"), rank_position(fraction, F.col("_n")).alias("at"))
                       for name, fraction in fractions.items()))
    located = (totals.withColumn("_n", F.sum("_in").over(whole))
               .withColumn("_before", F.sum("_in").over(whole.orderBy("_part")) - F.col("_in"))
               .select("*", F.inline(wanted)).where("at > _before and at <= _before + _in"))
    keys = [*groups, "_part"]
    inside = placed.alias("p").join(located.alias("l"), _same("p", "l", keys)).select("p.*", "_n", "_before", "stat", "at")
    upto = F.col("_before") + F.sum("_c").over(Window.partitionBy(*keys, "stat").orderBy("_v"))
    return (inside.withColumn("_upto", upto).where("at <= _upto and at > _upto - _c")
            .select(*groups, "_n", "stat", F.col("_v").alias("value")))


def numbered(df: DataFrame, groups: list[str], order: list[Column], name: str) -> DataFrame:
    """Add each row's 1-based place ``name`` among its group's rows in the given order.

    Rows are sorted over range partitions and counted inside each; a partition's
    first place follows from the totals of those before it, so no task takes a
    whole group.  The order must not leave ties if reruns are to agree.
    """
    checkpoint_root(df.sparkSession)
    by = [f"_by{i}" for i in range(len(order))]
    sorted_by = [F.col(b) for b in by]
    placed = (df.withColumns(dict(zip(by, order, strict=True))).repartitionByRange(*groups, *by)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    keys = [*groups, "_part"]
    before = F.sum("_in").over(Window.partitionBy(*groups).orderBy("_part")) - F.col("_in")
    totals = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_in")).withColumn("_before", before)
    at = F.row_number().over(Window.partitionBy(*keys).orderBy(*sorted_by))
    return (placed.withColumn("_at", at).alias("p").join(totals.alias("t"), _same("p", "t", keys))
            .select(*(F.col(f"p.`{c}`") for c in df.columns), (F.col("_at") + F.col("_before")).alias(name)))


def discrete_quantiles(values: DataFrame, column: str, fractions=STAT_FRACTIONS,
                       names=STAT_NAMES, include_max: bool = True, count: str | None = None) -> DataFrame:
    """Exact discrete quantiles of ``column`` as ``(stat, value)`` rows; nulls ignored.

    All values null (or no rows) gives every stat null.  With ``count``, a row stands for so many equal values.
    """
    wanted = dict(zip(names, fractions, strict=True)) | ({"max": Fraction(1)} if include_max else {})
    found = values_at(values, [], column, wanted, count).select("stat", "value")
    stats = values.sparkSession.createDataFrame([(name,) for name in wanted], "stat string")
    return stats.join(F.broadcast(found), "stat", "left")  # one row for each name at most


def grouped_lower_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: count, exact lower median (position ceil(n/2)) and max of ``value``."""
    found = values_at(df, [group], value, {"median": Fraction(1, 2), "max": Fraction(1)})
    return found.groupBy(group).agg(
        F.first("_n").alias("respondents"),
        *(F.max(F.when(F.col("stat") == s, F.col("value"))).alias(f"{s}_{value}") for s in ("median", "max")))


def approx_quantiles(values: DataFrame, column: str, fractions=STAT_FRACTIONS, names=STAT_NAMES,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error about n / accuracy) plus an exact max, in one pass.

    Memory per task is bounded by ``accuracy``, whatever the table size.
    """
    v = F.col(column).cast("double")
    agg = values.where(v.isNotNull()).agg(
        F.percentile_approx(v, [float(f) for f in fractions], accuracy).alias("q"),
        F.max(v).alias("mx"),
    )
    entries = [F.struct(F.lit(name).alias("stat"), F.col("q")[i].alias("value")) for i, name in enumerate(names)]
    entries.append(F.struct(F.lit("max").alias("stat"), F.col("mx").alias("value")))
    return agg.select(F.inline(F.array(*entries)))
