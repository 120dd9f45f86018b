"""Profile a raw survey table: shape, pay columns, missing values, cardinalities, tokens, quantiles.

Each summary is one aggregate over the table (map-side combined); the whole profile
reads it once, into counts of its values.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paycast.functions import columns as C
from paycast.operators.cleaning import with_label
from paycast.operators.quantiles import discrete_quantiles, approx_quantiles
from paycast.spec import DEFAULT_SPEC, SurveySpec
from paycast.workspace import checkpoint_root

# Columns profiled for distinct raw values.
CARDINALITY_COLUMNS = ("Country", "Age", "EdLevel", "Employment", "RemoteWork", "DevType", "OrgSize", "Industry")
# Technology columns and how many top tokens the profile lists for each.
TOP_VALUE_COLUMNS = (("LanguageHaveWorkedWith", 20), ("DatabaseHaveWorkedWith", 15), ("PlatformHaveWorkedWith", 15))


def missing_flags(raw: DataFrame, spec: SurveySpec = DEFAULT_SPEC,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per input row and column: key, column name, raw value and whether it is missing."""
    columns = list(columns or spec.modelling_columns)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 C.is_missing(F.col(c), spec.missing_markers).alias("is_missing"))
        for c in columns
    ])
    return raw.select(spec.key, F.inline(entries))


def missing_summary(raw: DataFrame, spec: SurveySpec = DEFAULT_SPEC,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: missing_count and missing_percentage (half up, 2 places; 0.0 for an empty table)."""
    columns = list(columns or spec.modelling_columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(C.is_missing(F.col(c), spec.missing_markers)).alias(f"__m{i}") for i, c in enumerate(columns)]
    totals = raw.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").cast("long").alias("missing_count"),
                 C.round_half_up_percent(F.col(f"__m{i}"), F.col("__rows")).alias("missing_percentage"))
        for i, c in enumerate(columns)
    ])
    return totals.select(F.inline(entries))


def cardinality_summary(raw: DataFrame, columns: Sequence[str] = CARDINALITY_COLUMNS) -> DataFrame:
    """Exact distinct raw values per column; null counts as one value, text compares exactly."""
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count_distinct(F.col(c).cast("string")).alias(f"__d{i}"))
        aggs.append(F.max(F.col(c).isNull().cast("int")).alias(f"__n{i}"))
    totals = raw.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.col(f"__d{i}") + F.coalesce(F.col(f"__n{i}"), F.lit(0))).cast("long").alias("distinct_values"))
        for i, c in enumerate(columns)
    ])
    return totals.select(F.inline(entries))


def cardinality_approx(raw: DataFrame, columns: Sequence[str] = CARDINALITY_COLUMNS,
                       rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts (null not counted), fixed memory per column and task."""
    totals = raw.agg(*[F.approx_count_distinct(F.col(c).cast("string"), rsd).alias(f"__a{i}")
                       for i, c in enumerate(columns)])
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__a{i}").cast("long").alias("approx_distinct"))
        for i, c in enumerate(columns)
    ])
    return totals.select(F.inline(entries))


def require_target(raw: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> None:
    if spec.target not in raw.columns:
        raise RuntimeError(f"target column {spec.target!r} is missing; columns are {raw.columns}")


def target_audit(raw: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Which pay columns exist and how many rows carry a (non-missing) target.

    Raises ``RuntimeError`` when the target column is absent.
    """
    require_target(raw, spec)
    present = [c for c in spec.target_candidates if c in raw.columns]
    absent = [c for c in spec.target_candidates if c not in raw.columns]
    totals = raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(~C.is_missing(F.col(spec.target), spec.missing_markers)).alias("rows_with_target"),
    )
    return totals.select(
        F.col("row_count").cast("long"),
        F.lit(len(raw.columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in present]).cast("array<string>").alias("present"),
        F.array(*[F.lit(c) for c in absent]).cast("array<string>").alias("absent"),
        F.col("rows_with_target").cast("long"),
        (F.col("row_count") - F.col("rows_with_target")).cast("long").alias("rows_without_target"),
    )


def explode_tokens(raw: DataFrame, columns: Iterable[str], spec: SurveySpec = DEFAULT_SPEC,
                   keep_key: bool = False) -> DataFrame:
    """One row per token of the delimited columns, as ``(column_name, token)``.

    Missing cells and missing tokens are skipped; tokens are neither trimmed
    nor recased.  The delimiter is a regular expression.
    """
    columns = list(columns)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("cell"))
                      for c in columns])
    keys = [spec.key] if keep_key else []
    pairs = raw.select(*keys, F.inline(cells)).where(~C.is_missing(F.col("cell"), spec.missing_markers))
    tokens = pairs.select(*keys, "column_name", F.explode(F.split("cell", spec.delimiter)).alias("token"))
    return tokens.where(~C.is_missing(F.col("token"), spec.missing_markers))


def token_counts(raw: DataFrame, columns: Iterable[str], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Occurrences of every token per column (repeats within a cell counted)."""
    return (explode_tokens(raw, columns, spec)
            .groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("count")))


def rank_tokens(counts: DataFrame, caps: dict[str, int], count_col: str = "count", groups: Sequence[str] = ()) -> DataFrame:
    """Top tokens per column (and further ``groups``) by count descending, then token by code point; rank from 1.

    The row-number filter becomes a per-partition group limit before the
    shuffle, so only the top tokens of each task travel.
    """
    w = Window.partitionBy(*groups, "column_name").orderBy(F.col(count_col).desc(), F.col("token").asc())
    cap_map = F.create_map(*[x for c, n in caps.items() for x in (F.lit(c), F.lit(int(n)))])
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return (ranked.where(F.col("rank") <= F.lit(max(caps.values())))
            .where(F.col("rank") <= cap_map[F.col("column_name")])
            .select(*groups, "column_name", F.col("rank").cast("int"), "token", F.col(count_col).cast("long")))


def top_values(raw: DataFrame, caps: Sequence[tuple[str, int]] = TOP_VALUE_COLUMNS,
               spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """The N most frequent tokens of each delimited column with their counts."""
    caps = dict(caps)
    return rank_tokens(token_counts(raw, caps.keys(), spec), caps)


def raw_pay_values(raw: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Parseable raw pay values (comma-free strict grammar), negatives and repeats included."""
    return with_label(raw.select(spec.target), spec).where(F.col(spec.label).isNotNull()).select(spec.label)


def quantile_summary(raw: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Exact p1, p25, p50, p75, p95, p99 and max of the parseable raw pay values."""
    return discrete_quantiles(raw_pay_values(raw, spec), spec.label)


def quantile_summary_approx(raw: DataFrame, spec: SurveySpec = DEFAULT_SPEC,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate pay quantiles (rank error about n / accuracy) with an exact max."""
    return approx_quantiles(raw_pay_values(raw, spec), spec.label, accuracy=accuracy)


def profile_counts(raw: DataFrame, spec: SurveySpec = DEFAULT_SPEC, cardinality_columns: Sequence[str] = CARDINALITY_COLUMNS,
                   top: Sequence[tuple[str, int]] = TOP_VALUE_COLUMNS) -> DataFrame:
    """How often each profiled column holds each value, and each top-value column each token: part, column_name, value, count.

    Columns whose distinct values no section asks for only tell missing from filled cells.
    """
    whole = {*cardinality_columns, spec.target}
    cells = []
    for c in dict.fromkeys([*spec.modelling_columns, *cardinality_columns]):
        value = F.col(c).cast("string")
        value = value if c in whole else F.when(~C.is_missing(value, spec.missing_markers), F.lit("filled"))
        cells.append(F.struct(F.lit("cell").alias("part"), F.lit(c).alias("column_name"), value.alias("value")))

    def tokens(c: str) -> Column:
        cell = C.nullify(F.col(c).cast("string"), spec.missing_markers)
        found = F.filter(F.split(F.coalesce(cell, F.lit("")), spec.delimiter), lambda t: ~C.is_missing(t, spec.missing_markers))
        return F.transform(found, lambda t: F.struct(F.lit("token").alias("part"), F.lit(c).alias("column_name"), t.alias("value")))

    values = raw.select(F.inline(F.concat(F.array(*cells), *(tokens(c) for c, _ in top))))
    return values.groupBy("part", "column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def survey_profile(raw: DataFrame, spec: SurveySpec = DEFAULT_SPEC,
                   cardinality_columns: Sequence[str] = CARDINALITY_COLUMNS,
                   top: Sequence[tuple[str, int]] = TOP_VALUE_COLUMNS) -> DataFrame:
    """The whole profile as long rows ``(section, column_name, item, value)``.

    The table is read once, into counts of its values, and every section follows from
    those.  Raises when the target is absent.
    """
    require_target(raw, spec)
    checkpoint_root(raw.sparkSession)
    counts = profile_counts(raw, spec, cardinality_columns, top).checkpoint()
    modelling, present = list(spec.modelling_columns), set(raw.columns)
    missing, cell = C.is_missing("value", spec.missing_markers), F.col("part") == "cell"

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    totals = counts.where(cell).agg(
        rows(F.col("column_name") == spec.target).alias("rows"),
        *(rows((F.col("column_name") == c) & missing).alias(f"missing_{c}") for c in modelling),
        *(F.count_if(F.col("column_name") == c).alias(f"distinct_{c}") for c in cardinality_columns))

    def entry(section: str, column: str, item: str, value: Column) -> Column:
        return F.struct(F.lit(section).alias("section"), F.lit(column).alias("column_name"), F.lit(item).alias("item"),
                        value.cast("double").alias("value"))

    without = F.col(f"missing_{spec.target}")
    entries = [entry("shape", "", "row_count", F.col("rows")), entry("shape", "", "column_count", F.lit(len(raw.columns))),
               entry("shape", "", "rows_with_target_present", F.col("rows") - without),
               entry("shape", "", "rows_with_target_missing", without)]
    entries += [entry("target_columns", c, "present", F.lit(c in present).cast("int")) for c in spec.target_candidates]
    for c in modelling:
        entries += [entry("missing", c, "missing_count", F.col(f"missing_{c}")),
                    entry("missing", c, "missing_percentage", C.round_half_up_percent(F.col(f"missing_{c}"), F.col("rows")))]
    entries += [entry("cardinality", c, "distinct", F.col(f"distinct_{c}")) for c in cardinality_columns]

    tokens = counts.where(F.col("part") == "token").withColumnRenamed("value", "token")
    tops = rank_tokens(tokens, dict(top)).select(
        F.lit("top_values").alias("section"), "column_name", F.col("token").alias("item"), F.col("count").cast("double").alias("value"))
    pay = counts.where(cell & (F.col("column_name") == spec.target)).select(C.parse_amount("value").alias(spec.label), "count")
    quants = discrete_quantiles(pay, spec.label, count="count").select(
        F.lit("quantiles").alias("section"), F.lit(spec.target).alias("column_name"), F.col("stat").alias("item"), "value")
    return totals.select(F.inline(F.array(*entries))).unionByName(tops).unionByName(quants)
