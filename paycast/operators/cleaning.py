"""Survey cleaning: projection, missing markers, deduplication, label parsing and filters.

The steps run in the order that makes the clean table what it is:
project -> null-normalise -> deduplicate -> parse label -> keep positive ->
parse experience -> keep plausible range -> log label -> fill 'Unknown' -> project.
Deduplication happens before parsing, so ``85,000`` and ``85000`` stay apart,
and after null-normalising, so ``NA`` and an empty answer collapse.

Everything is lazy; the only shuffle is the deduplicating aggregate, which
combines map-side, so a hot answer combination never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycast.functions import columns as C
from paycast.spec import DEFAULT_SPEC, SurveySpec

FUNNEL_STEPS = ("projected", "deduplicated", "label_parsed", "positive", "in_range", "filled", "final")


def nullify_missing(raw: DataFrame, spec: SurveySpec = DEFAULT_SPEC, keep_key: bool = True) -> DataFrame:
    """Project to the modelling columns and set missing answers to null, leaving other text as is."""
    cols = [F.col(spec.key)] if keep_key else []
    cols += [C.nullify(F.col(c).cast("string"), spec.missing_markers).alias(c) for c in spec.modelling_columns]
    return raw.select(*cols)


def dedup_rows(normalised: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """One row per distinct combination of the 13 modelling values (nulls equal).

    The representative key is the smallest key of the group, so reruns are stable.
    """
    return (normalised.groupBy(*spec.modelling_columns)
            .agg(F.min(spec.key).alias(spec.key))
            .select(spec.key, *spec.modelling_columns))


def with_label(df: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``label``: the target with commas removed, parsed by the strict decimal grammar."""
    return df.withColumn(spec.label, C.parse_amount(F.col(spec.target)))


def parse_label(df: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``label`` and drop rows where it does not parse."""
    return with_label(df, spec).where(F.col(spec.label).isNotNull())


def filter_positive(df: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    return df.where(F.col(spec.label) > 0)


def filter_plausible_range(df: DataFrame, spec: SurveySpec = DEFAULT_SPEC,
                           low: float | None = None, high: float | None = None) -> DataFrame:
    """Keep labels within [low, high], both inclusive (defaults from the spec)."""
    low = spec.min_label if low is None else low
    high = spec.max_label if high is None else high
    return df.where(F.col(spec.label).between(F.lit(float(low)), F.lit(float(high))))


def with_experience(df: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Add the numeric experience column from its sentinel-bearing text; never imputed here."""
    return df.withColumn(spec.numeric, C.parse_sentinel_number(F.col(spec.numeric_raw), spec.sentinels))


def fill_unknown(df: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Replace null text features with the fill value; numeric columns are left alone."""
    present = [c for c in spec.text_features if c in df.columns]
    return df.withColumns({c: C.fill_text(F.col(c), spec.fill_value) for c in present})


def dedup_groups(raw: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct normalised modelling combinations with their smallest key and raw row count.

    The one shuffle that the clean table, the funnel and the outlier
    diagnostics all derive from.
    """
    return (nullify_missing(raw, spec).groupBy(*spec.modelling_columns)
            .agg(F.min(spec.key).alias(spec.key), F.count(F.lit(1)).alias("raw_rows")))


def labelled_rows(groups: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Deduplicated groups with a positive label in the clean table's columns, before its range filter."""
    labelled = with_experience(filter_positive(parse_label(groups, spec), spec), spec)
    logged = labelled.withColumn(spec.log_label, C.log1p_target(F.col(spec.label)))
    return fill_unknown(logged, spec).select(spec.key, *spec.clean_columns)


def clean_survey(raw: DataFrame, spec: SurveySpec = DEFAULT_SPEC, keep_key: bool = True,
                 low: float | None = None, high: float | None = None) -> DataFrame:
    """Raw survey rows to the clean, deduplicated, labelled training table.

    With ``keep_key`` each clean row carries the smallest key among the raw rows
    it came from, as its first column.  Catalyst pushes the label filters below
    the deduplicating aggregate, so only labelled rows are shuffled.
    """
    rows = labelled_rows(dedup_rows(nullify_missing(raw, spec), spec), spec)
    return filter_plausible_range(rows, spec, low, high).select(*([spec.key] if keep_key else []), *spec.clean_columns)


def positive_labels(raw: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Labels of deduplicated rows that parse and are positive: the input of the outlier diagnostics."""
    return labelled_rows(dedup_rows(nullify_missing(raw, spec), spec), spec).select(spec.key, spec.label)


def funnel_counts(spec: SurveySpec = DEFAULT_SPEC, low: float | None = None, high: float | None = None) -> list[Column]:
    """Aggregates over deduplicated groups carrying ``raw_rows``: the rows that each cleaning step leaves."""
    low = spec.min_label if low is None else low
    high = spec.max_label if high is None else high
    label = C.parse_amount(F.col(spec.target))
    return [
        F.coalesce(F.sum("raw_rows"), F.lit(0)).cast("long").alias("projected"),
        F.count(F.lit(1)).alias("deduplicated"),
        F.count(label).alias("label_parsed"),
        F.count(F.when(label > 0, 1)).alias("positive"),
        F.count(F.when((label > 0) & label.between(F.lit(float(low)), F.lit(float(high))), 1)).alias("in_range"),
    ]


def funnel_steps(totals: DataFrame) -> DataFrame:
    """One row of :func:`funnel_counts` as one row for each step, in order."""
    steps = F.array(*[
        F.struct(F.lit(i + 1).alias("step_order"), F.lit(name).alias("step"),
                 F.col(name if name not in ("filled", "final") else "in_range").cast("long").alias("row_count"))
        for i, name in enumerate(FUNNEL_STEPS)
    ])
    return totals.select(F.inline(steps))


def cleaning_funnel(raw: DataFrame, spec: SurveySpec = DEFAULT_SPEC,
                    low: float | None = None, high: float | None = None) -> DataFrame:
    """Rows surviving each cleaning step, computed in one aggregate pass.

    Deduplication keeps a count of raw rows per group, so the whole funnel needs
    one shuffle (the deduplicating aggregate) and one tiny global aggregate.
    """
    groups = nullify_missing(raw, spec, keep_key=False).groupBy(*spec.modelling_columns) \
        .agg(F.count(F.lit(1)).alias("raw_rows"))
    return funnel_steps(groups.agg(*funnel_counts(spec, low, high)))
