"""Jobs over the raw survey table: value rules, cleaning, profiling and splits."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paycast.functions import columns as C
from paycast.operators import cleaning, profiling, splitting
from paycast.operators.quantiles import STAT_FRACTIONS, STAT_NAMES, discrete_quantiles, grouped_lower_median, values_at
from paycast.sources.csv import read_csv_export
from paycast.sources.models import exists
from paycast.sources.reports import write_single_csv, write_json_rows
from paycast.sources.tables import read_table
from paycast.spec import DEFAULT_SPEC
from paycast.workspace import fresh_dir

SPEC = DEFAULT_SPEC
SURVEY = "survey_responses"


def survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SURVEY)


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows carrying the smallest raw key of their group as ``ResponseId``."""
    return cleaning.clean_survey(survey(spark, data_dir), SPEC, keep_key=True)


def is_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing flag of every modelling cell of every survey row."""
    return profiling.missing_flags(survey(spark, data_dir), SPEC)


def safe_cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pay text parsed by the plain decimal grammar (no comma removal)."""
    raw = survey(spark, data_dir)
    return raw.select(SPEC.key, SPEC.target, C.safe_cast_double(F.col(SPEC.target)).alias("value"))


def parse_sentinel_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years of professional coding as numbers, with the two text sentinels."""
    raw = survey(spark, data_dir)
    return raw.select(SPEC.key, SPEC.numeric_raw,
                      C.parse_sentinel_number(F.col(SPEC.numeric_raw), SPEC.sentinels).alias("years"))


def parse_lenient_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local-currency pay parsed as any floating-point literal after comma removal."""
    raw = survey(spark, data_dir)
    return raw.select(SPEC.key, "CompTotal",
                      C.parse_lenient_amount(F.col("CompTotal"), SPEC.missing_markers).alias("amount"))


def nullify_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.nullify_missing(survey(spark, data_dir), SPEC)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_rows(cleaning.nullify_missing(survey(spark, data_dir), SPEC), SPEC)


def parse_label(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = survey(spark, data_dir).select(SPEC.key, SPEC.target)
    return cleaning.parse_label(raw, SPEC).select(SPEC.key, SPEC.target, SPEC.label)


def filter_plausible_range(spark: SparkSession, data_dir: str,
                           low: float | None = None, high: float | None = None) -> DataFrame:
    raw = survey(spark, data_dir).select(SPEC.key, SPEC.target)
    kept = cleaning.filter_plausible_range(cleaning.filter_positive(cleaning.parse_label(raw, SPEC), SPEC),
                                           SPEC, low, high)
    return kept.select(SPEC.key, SPEC.label)


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = cleaning.fill_unknown(cleaning.nullify_missing(survey(spark, data_dir), SPEC), SPEC)
    return filled.select(SPEC.key, *SPEC.text_features, SPEC.numeric_raw)


def limit_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """First n survey rows by ResponseId, as the event publisher's row limit takes them."""
    raw = survey(spark, data_dir).select(SPEC.key, "MainBranch", "Country", SPEC.target)
    return splitting.limit_rows(raw, n, [SPEC.key])


def cleaning_job(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the clean table, the cleaning funnel and the pre-filter label quantiles.

    One pass removes repeated answers, counts the funnel and writes every row with a
    positive label, those in the plausible range apart from the others; the
    former are the clean table, which keeps ``ResponseId``.  Returns the paths written.
    """
    labelled = f"{out_dir}/labelled"
    paths = {"clean": f"{labelled}/plausible=true", "funnel": f"{out_dir}/funnel", "diagnostics": f"{out_dir}/diagnostics"}
    funnel = Observation("cleaning_funnel")
    groups = cleaning.dedup_groups(raw, SPEC).observe(funnel, *cleaning.funnel_counts(SPEC))
    rows = cleaning.labelled_rows(groups, SPEC)
    plausible = F.col(SPEC.label).between(SPEC.min_label, SPEC.max_label)
    rows.withColumn("plausible", plausible).write.partitionBy("plausible").parquet(labelled)
    spark = raw.sparkSession
    write_json_rows(cleaning.funnel_steps(spark.createDataFrame([funnel.get])), paths["funnel"])
    labels = spark.read.schema(rows.schema).parquet(labelled)
    write_json_rows(discrete_quantiles(labels, SPEC.label), paths["diagnostics"])
    if not exists(spark, paths["clean"]):  # no row is in the range
        rows.limit(0).write.parquet(paths["clean"])
    return paths


def clean_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean training table, written once and read back (cuts the lineage)."""
    paths = cleaning_job(survey(spark, data_dir), fresh_dir(spark, "clean_survey"))
    return spark.read.parquet(paths["clean"]).select(*SPEC.clean_columns)


def clean_exports(spark: SparkSession, exports: list[str], out_dir: str) -> DataFrame:
    """The clean training table of several CSV exports of the survey, written under ``out_dir`` and read back.

    Columns are found by their header names, in any order and among others; an
    export that lacks one raises an error before anything is written.  Answers
    repeated across exports count once.
    """
    needed = T.StructType([T.StructField(SPEC.key, T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in SPEC.modelling_columns])
    tables = [read_csv_export(spark, path, needed) for path in exports]
    paths = cleaning_job(reduce(DataFrame.unionByName, tables), out_dir)
    return spark.read.parquet(paths["clean"]).select(*SPEC.clean_columns)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_funnel(survey(spark, data_dir), SPEC)


def pay_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """After cleaning: respondents per country with lower median and maximum pay."""
    return grouped_lower_median(clean_rows(spark, data_dir), "Country", SPEC.label)


def experience_band(years):
    """The band of years of professional coding that pay is compared in."""
    return (F.when(years < 5, "under 5").when(years < 10, "5 to 9").when(years < 20, "10 to 19")
            .when(years.isNotNull(), "20 or more").otherwise("Unknown"))


def grouped_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact pay quantiles per country, per experience band and per both, for pay-gap reports.

    A column that a row isn't grouped by holds empty text, which no clean row has.
    """
    rows = clean_rows(spark, data_dir).select("Country", experience_band(F.col(SPEC.numeric)).alias("band"), SPEC.label)
    levels = F.array(*(F.struct(c.alias("Country"), b.alias("experience_band")) for c, b in (
        (F.col("Country"), F.lit("")), (F.lit(""), F.col("band")), (F.col("Country"), F.col("band")))))
    rows = rows.select(SPEC.label, F.inline(levels))
    groups = ["Country", "experience_band"]
    found = values_at(rows, groups, SPEC.label, dict(zip(STAT_NAMES, STAT_FRACTIONS, strict=True)) | {"max_label": Fraction(1)})
    stats = [F.max(F.when(F.col("stat") == s, F.col("value"))).alias(s) for s in (*STAT_NAMES, "max_label")]
    return found.groupBy(*groups).agg(F.first("_n").alias("respondents"), *stats)


def label_outlier_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return discrete_quantiles(cleaning.positive_labels(survey(spark, data_dir), SPEC), SPEC.label)


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_summary(survey(spark, data_dir), SPEC)


def cardinality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.cardinality_summary(survey(spark, data_dir))


def cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.cardinality_approx(survey(spark, data_dir))


def quantile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.quantile_summary(survey(spark, data_dir), SPEC)


def quantile_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.quantile_summary_approx(survey(spark, data_dir), SPEC)


def target_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.target_audit(survey(spark, data_dir), SPEC)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_values(survey(spark, data_dir), profiling.TOP_VALUE_COLUMNS, SPEC)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.token_counts(survey(spark, data_dir), SPEC.list_columns, SPEC)


def write_profile(raw: DataFrame, out: str) -> DataFrame:
    """Profile a survey table; write the report as JSON and its missing section as one CSV under ``out``, return the rows."""
    spark = raw.sparkSession
    profiling.survey_profile(raw, SPEC).write.mode("overwrite").parquet(f"{out}/rows")
    report = spark.read.parquet(f"{out}/rows")
    nested = report.groupBy("section").agg(
        F.sort_array(F.collect_list(F.struct("column_name", "item", "value"))).alias("entries"))
    write_json_rows(nested, f"{out}/report_json")
    missing = (report.where(F.col("section") == "missing")
               .groupBy("column_name")
               .pivot("item", ["missing_count", "missing_percentage"]).agg(F.first("value"))
               .select(F.col("column_name").alias("column"), F.col("missing_count").cast("long"),
                       "missing_percentage"))
    write_single_csv(missing, f"{out}/missing_csv")
    return report


def survey_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written profile of the survey."""
    return write_profile(survey(spark, data_dir), fresh_dir(spark, "survey_profile"))


def split_dataset(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return splitting.split_dataset(clean_rows(spark, data_dir), seed, SPEC).select(SPEC.key, "split")


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    train = splitting.split_dataset(clean_rows(spark, data_dir), seed, SPEC).where(F.col("split") == "train")
    return splitting.kfold_assign(train, k, seed, SPEC).select(SPEC.key, "fold")
