"""Reports that a pay team reads: drift, response times, model rollouts, recovered and comparable pay, technology premiums."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paycast.functions.codec import decode_json
from paycast.operators import messages as M
from paycast.operators.local_pay import dollar_rates, find_contradictions, paid_locally
from paycast.operators.quantiles import grouped_lower_median, numbered, values_at
from paycast.operators.splitting import split_dataset
from paycast.operators.weighting import ROUNDS, matching_weights
from paycast.plans.messages import log_at
from paycast.plans.survey import SPEC, clean_rows, survey
from paycast.sources.logs import read_log
from paycast.streaming import requests as R
from paycast.workspace import checkpoint_root, fresh_dir

HOUR = 3_600_000_000  # microseconds
REQUESTER_TRAITS = ("Country", "Age", "EdLevel", "DevType")
TECHNOLOGIES = ("LanguageHaveWorkedWith", "DatabaseHaveWorkedWith", "PlatformHaveWorkedWith")


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each category occurs in scoring requests and in the training table.

    ``unseen`` marks values that no row the model was fitted on holds.  Requests
    are taken as the model sees them, so a blank answer is a category of its own.
    """
    checkpoint_root(spark)
    requests = R.valid_requests(R.decode_requests(read_log(spark, log_at(data_dir, "request_log")), SPEC), SPEC)
    training = split_dataset(clean_rows(spark, data_dir), 42, SPEC)
    cells = F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in SPEC.categorical)))
    none, one = F.lit(0), F.lit(1)
    sides = requests.select(cells, one.alias("request"), none.alias("training"), none.alias("fitted")).unionByName(
        training.select(cells, none.alias("request"), one.alias("training"), (F.col("split") != "test").cast("int").alias("fitted")))
    counts = sides.groupBy("column_name", "value").agg(
        *(F.sum(side).alias(f"{side}_count") for side in ("request", "training", "fitted"))).checkpoint()
    totals = counts.groupBy("column_name").agg(*(F.sum(f"{s}_count").alias(f"{s}_rows") for s in ("request", "training")))

    def share(side: str):
        return F.when(F.col(f"{side}_rows") > 0, F.col(f"{side}_count") / F.col(f"{side}_rows")).alias(f"{side}_share")

    # One row for each categorical column.
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", "request_count", share("request"), "training_count", share("training"),
        (F.col("fitted_count") == 0).alias("unseen"))


def request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response times of the scoring service for each UTC hour, with the number of requests and of those answered.

    A request repeated on the log counts once, from its first record to its first
    prediction.  Both logs meet in one aggregate by request id, so an id on many
    records is combined before the shuffle.
    """
    checkpoint_root(spark)

    def times(log: str, name: str) -> DataFrame:
        request_id = M.decoded_id()
        return read_log(spark, log_at(data_dir, log)).select(request_id.alias("request_id"), F.unix_micros("timestamp").alias(name))

    both = times("request_log", "asked").unionByName(times("prediction_log", "answered"), allowMissingColumns=True)
    first = (both.where(F.col("request_id").isNotNull()).groupBy("request_id")
             .agg(F.min("asked").alias("asked"), F.min("answered").alias("answered")).where(F.col("asked").isNotNull()))
    timed = first.select(
        F.timestamp_micros(F.col("asked") - F.pmod("asked", F.lit(HOUR))).alias("hour"),
        ((F.col("answered") - F.col("asked")) / 1_000_000).alias("seconds")).checkpoint()
    hours = timed.groupBy("hour").agg(F.count(F.lit(1)).alias("requests"), F.count("seconds").alias("answered"))
    stats = {"p50": Fraction(1, 2), "p95": Fraction(95, 100), "p99": Fraction(99, 100), "max": Fraction(1)}
    found = values_at(timed, ["hour"], "seconds", stats).groupBy("hour").agg(
        *(F.max(F.when(F.col("stat") == s, F.col("value"))).alias(f"{s}_seconds") for s in stats))
    return hours.join(found, "hour", "left")


def recover_missing_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly dollar pay of respondents who gave only local pay, by the usual dollar rate of their currency.

    The rate is the median of stated dollar pay over yearly local pay among
    respondents with both and a plausible dollar pay.
    """
    checkpoint_root(spark)
    paid = paid_locally(survey(spark, data_dir), SPEC).checkpoint()
    return (paid.where(F.col(SPEC.label).isNull()).join(dollar_rates(paid, SPEC), "Currency")
            .select(SPEC.key, "Currency", "annual_local", "dollar_rate",
                    (F.col("annual_local") * F.col("dollar_rate")).alias("recovered_pay")))


def quarantine_contradictions(raw: DataFrame, out_dir: str, factor: float = 10.0) -> dict[str, str]:
    """Write responses with contradictory answers apart from all others, which keep their rows and columns unchanged.

    The quarantine holds each such response once, whole and with the reasons, so that it
    can be corrected.  Returns the paths written.
    """
    checkpoint_root(raw.sparkSession)
    paths = {"quarantine": f"{out_dir}/quarantine", "accepted": f"{out_dir}/accepted"}
    rates = dollar_rates(paid_locally(raw, SPEC).checkpoint(), SPEC).checkpoint()
    judged = find_contradictions(raw, rates, factor, SPEC)
    judged.where(F.size("reasons") > 0).dropDuplicates([SPEC.key]).write.parquet(paths["quarantine"])
    judged.where(F.size("reasons") == 0).select(*raw.columns).write.parquet(paths["accepted"])
    return paths


def contradictory_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined responses: which answers contradict each other, and the numbers that show it."""
    paths = quarantine_contradictions(survey(spark, data_dir), fresh_dir(spark, "contradictory_answers"))
    return spark.read.parquet(paths["quarantine"]).select(SPEC.key, "reasons", "label", "expected_pay", "years_pro", "years_code")


def rollout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted pay per model version and country, beside that of the version before.

    A request that one version answered several times counts once, by its first answer.
    """
    checkpoint_root(spark)

    def first_records(log: str, keys: list[str], value: str, kind: str) -> DataFrame:
        schema = T.StructType.fromDDL(", ".join([*(f"{k} string" for k in keys), f"{value} {kind}"]))
        records = read_log(spark, log_at(data_dir, log)).select("timestamp", "partition", "offset", decode_json("value", schema).alias("r"))
        known = records.select("timestamp", "partition", "offset", "r.*").dropna(subset=keys)
        return known.groupBy(*keys).agg(F.min(F.struct("timestamp", "partition", "offset", value)).alias(log))

    answers = first_records("prediction_log", ["request_id", "model_version"], "prediction", "double")
    asked = first_records("request_log", ["request_id"], "Country", "string")
    answers = answers.join(asked, "request_id", "left").select(
        "model_version", F.coalesce("request_log.Country", F.lit(SPEC.fill_value)).alias("Country"),
        F.col("prediction_log.timestamp").alias("at"), "prediction_log.prediction")
    counts = answers.groupBy("model_version", "Country").agg(
        F.count(F.lit(1)).alias("answers"), F.avg("prediction").alias("mean_prediction"), F.min("at").alias("at")).checkpoint()
    versions = counts.groupBy("model_version").agg(F.min("at").alias("started_at"))
    versions = numbered(versions, [], [F.col("started_at"), F.col("model_version")], "place").checkpoint()
    before = versions.select((F.col("place") + 1).alias("place"), F.col("model_version").alias("previous_version"))
    previous = counts.select(F.col("model_version").alias("previous_version"), "Country", F.col("mean_prediction").alias("previous_mean"))
    change = F.when(F.col("previous_mean") != 0, F.col("mean_prediction") / F.col("previous_mean") - 1)
    return (counts.join(versions.join(before, "place", "left"), "model_version").join(previous, ["previous_version", "Country"], "left")
            .select("model_version", "Country", "started_at", "answers", "mean_prediction", "previous_version", "previous_mean",
                    change.alias("change")))


def comparable_quantiles(people: DataFrame, respondents: DataFrame, within: float = 2.0) -> DataFrame:
    """Per distinct country, role and years of experience of ``people``: how many respondents compare, and their pay quantiles.

    Respondents compare if country and role are the same and their experience differs by ``within`` years at most.
    Both sides are reduced to distinct values first, so the join grows with the ways in which people differ and
    not with their number; years meet in bands twice as wide as the difference, of which a respondent is in three.
    """
    same, years = ["Country", "DevType"], SPEC.numeric
    band = F.rint(F.col(years) / (2 * within or 1))
    wanted = people.select(*same, years).dropna().distinct().withColumn("band", band)
    pay = respondents.where(F.col(years).isNotNull()).groupBy(*same, years, SPEC.label).agg(F.count(F.lit(1)).alias("n"))
    pay = pay.select(*same, F.col(years).alias("theirs"), SPEC.label, "n", F.explode(F.array_distinct(F.array(band - 1, band, band + 1))).alias("band"))
    near = wanted.join(pay, [*same, "band"]).where(F.abs(F.col(years) - F.col("theirs")) <= within)
    quarters = {"p25": Fraction(1, 4), "p50": Fraction(1, 2), "p75": Fraction(3, 4)}
    found = values_at(near, [*same, years], SPEC.label, quarters, "n")
    return found.groupBy(*same, years).agg(
        F.first("_n").alias("comparables"), *(F.max(F.when(F.col("stat") == q, F.col("value"))).alias(q) for q in quarters))


def comparable_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """What comparable survey respondents earn, for every pay request with an id."""
    checkpoint_root(spark)
    requests = R.valid_requests(R.decode_requests(read_log(spark, log_at(data_dir, "request_log")), SPEC), SPEC)
    requests = requests.select("partition", "offset", "request_id", "Country", "DevType", SPEC.numeric).checkpoint()
    found = comparable_quantiles(requests, clean_rows(spark, data_dir))
    return requests.join(found, ["Country", "DevType", SPEC.numeric], "left").select(
        "partition", "offset", "request_id", F.coalesce("comparables", F.lit(0)).alias("comparables"), "p25", "p50", "p75")


def technology_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median pay of the users of each technology, as a multiple of the median pay in their countries."""
    checkpoint_root(spark)
    clean = clean_rows(spark, data_dir).select("Country", *TECHNOLOGIES, SPEC.label).checkpoint()
    usual = grouped_lower_median(clean, "Country", SPEC.label).select("Country", f"median_{SPEC.label}")
    answers = F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.array_distinct(F.split(c, SPEC.delimiter)).alias("tokens"))
                                 for c in TECHNOLOGIES)))
    relative = (F.col(SPEC.label) / F.col(f"median_{SPEC.label}")).alias("relative_pay")
    used = (clean.join(usual, "Country").select(relative, answers)
            .select("relative_pay", "column_name", F.explode("tokens").alias("token")).where("token <> ''"))
    found = values_at(used, ["column_name", "token"], "relative_pay", {"median": Fraction(1, 2)})
    return found.select("column_name", "token", F.col("_n").alias("respondents"), F.col("value").alias("median_relative_pay"))


def survey_weights(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """A weight for each clean row, so that the survey's mix matches the people who send pay requests."""
    requests = R.valid_requests(R.decode_requests(read_log(spark, log_at(data_dir, "request_log")), SPEC), SPEC)
    return matching_weights(clean_rows(spark, data_dir), requests, SPEC.key, list(REQUESTER_TRAITS), rounds)
