"""Jobs over the keyed message logs and the survey export: publish, scan, decode, match."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycast.functions.codec import json_body, log_records
from paycast.operators import messages as M
from paycast.operators.splitting import limit_rows
from paycast.plans.survey import SPEC, survey
from paycast.sources.csv import read_csv_export, write_csv_export
from paycast.sources.logs import LogLocation, log_as_text, read_log, write_log
from paycast.sources.tables import read_table, table_path
from paycast.workspace import fresh_dir

EVENT_TOPIC = "comp_events"
LOGS = ("request_log", "event_log", "prediction_log")


def log_at(data_dir: str, name: str) -> LogLocation:
    return LogLocation(table_path(data_dir, name))


def publish_events(raw: DataFrame, where: LogLocation, out_dir: str,
                   topic: str = EVENT_TOPIC, limit: int | None = None) -> tuple[DataFrame, int]:
    """Publish the raw survey rows, or the first ``limit`` by id, as events keyed by their event ids.

    The events are built once with one publish time, stored, and the stored
    rows are written to the log, so the log and the returned rows agree.
    Returns the stored rows and the number of events published.
    """
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    events = M.build_events(raw if limit is None else limit_rows(raw, limit, [SPEC.key]), SPEC, clock=F.lit(now))
    published = events.select(
        SPEC.key,
        F.col("event_id").alias("key"),
        json_body(*M.event_fields(SPEC)).alias("value"),
        "event_id", "event_time", *SPEC.raw_features, SPEC.target)
    published.write.mode("overwrite").parquet(f"{out_dir}/events")
    stored = raw.sparkSession.read.parquet(f"{out_dir}/events")
    write_log(log_records(stored, M.event_fields(SPEC), topic, "event_id"), where)
    return stored, stored.count()


def publish_survey_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every survey row published as a typed JSON event; returns the published rows."""
    out = fresh_dir(spark, "publish_survey_events")
    stored, _ = publish_events(survey(spark, data_dir), LogLocation(f"{out}/event_log"), out)
    return stored


def json_encode_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows as log records keyed by ResponseId, every column in the JSON value."""
    rows = survey(spark, data_dir)
    return rows.select(F.col(SPEC.key).cast("string").alias("key"), json_body(*rows.columns).alias("value"))


def log_batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the three logs, key and value as text."""
    scans = [log_as_text(read_log(spark, log_at(data_dir, name))) for name in LOGS]
    out = scans[0]
    for s in scans[1:]:
        out = out.unionByName(s)
    return out


def csv_survey_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey written as a CSV export and read back by its header."""
    raw = survey(spark, data_dir)
    path = fresh_dir(spark, "csv_survey_scan")
    write_csv_export(raw, path)
    return read_csv_export(spark, path, raw.schema)


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.decode_events(read_log(spark, log_at(data_dir, "event_log")), SPEC)


def labelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with an id and a target; their number is reported as the observed metric ``labelled_events``."""
    kept = M.labelled_events(decode_events(spark, data_dir), SPEC).observe("labelled_events", F.count(F.lit(1)).alias("events"))
    return kept.select("partition", "offset", "event_id", SPEC.target)


def count_labelled_events(spark: SparkSession, data_dir: str) -> int:
    return labelled_events(spark, data_dir).count()


def match_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = M.request_ids(read_log(spark, log_at(data_dir, "request_log")))
    responses = M.request_ids(read_log(spark, log_at(data_dir, "prediction_log")))
    return M.match_responses(responses, requests)


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = M.request_ids(read_log(spark, log_at(data_dir, "request_log")))
    responses = M.request_ids(read_log(spark, log_at(data_dir, "prediction_log")))
    return M.unanswered_requests(requests, responses)


def tuning_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tuning_results")
