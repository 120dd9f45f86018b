"""Jobs that look after the message logs: repair dead letters, archive records, watch for late answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycast.functions.codec import LOG_PLACE
from paycast.plans.messages import LOGS, log_at
from paycast.plans.survey import SPEC
from paycast.sources.logs import LogLocation, read_log, read_log_stream
from paycast.streaming import archive, overdue
from paycast.streaming.repair import start_replay
from paycast.streaming.requests import decode_requests
from paycast.workspace import fresh_dir


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_log_stream(spark, log_at(data_dir, name), "earliest")


def replayed(spark: SparkSession, requests_to: LogLocation, dead_letters_to: LogLocation) -> DataFrame:
    """What a replay has sent and what it has left, one row for each dead letter it read."""
    sent = decode_requests(read_log(spark, requests_to), SPEC).withColumn("repaired", F.lit(True))
    left = read_log(spark, dead_letters_to).select(*LOG_PLACE, F.lit(False).alias("repaired"))
    return sent.select(*LOG_PLACE, "repaired", *SPEC.request_schema().names).unionByName(left, allowMissingColumns=True)


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request records without an id, repaired where possible and sent to scoring again."""
    out = fresh_dir(spark, "replay_dead_letters")
    sinks = LogLocation(f"{out}/requests"), LogLocation(f"{out}/dead_letters")
    sources = [_stream(spark, data_dir, "request_log") for _ in sinks]
    for query in start_replay(*sources, *sinks, f"{out}/checkpoints", available_now=True):
        query.awaitTermination()
    return replayed(spark, *sinks)


def archive_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three logs archived by topic and day, and what the archive holds and lacks."""
    out = fresh_dir(spark, "archive_logs")
    archive.start_archive([_stream(spark, data_dir, name) for name in LOGS], out, available_now=True).awaitTermination()
    return archive.archive_report(archive.read_archive(spark, out))


def stream_overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert for each pay request that wasn't answered within five minutes."""
    out = fresh_dir(spark, "stream_overdue_requests")
    logs = [_stream(spark, data_dir, name) for name in ("request_log", "prediction_log")]
    overdue.start_watch(*logs, out, available_now=True).awaitTermination()
    return overdue.overdue_requests(spark, out)
