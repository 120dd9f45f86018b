"""Requests that the scoring service doesn't answer in time, watched on the live logs.

Each micro-batch is condensed to one row per request id: when it was first asked and
first answered, and the latest time seen.  Earliest and latest times merge in any order, so
the alerts depend neither on how records are cut into batches nor on which log is ahead,
and no state has to be kept for late records.  A repeated batch replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paycast.operators.messages import decoded_id

MINUTES_TO_ANSWER = 5
SEEN_SCHEMA = "request_id string, requested_at timestamp, answered_at timestamp, latest timestamp"


def start_watch(requests: DataFrame, responses: DataFrame, out: str, available_now: bool = False) -> StreamingQuery:
    """Note under ``out`` when each request is asked and answered; records without an id only move the clock."""
    at, never = F.col("timestamp"), F.lit(None).cast("timestamp")
    asked = requests.select(decoded_id().alias("request_id"), at.alias("requested_at"), never.alias("answered_at"), at.alias("latest"))
    answered = responses.select(decoded_id().alias("request_id"), never.alias("requested_at"), at.alias("answered_at"), at.alias("latest"))

    def store(batch: DataFrame, number: int) -> None:
        merged(batch).write.mode("overwrite").parquet(f"{out}/seen/batch={number}")

    writer = asked.unionByName(answered).writeStream.foreachBatch(store).queryName("overdue_requests")
    writer = writer.option("checkpointLocation", f"{out}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def merged(seen: DataFrame) -> DataFrame:
    """One row per request id, null included."""
    return seen.groupBy("request_id").agg(
        F.min("requested_at").alias("requested_at"), F.min("answered_at").alias("answered_at"), F.max("latest").alias("latest"))


def overdue_requests(spark: SparkSession, out: str, minutes: int = MINUTES_TO_ANSWER) -> DataFrame:
    """One alert per request that had no answer ``minutes`` after it was first asked, as of the latest time in either log."""
    seen = spark.read.schema(SEEN_SCHEMA).parquet(f"{out}/seen")
    deadline = F.col("requested_at") + F.make_dt_interval(mins=F.lit(minutes))
    return (merged(seen).where(F.col("request_id").isNotNull())
            .where((F.col("answered_at").isNull() | (F.col("answered_at") > deadline)) & (seen.agg(F.max("latest")).scalar() > deadline))
            .select("request_id", "requested_at", "answered_at"))
