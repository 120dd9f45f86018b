"""Dead letters decoded again with more allowances, and those that can be repaired sent back to scoring.

Two streaming queries read the request log, each with its own checkpoint: one
publishes repaired requests, the other keeps the rest as dead letters.  A second
run goes on where the first stopped, so no record is sent again.  In a file sink each
record has the partition and offset of the request record it comes from.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paycast.functions.codec import LOG_PLACE, as_text, decode_json_loosely, log_records
from paycast.operators.messages import decoded_id
from paycast.sources.logs import LogLocation, write_log_stream
from paycast.spec import DEFAULT_SPEC, SurveySpec
from paycast.streaming.requests import dead_letters
from paycast.streaming.sinks import dead_letter_records

REQUEST_TOPIC = "comp_requests"


def repair_requests(log: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Every request record without an id, with the fields that a second, looser reading finds.

    The record's key stands in for a missing id.  A record is repaired if it has an
    id then and at least one answer; all others have every field null.
    """
    fields = spec.request_schema().names
    read = log.where(decoded_id().isNull()).select(
        "topic", *LOG_PLACE, as_text("value").alias("raw_value"), F.col("timestamp").alias("received_at"),
        as_text("key").alias("sent_as"), decode_json_loosely("value", spec.request_schema()).alias("r"))
    named = read.select("*", "r.*").withColumn("request_id", F.coalesce("request_id", "sent_as"))
    answered = reduce(or_, (F.col(c).isNotNull() for c in spec.wire_features))
    judged = named.withColumn("repaired", F.col("request_id").isNotNull() & answered)
    return judged.select("topic", *LOG_PLACE, "raw_value", "received_at", "repaired",
                         *(F.when(F.col("repaired"), F.col(c)).alias(c) for c in fields))


def start_replay(requests: DataFrame, dead_source: DataFrame, requests_to: LogLocation, dead_letters_to: LogLocation,
                 checkpoint_root: str, available_now: bool = False,
                 spec: SurveySpec = DEFAULT_SPEC) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the queries for repaired requests and remaining dead letters over two reads of the request stream."""
    repaired = repair_requests(requests, spec).where("repaired")
    sent = log_records(repaired.select(*LOG_PLACE, *spec.request_schema().names), spec.request_schema().names, REQUEST_TOPIC, "request_id")
    left = dead_letter_records(dead_letters(repair_requests(dead_source, spec)))
    return (write_log_stream(sent, requests_to, f"{checkpoint_root}/requests", "replay_requests", available_now),
            write_log_stream(left, dead_letters_to, f"{checkpoint_root}/dead_letters", "keep_dead_letters", available_now))
