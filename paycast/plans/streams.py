"""Jobs that read the request log as a stream and return what their sinks received.

Each job runs its streaming queries with an ``availableNow`` trigger (every
record present at start, in bounded micro-batches, then stop), one checkpoint
per output query, and reads the sink back as a batch table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paycast.functions.codec import LOG_PLACE, decode_json
from paycast.operators import messages as M
from paycast.plans.messages import log_at
from paycast.plans.survey import SPEC
from paycast.sources.logs import LogLocation, read_log_stream
from paycast.spec import DEAD_LETTER_SCHEMA
from paycast.streaming import requests as R
from paycast.streaming.sinks import dead_letter_records
from paycast.workspace import fresh_dir

EVENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
TREND_SCHEMA = "event_day date, Country string, events long, paid_events long, mean_pay double"


def _run_to_parquet(frame: DataFrame, out: str, name: str) -> DataFrame:
    query = (frame.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{out}/checkpoint").queryName(name)
             .trigger(availableNow=True).start(f"{out}/data"))
    query.awaitTermination()
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{out}/data")


def request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_stream(spark, log_at(data_dir, "request_log"), starting="earliest")


def stream_parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request record decoded into typed fields next to its raw text."""
    parsed = R.parse_requests(request_stream(spark, data_dir), SPEC)
    return _run_to_parquet(parsed, fresh_dir(spark, "stream_parse_requests"), "parse_requests")


def stream_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with an id, aligned with the training feature schema."""
    valid = R.valid_requests(R.decode_requests(request_stream(spark, data_dir), SPEC), SPEC).drop(*LOG_PLACE)
    return _run_to_parquet(valid, fresh_dir(spark, "stream_valid_requests"), "valid_requests")


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests without an id, published as JSON dead letters with a null key, read back."""
    out = fresh_dir(spark, "stream_dead_letters")
    letters = dead_letter_records(R.dead_letters(R.decode_requests(request_stream(spark, data_dir), SPEC)))
    sink = LogLocation(f"{out}/dead_letters")
    query = (letters.writeStream.format(sink.format).outputMode("append")
             .option("checkpointLocation", f"{out}/checkpoint").queryName("dead_letters")
             .trigger(availableNow=True).start(sink.path_or_topic))
    query.awaitTermination()
    published = spark.read.parquet(sink.path_or_topic)
    return published.select(decode_json("value", DEAD_LETTER_SCHEMA).alias("d")).select("d.*")


def align_serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests with missing markers normalised to the training fill value."""
    valid = R.valid_requests(R.decode_requests(request_stream(spark, data_dir), SPEC), SPEC,
                             normalise_missing=True)
    out = _run_to_parquet(valid, fresh_dir(spark, "align_serving_features"), "align_serving_features")
    return out.select("request_id", *R.serving_feature_columns(SPEC), SPEC.numeric)


def start_pay_trend(events: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Keep daily event counts and mean pay per country under ``out`` while events arrive.

    An event sent again is recognised however late it comes, so its fields stay in the
    state store for good; RocksDB keeps them on disk and its checkpoint restores them.
    Each batch writes the whole small result to a folder of its own, which a
    repeated batch overwrites: a restart loses no event and counts none twice.
    """
    spark = events.sparkSession
    sent = M.decode_events(events, SPEC).select(
        "event_id", "event_time", F.coalesce("Country", F.lit(SPEC.fill_value)).alias("Country"), F.col(SPEC.target).alias("pay"))
    day = F.when(F.col("event_time").rlike(EVENT_TIME), F.substring("event_time", 1, 10).try_cast("date"))
    once = (sent.withColumn("event_day", day).where(F.col("event_id").isNotNull() & F.col("event_day").isNotNull())
            .dropDuplicates(["event_id", "event_time", "Country", "pay"]))
    paid = F.when(F.col("pay").between(SPEC.min_label, SPEC.max_label), F.col("pay"))
    trend = once.groupBy("event_day", "Country").agg(
        F.count(F.lit(1)).alias("events"), F.count(paid).alias("paid_events"), F.avg(paid).alias("mean_pay"))

    def store(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/trend/batch={number}")

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        writer = trend.writeStream.outputMode("complete").foreachBatch(store).queryName("pay_trend")
        writer = writer.option("checkpointLocation", f"{out}/checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def pay_trend(spark: SparkSession, out: str) -> DataFrame:
    """The trend after the last batch that :func:`start_pay_trend` has written under ``out``."""
    batches = spark.read.schema(f"{TREND_SCHEMA}, batch long").parquet(f"{out}/trend")
    return batches.where(F.col("batch") == batches.agg(F.max("batch")).scalar()).drop("batch")


def stream_event_pay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events and mean pay per country, from the event log read as a stream."""
    out = fresh_dir(spark, "stream_event_pay_trend")
    start_pay_trend(read_log_stream(spark, log_at(data_dir, "event_log"), starting="earliest"), out).awaitTermination()
    return pay_trend(spark, out)
