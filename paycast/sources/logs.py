"""Keyed message logs as batch tables, streams and sinks.

A log record has the layout of Spark's Kafka source: ``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``.  The
same code reads Kafka (``format="kafka"`` plus its options) or files holding
that layout (Parquet by default), so jobs can be run and tested without a
broker.  Kafka needs Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paycast.functions.codec import as_text
from paycast.spec import LOG_SCHEMA


@dataclass(frozen=True)
class LogLocation:
    """Where a log lives: a Kafka topic (``format='kafka'``) or a folder/file of records."""

    path_or_topic: str
    format: str = "parquet"
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"


def read_log(spark: SparkSession, where: LogLocation) -> DataFrame:
    """The whole log, from its earliest record, as a batch DataFrame of records."""
    if where.is_kafka:
        reader = spark.read.format("kafka").option("subscribe", where.path_or_topic) \
            .option("startingOffsets", "earliest").option("endingOffsets", "latest")
        return reader.options(**where.options).load()
    return spark.read.format(where.format).schema(LOG_SCHEMA).options(**where.options).load(where.path_or_topic)


def read_log_stream(spark: SparkSession, where: LogLocation, starting: str = "latest") -> DataFrame:
    """The log as a stream.  Kafka starts at ``starting`` when no checkpoint exists yet;
    a file source picks up every file not yet seen by its checkpoint."""
    if where.is_kafka:
        reader = spark.readStream.format("kafka").option("subscribe", where.path_or_topic) \
            .option("startingOffsets", starting)
        return reader.options(**where.options).load()
    return (spark.readStream.format(where.format).schema(LOG_SCHEMA).options(**where.options)
            .load(_streamable_path(spark, where.path_or_topic)))


def _streamable_path(spark: SparkSession, path: str) -> str:
    """A file source streams folders; a single file is named by a one-file glob pattern instead."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile() and path[-1].isalnum():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def log_as_text(records: DataFrame) -> DataFrame:
    """Records with key and value decoded as UTF-8 text; nothing dropped or deduplicated."""
    return records.select("topic", "partition", "offset", as_text("key").alias("key"),
                          as_text("value").alias("value"), "timestamp")


def write_log(records: DataFrame, where: LogLocation, mode: str = "append") -> None:
    """Write ``(key, value)`` records to a topic (acks=all, retries) or a record folder.

    A folder's records get what a broker would add: one partition, and offsets
    that rise from record to record, with gaps.
    """
    if where.is_kafka:
        (records.select("key", "value").write.format("kafka")
         .option("topic", where.path_or_topic)
         .option("kafka.acks", "all").option("kafka.retries", "5")
         .options(**where.options).save())
        return
    records = records.withColumns({"partition": F.lit(0), "offset": F.monotonically_increasing_id()})
    records.write.mode(mode).format(where.format).options(**where.options).save(where.path_or_topic)


def write_log_stream(records: DataFrame, where: LogLocation, checkpoint: str, query_name: str,
                     available_now: bool = False) -> StreamingQuery:
    """Append a stream of ``(key, value)`` records to a topic or record folder, with its own checkpoint.

    A broker gives each record its place; in a folder it has the partition and offset that the stream brings.
    """
    records = records.select("key", "value") if where.is_kafka else records
    writer = records.writeStream.outputMode("append").option("checkpointLocation", checkpoint).queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if where.is_kafka:
        return writer.format("kafka").option("topic", where.path_or_topic).options(**where.options).start()
    return writer.format(where.format).options(**where.options).start(where.path_or_topic)
