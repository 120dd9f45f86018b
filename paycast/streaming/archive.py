"""Message logs kept for good in daily files, before the broker drops their records.

One streaming query reads all logs.  Its file sink and checkpoint store each record once,
also when a run breaks off, and a late record joins the files of its own day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paycast.spec import LOG_SCHEMA

# So many offsets of a log partition are written, and searched for gaps, by one task.
OFFSETS_A_BLOCK = 1_000_000


def _block() -> Column:
    return F.floor(F.col("offset") / OFFSETS_A_BLOCK)


def start_archive(logs: list[DataFrame], out: str, available_now: bool = False) -> StreamingQuery:
    """Write the records of the streams unchanged under ``out``, by topic and UTC day.

    Records are shuffled by day first, so that a task writes a few large files and not
    one for each day; blocks of offsets split a busy day over many tasks.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    records = reduce(DataFrame.unionByName, (log.select(*LOG_SCHEMA.names) for log in logs)).withColumn("day", day)
    writer = (records.repartition("topic", "day", "partition", _block())
              .writeStream.format("parquet").outputMode("append").partitionBy("topic", "day")
              .option("checkpointLocation", f"{out}/checkpoint").queryName("archive_logs"))
    return (writer.trigger(availableNow=True) if available_now else writer).start(f"{out}/records")


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    """Every archived record, with its ``day``; filters on topic and day skip the other folders."""
    return spark.read.schema(f"{LOG_SCHEMA.toDDL()}, day date").parquet(f"{out}/records")


def archive_report(records: DataFrame) -> DataFrame:
    """Per topic, partition and day: the records, the bytes of their values, and the offsets missing right before them.

    Gaps are sought inside blocks of offsets; the first record of a block follows the
    last of the block before, so no task sorts a whole log partition.
    """
    log = ["topic", "partition"]
    placed = records.select(*log, "day", "offset", F.coalesce(F.octet_length("value"), F.lit(0)).alias("bytes"), _block().alias("block"))
    inside = Window.partitionBy(*log, "block").orderBy("offset")
    days = placed.withColumn("gap", F.col("offset") - F.lag("offset").over(inside) - 1).groupBy(*log, "day").agg(
        F.count(F.lit(1)).alias("records"), F.sum("bytes").alias("value_bytes"), F.sum("gap").alias("missing_before"))
    blocks = placed.groupBy(*log, "block").agg(F.min(F.struct("offset", "day")).alias("first"), F.max("offset").alias("last"))
    before = F.lag("last").over(Window.partitionBy(*log).orderBy("block"))
    edges = blocks.select(*log, F.col("first.day").alias("day"), F.lit(0).cast("long").alias("records"), F.lit(0).cast("long").alias("value_bytes"),
                          (F.col("first.offset") - before - 1).alias("missing_before"))
    return days.unionByName(edges).groupBy(*log, "day").agg(
        F.sum("records").alias("records"), F.sum("value_bytes").alias("value_bytes"),
        F.coalesce(F.sum("missing_before"), F.lit(0)).alias("missing_before"))
