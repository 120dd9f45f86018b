"""Intermediate results of jobs of several steps, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycast.workspace import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to a new folder all executors share and read them back.

    Later steps start from the files, so a lost executor costs one step at most,
    and Spark knows the table's true size when it chooses how to join it.
    """
    path = fresh_dir(df.sparkSession, "steps", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of the edges (a, b) with the smallest node it is connected to: node, component.

    Neighbours are joined to the smallest one, in turn for the larger and the
    smaller neighbours of every node, until each component is a star.  No node's
    neighbours are gathered in one place.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    mark = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = saved(both.groupBy("a").agg(F.min("b").alias("m")), "least")
        edges = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        edges = saved(edges, "edges")
        least = saved(edges.groupBy("a").agg(F.min("b").alias("m")), "least")
        joined = edges.join(least, "a")
        edges = saved(joined.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
                      .union(least.select("a", "m")).distinct(), "edges")
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == mark:
            break
        mark = new
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))


def bit_filter(keys: DataFrame, key: str, words: int = 1 << 18) -> DataFrame:
    """A bitmap of the keys, 64 bits a row in at most ``words`` rows, for ``may_hold``.

    Its size is fixed (4 MB), whatever the number of keys, so it can always be broadcast.
    """
    hashed = F.xxhash64(key)
    return (keys.select(F.pmod(hashed, F.lit(words)).alias("word"), _bit(hashed).alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")))


def _bit(hashed):
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(hashed, 58).cast("int"))


def may_hold(df: DataFrame, key: str, bits: DataFrame, words: int = 1 << 18) -> DataFrame:
    """Rows whose key may be among those of the bitmap: all that are, and few others."""
    hashed = F.xxhash64(key)
    columns = df.columns
    return (df.withColumn("__word", F.pmod(hashed, F.lit(words)))
            .join(F.broadcast(bits.select(F.col("word").alias("__word"), F.col("bits").alias("__bits"))), "__word")
            .where(F.col("__bits").bitwiseAND(_bit(hashed)) != 0).select(*columns))
