"""Documents drawn so that they look like a target set, by importance resampling of hashed features.

A document's features are its runs of one to ``words`` consecutive words, each counted in one
of ``BUCKETS`` buckets by its CRC-32.  All documents and all target texts give two distributions
over the buckets; a document's weight is the sum of its features' log-ratios, and a random draw
per document, derived from its id, turns weights into a sample without replacement.

To get the checksums of runs of any length in one scan, the words of a text are laid end to
end with single spaces between them, the running checksums stored, and each run's checksum
derived from the two at its ends.

Null and empty texts have no features and weight 0.  A document without an id draws as one
with an empty id.  Repeated rows are counted, weighed and ranked each on its own, ties by
doc_id; an empty target set or an empty table gives every feature its smoothed share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycast.llm.checksums import checksums, running_checksums
from paycast.llm.steps import saved
from paycast.llm.text import find_words, slices
from paycast.operators.quantiles import numbered
from paycast.sources.tables import read_table

BUCKETS = 10_000
# Longest run of words that counts as a feature.
FEATURE_WORDS = 1
# Documents of fewer words are never drawn.
MIN_WORDS = 20
# Percentage of the other documents that is drawn.
PERCENT = 10
SEED = 2024


def feature_buckets(texts: pa.Array, words: int = FEATURE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, the text each belongs to, and the number of words of each text."""
    found = find_words(texts, spaced=False)
    sizes = np.diff(found.first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(found.end - found.start + 1) - 1
    starts = ends - (found.end - found.start)
    place = np.arange(ends[-1] + 1 if len(ends) else 0) + np.repeat(found.start - starts, ends + 1 - starts)
    spaced = found.data[place]
    spaced[ends] = 0x20
    running = running_checksums(spaced)
    buckets, owners = [], []
    for more in range(words):
        whole = np.flatnonzero(text[more:] == text[:len(text) - more])
        buckets.append(checksums(running, starts[whole], ends[whole + more]) % np.uint32(BUCKETS))
        owners.append(text[whole])
    return np.concatenate(buckets), np.concatenate(owners), sizes


def feature_counts(docs: DataFrame, words: int = FEATURE_WORDS) -> np.ndarray:
    """How often each bucket is met in all texts; the driver gets one row for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            total += np.bincount(feature_buckets(batch.column("text"), words)[0], minlength=BUCKETS)
        met = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(met, pa.int64()), "n": pa.array(total[met])})

    texts = docs.select(F.col("text").cast("string").alias("text"))
    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS, np.int64)
    counts[[r.bucket for r in rows]] = [r.n for r in rows]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket a thousand times the logarithm of its share in the target by that in the source, rounded down."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, words: int = FEATURE_WORDS) -> DataFrame:
    """Per document row: doc_id, n_words, n_features and weight."""
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            buckets, text, sizes = feature_buckets(batch.column("text"), words)
            weight = np.bincount(text, weights=shared.value[buckets], minlength=len(sizes))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(sizes),
                                   "n_features": pa.array(np.bincount(text, minlength=len(sizes))),
                                   "weight": pa.array(weight.astype(np.int64))})

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(sums, f"doc_id {id_kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, *, words: int = FEATURE_WORDS, percent: int = PERCENT,
             min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Per document row: doc_id, n_features, weight, score and ``rank``, its place among the drawn or null."""
    weighed = weigh(docs, bucket_gains(feature_counts(docs, words), feature_counts(target, words)), words)
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    scored = saved(weighed.select(F.monotonically_increasing_id().alias("row"), "*", score.alias("score")), "weighed")
    eligible = scored.where(F.col("n_words") >= min_words)
    drawn = percent * eligible.count() // 100
    ranked = numbered(eligible, [], [-F.col("score"), F.col("doc_id"), F.col("row")], "place")
    ranked = ranked.withColumn("rank", F.when(F.col("place") <= drawn, F.col("place")).cast("long"))
    rest = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).union(rest.select(columns))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents ranked by a draw towards the benchmark's word distribution."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
