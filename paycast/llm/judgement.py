"""Quality scores of documents by logistic regression on hashed word runs.

A text is read as words and runs of other marks.  A word that was just said is read as
a repetition, whatever word it is.  Single ones and neighbouring pairs are hashed to ``CELLS`` cells,
and a document is the vector of their dampened counts, scaled to length one.  The weights
come from a few passes of follow-the-regularised-leader updates, which leave most of them at
zero; a score is the sparse dot product with them, put through the logistic function.

At most about ``LEARNED`` labelled documents are learned from, chosen by a hash of their id;
every document is scored by its whole text.  Null and empty texts have only the constant feature.
Repeated rows get equal scores; a document labelled twice is learned from twice.  With
nothing to learn from, every score is a half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycast.llm.languages import fold_of
from paycast.llm.text import mix, segment_hashes, slices, text_bytes
from paycast.sources.tables import read_table

CELLS = 1 << 20
# About how many labelled documents are learned from at most.
LEARNED = 10_000
# Times the learned documents are gone through.
PASSES = 5
# From this score on a document is predicted to be good.
GOOD = 0.3
# Learning rate, its easing, and the penalties on the size and the square of weights.
RATE, EASING, SPARSITY, SHRINKING = 5.0, 1.0, 0.2, 1e-3
# How many words and marks back a repeated word is looked for.
RECENT = 4

_MARK, _SPACE, _WORD = 0, 1, 2
_KIND = np.full(256, _MARK, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = _SPACE
_KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = _WORD
_REPEATED = np.uint64(0xA0761D6478BD642F)
_PAIRED = np.uint64(0xE7037ED1A0B428DB)


def feature_vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells and values of all texts end to end, in rising order for each text, and where each text's begin.

    Cell 0 is the constant feature.
    """
    data, bounds = text_bytes(texts)
    kind = _KIND[data]
    edges = np.flatnonzero(np.diff(kind)) + 1
    start, end = np.concatenate([[0], edges]), np.concatenate([edges, [len(data)]])
    filled = kind[start] != _SPACE if len(data) else np.zeros(1, bool)
    start, end = start[filled], end[filled]
    text = np.searchsorted(bounds, start, side="right") - 1
    tokens = segment_hashes(data, start, end)
    read, word = tokens.copy(), kind[start] == _WORD
    for back in range(1, RECENT + 1):
        again = word[back:] & (tokens[back:] == tokens[:-back]) & (text[back:] == text[:-back])
        read[back:][again] = _REPEATED
    pairs = mix(read[:-1] * _PAIRED + read[1:])[text[1:] == text[:-1]]
    owners = np.concatenate([np.arange(len(texts)), text, text[1:][text[1:] == text[:-1]]])
    cells = np.concatenate([read, pairs]) % np.uint64(CELLS - 1) + np.uint64(1)
    cells = np.concatenate([np.zeros(len(texts), np.uint64), cells]).astype(np.int64)
    keys, counts = np.unique(owners * CELLS + cells, return_counts=True)
    first = np.searchsorted(keys, np.arange(len(texts) + 1) * CELLS)
    values = np.log1p(counts)
    values[first[:-1]] = 0.0
    sizes = np.diff(first)
    length = np.sqrt(np.add.reduceat(values**2, first[:-1])) if len(texts) else values
    values = values / np.repeat(np.maximum(length, 1e-9), sizes)
    values[first[:-1]] = 1.0
    return keys % CELLS, values, first


class LeaderRegression:
    """Logistic regression whose weights follow from the sums of past gradients, by coordinate."""

    def __init__(self):
        self.pull, self.squares = np.zeros(CELLS), np.zeros(CELLS)

    def weights(self, cells: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[cells]
        beyond = np.maximum(np.abs(pull) - SPARSITY, 0.0)
        return -np.sign(pull) * beyond / ((EASING + np.sqrt(self.squares[cells])) / RATE + SHRINKING)

    def learn(self, cells: np.ndarray, values: np.ndarray, label: float) -> None:
        weights = self.weights(cells)
        gradient = (chance(weights @ values) - label) * values
        squares = self.squares[cells]
        grown = squares + gradient**2
        self.pull[cells] += gradient - (np.sqrt(grown) - np.sqrt(squares)) / RATE * weights
        self.squares[cells] = grown


def chance(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def learn_quality(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """The weight of every cell, learned from the labelled documents (doc_id; quality, 1 for a good one) in one task."""
    labels = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
    order = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 32))
    chosen = labels.where(order < min(1.0, LEARNED / max(1, labels.count())) * (1 << 32))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, learned = LeaderRegression(), []
        for batch in slices(batches):
            cells, values, first = feature_vectors(batch.column("text"))
            learned.append((cells.astype(np.int32), values.astype(np.float32), first, batch.column("quality").to_pylist()))
        for _ in range(PASSES):
            for cells, values, first, labels in learned:
                for start, end, label in zip(first, first[1:], labels, strict=False):
                    model.learn(cells[start:end], values[start:end], label)
        weights = model.weights()
        used = np.flatnonzero(weights)
        yield pa.record_batch({"cell": pa.array(used, pa.int64()), "weight": pa.array(weights[used])})

    ordered = texts.repartition(1).sortWithinPartitions(order, "quality", "text").select("text", "quality")
    rows = ordered.mapInArrow(learn, "cell long, weight double").toArrow()
    weights = np.zeros(CELLS, np.float32)
    weights[rows["cell"].to_numpy()] = rows["weight"].to_numpy()
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The documents' rows with ``score`` appended, from 0 to 1, higher for better ones."""
    docs = docs.drop("score")
    plain = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            cells, values, first = feature_vectors(batch.column("text"))
            scores = chance(np.add.reduceat(shared.value[cells] * values, first[:-1]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return docs.mapInArrow(score, f"{plain}, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones outside fold 0."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weights = learn_quality(docs, read_table(spark, data_dir, "labels").where(fold_of() != 0))
    scored = score_quality(docs, weights)
    return scored.select("doc_id", F.coalesce(fold_of() == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
