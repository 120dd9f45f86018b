"""Benchmark passages in training documents, searched with an FM-index per shard.

A shard is a run of documents of some megabytes inside one task.  Its text is
turned into numbers, one for each word that occurs in a benchmark item, and
stretches too short for any search phrase or holding other words are left out:
no phrase can occur there.  The rest is indexed as a Burrows-Wheeler transform
in a wavelet tree, with sampled suffix positions.  All phrases are searched
backwards at once, their occurrences located by walking to the next sample, and
overlapping occurrences merged into spans.

A phrase is ``WINDOW`` consecutive words of an item; an item of fewer words is
one phrase, and one without words is none.  Null text has no words.  Items that
share an item_id count once, items without an id can be hit but are not listed.
Repeated document rows are judged alike, each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paycast.llm.text import find_words, slices
from paycast.sources.tables import read_table

WINDOW = 13
SAMPLE_EVERY = 8
# Text indexed at a time, and benchmark text searched for in one pass over the documents.
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 16 << 20
# A document is contaminated when a twentieth of its words are hit.
CONTAMINATED_PARTS = 20


class BitRanks:
    """Bits with the number of ones before each place."""

    def __init__(self, bits: np.ndarray):
        self.ones = np.concatenate([[0], np.cumsum(bits, dtype=np.int32)]).astype(np.int32)
        self.bits = bits


class WaveletTree:
    """Answers how often a symbol occurs before a place, and which symbol stands at it, level by level of its bits."""

    def __init__(self, symbols: np.ndarray):
        self.depth = max(1, int(symbols.max(initial=0)).bit_length())
        self.levels, self.zeros = [], []
        for level in reversed(range(self.depth)):
            bits = (symbols >> level & 1).astype(bool)
            self.levels.append(BitRanks(bits))
            self.zeros.append(len(symbols) - int(bits.sum()))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        start = np.zeros_like(places)
        for i, (level, zeros) in enumerate(zip(self.levels, self.zeros, strict=True)):
            one = (symbols >> (self.depth - 1 - i) & 1).astype(bool)
            a, b = level.ones[start], level.ones[places]
            start, places = np.where(one, zeros + a, start - a), np.where(one, zeros + b, places - b)
        return places - start

    def access(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols at the places, and how often each occurs before its place."""
        symbols, start = np.zeros_like(places), np.zeros_like(places)
        for level, zeros in zip(self.levels, self.zeros, strict=True):
            one = level.bits[places]
            symbols = symbols * 2 + one
            a, b = level.ones[start], level.ones[places]
            start, places = np.where(one, zeros + a, start - a), np.where(one, zeros + b, places - b)
        return symbols, places - start


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start places of all suffixes in sorted order, by doubling the compared length.

    Zeros end a stretch.  Each of them ranks as a symbol of its own, so no
    comparison runs on past the end of a stretch.
    """
    n = len(symbols)
    ends = np.flatnonzero(symbols == 0)
    rank = symbols.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    width = 1
    while True:
        following = np.zeros(n, np.int64)
        following[:max(0, n - width)] = rank[width:] + 1
        pairs = rank * (rank.max() + 2) + following
        order = np.argsort(pairs, kind="stable")
        sorted_pairs = pairs[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(sorted_pairs[1:] != sorted_pairs[:-1])])
        if rank[order[-1]] == n - 1:
            return order
        width *= 2


class FMIndex:
    """Full-text index of stretches of word numbers, each stretch ended by a zero."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        self.size = len(symbols)
        last = symbols[order - 1]
        self.tree = WaveletTree(last)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        # The starts of stretches are always sampled, so that no walk crosses an end.
        ends = np.flatnonzero(symbols == 0)
        starts = np.concatenate([[0], ends[:-1] + 1])
        within = np.arange(self.size) - np.repeat(starts, np.diff(np.concatenate([[0], ends + 1])))
        sampled = (within % SAMPLE_EVERY == 0)[order]
        self.sampled = BitRanks(sampled)
        self.positions = order[sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For all phrases at once the range of suffixes that begin with them; phrases are right-aligned rows."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for step in range(phrases.shape[1]):
            symbol = phrases[:, -1 - step]
            alive = np.flatnonzero((step < lengths) & (low < high))
            known = alive[symbol[alive] < len(self.before) - 1]
            high[np.setdiff1d(alive, known, assume_unique=True)] = 0
            s = symbol[known]
            low[known] = self.before[s] + self.tree.rank(s, low[known])
            high[known] = self.before[s] + self.tree.rank(s, high[known])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows start."""
        found, steps = np.zeros(len(rows), np.int64), 0
        left, rows = np.arange(len(rows)), rows.copy()
        while len(left):
            done = self.sampled.bits[rows]
            found[left[done]] = self.positions[self.sampled.ones[rows[done]]] + steps
            left, rows = left[~done], rows[~done]
            symbols, before = self.tree.access(rows)
            rows = self.before[symbols] + before
            steps += 1
        return found


class Phrases:
    """The distinct search phrases of benchmark items as rows of word numbers, and the items each belongs to."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        words = find_words(pa.array([text for _, text in items], pa.string()), spaced=False)
        self.vocabulary = np.unique(words.hash)
        numbers = np.searchsorted(self.vocabulary, words.hash) + 1
        owners: dict[tuple[int, ...], set[str]] = {}
        for i, (item, _) in enumerate(items):
            own = numbers[words.of(i)].tolist()
            for at in range(max(1, len(own) - WINDOW + 1) if own else 0):
                owners.setdefault(tuple(own[at:at + WINDOW]), set()).update([] if item is None else [item])
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.rows = np.array([(0,) * (WINDOW - len(p)) + p for p in owners], np.int64).reshape(-1, WINDOW)
        self.items = [sorted(o) for o in owners.values()]

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all occurrences in the shard's words, and the phrase at each."""
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(self.rows) or not len(words):
            return none
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        numbers = np.where(self.vocabulary[at] == words, at + 1, 0)
        # Stretches of benchmark words within one document that could hold the shortest phrase.
        new = np.zeros(len(words) + 1, bool)
        new[first] = new[-1] = True
        new[1:] |= numbers == 0
        new[:-1] |= numbers == 0
        edge = np.flatnonzero(new)
        sizes = np.diff(edge)
        fit = (sizes >= self.lengths.min()) & (numbers[edge[:-1]] > 0)
        start, sizes = edge[:-1][fit], sizes[fit]
        if not len(start):
            return none
        ends = np.cumsum(sizes + 1)
        place = np.arange(ends[-1]) + np.repeat(start - ends + sizes + 1, sizes + 1)
        symbols = numbers[np.minimum(place, len(numbers) - 1)]
        symbols[ends - 1] = 0
        index = FMIndex(symbols)
        low, high = index.search(self.rows, self.lengths)
        counts = high - low
        rows = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        return place[index.locate(rows)], np.repeat(np.arange(len(counts)), counts)


@lru_cache(maxsize=1)
def _phrases_of(shared) -> Phrases:
    return Phrases(shared.value)


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in blocks of about ``BLOCK_BYTES``, so that what is sent to the executors at once is bounded."""
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).distinct()
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        size += len(text or "")
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents' rows with n_words, ``spans`` (word places from 0, end excluded, merged) and ``items`` appended."""
    added = ["n_words", "spans", "items"]
    docs = docs.drop(*added)
    plain = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    schema = f"{plain}, n_words long, spans array<struct<start:long,end:long>>, items array<string>"
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    found = docs
    for block in _item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            phrases = _phrases_of(shared)
            for batch in slices(batches, size=SHARD_BYTES):
                words = find_words(batch.column("text"), spaced=False)
                n_words = np.diff(words.first)
                places, phrase = phrases.find(words.hash, words.first[:-1])
                order = np.argsort(places, kind="stable")
                places, phrase = places[order], phrase[order]
                cut = np.searchsorted(places, words.first)
                earlier = "spans" in batch.schema.names
                spans = batch.column("spans").to_pylist() if earlier else [[] for _ in n_words]
                items = batch.column("items").to_pylist() if earlier else [[] for _ in n_words]
                for t in np.flatnonzero(np.diff(cut)).tolist():
                    here = slice(cut[t], cut[t + 1])
                    start = places[here] - words.first[t]
                    pairs = [(s["start"], s["end"]) for s in spans[t]]
                    pairs += zip(start.tolist(), (start + phrases.lengths[phrase[here]]).tolist(), strict=True)
                    spans[t] = merge_spans(pairs)
                    items[t] = sorted({*items[t], *(i for p in set(phrase[here].tolist()) for i in phrases.items[p])})
                kept = [c for c, n in zip(batch.columns, batch.schema.names, strict=True) if n not in added]
                names = [n for n in batch.schema.names if n not in added]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(n_words), pa.array(spans, span_type), pa.array(items, pa.list_(pa.string()))],
                    [*names, *added])

        found = found.mapInArrow(search, schema)
    return found


def merge_spans(pairs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping or touching spans as one, in order."""
    out: list[dict[str, int]] = []
    for start, end in sorted(pairs):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def n_hit_words() -> Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(n_hit: Column) -> Column:
    return (n_hit > 0) & (CONTAMINATED_PARTS * n_hit >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that benchmark passages don't make up a twentieth of."""
    return find_passages(docs, benchmark).where(~is_contaminated(n_hit_words())).select(*docs.columns)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark")).withColumn("n_hit", n_hit_words())
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated(F.col("n_hit")).alias("contaminated"))
