"""Quality rules for documents, applied as a short-circuit cascade.

Every rule looks at some measures of a text.  A random sample tells what each
rule costs and which share of documents it rejects; rules then run in order of
rejections per second, and each sees only what the earlier ones have kept.  The
order changes the time, never the verdicts.  Words are cut once for all rules, so
cutting them is no rule's cost.

Null and empty texts have no words and fail.  Repeated rows are judged alike,
each on its own; an empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycast.llm.text import Words, find_words, gram_hashes, segment_hashes, slices
from paycast.sources.tables import read_table

# About how many documents costs and rejection rates are measured on.
SAMPLE_ROWS = 2000
SAMPLE_SEED = 1
MIN_WORDS = 20
REPEAT_WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)]] = True


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values between consecutive bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


class Texts:
    """Some texts of a column, with the measures that rules ask for; each is taken once.

    Measures that are taken text by text skip those that are no longer ``open``.
    """

    def __init__(self, texts: pa.Array):
        self.words: Words = find_words(texts, spaced=True, lower=False)
        self.data = self.words.data
        self.lines_end = np.flatnonzero(self.data == 0x0A)
        sizes = np.diff(self.words.first)
        self.n_words = sizes
        self.open = np.arange(len(texts))
        self.bounds = self._byte_bounds(texts)
        self._taken: dict[str, np.ndarray] = {"n_words": sizes}

    @staticmethod
    def _byte_bounds(texts: pa.Array) -> np.ndarray:
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        return np.concatenate([[0], np.cumsum(sizes)])

    def measure(self, name: str) -> np.ndarray:
        if name not in self._taken:
            self._taken[name] = getattr(self, "_" + name)()
        return self._taken[name]

    def _word_chars(self) -> np.ndarray:
        chars = np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])
        return _sums(chars[self.words.end] - chars[self.words.start], self.words.first)

    def _n_symbols(self) -> np.ndarray:
        return _sums(_SYMBOL[self.data], self.bounds)

    def _n_letters(self) -> np.ndarray:
        return _sums(_LETTER[self.data], self.bounds)

    def _n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their text."""
        end = self.lines_end
        start = np.concatenate([[0], end[:-1] + 1]) if len(end) else end
        worded = np.searchsorted(self.words.start, end) > np.searchsorted(self.words.start, start)
        start, end = start[worded], end[worded]
        hashes = segment_hashes(self.data, start, end)
        first = np.searchsorted(start, self.bounds)
        out = np.zeros(len(self.n_words), np.int64)
        for text in self.open[first[self.open + 1] > first[self.open] + 1]:
            lines = hashes[first[text]:first[text + 1]]
            out[text] = len(lines) - len(set(lines.tolist()))
        return out

    def _n_repeat_words(self) -> np.ndarray:
        """Words inside runs of ``REPEAT_WINDOW`` words that their text holds twice or more."""
        out = np.zeros(len(self.n_words), np.int64)
        for text in self.open[self.n_words[self.open] > REPEAT_WINDOW]:
            grams = gram_hashes(self.words.hash[self.words.of(text)], REPEAT_WINDOW)
            order = np.sort(grams)
            again = order[1:][order[1:] == order[:-1]]
            if len(again):
                step = np.zeros(self.n_words[text] + 1, np.int64)
                at = np.flatnonzero(np.isin(grams, again))
                step[at] += 1
                np.subtract.at(step, at + REPEAT_WINDOW, 1)
                out[text] = np.count_nonzero(np.cumsum(step))
        return out

    def _n_distinct_words(self) -> np.ndarray:
        out = np.zeros(len(self.n_words), np.int64)
        for text in self.open:
            out[text] = len(set(self.words.hash[self.words.of(text)].tolist()))
        return out


@dataclass(frozen=True)
class Rule:
    """``rejects`` tells from the texts' measures which texts fail."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


BASE_RULES = (
    Rule("too_few_words", lambda t: t.measure("n_words") < MIN_WORDS),
    Rule("repeated_passages", lambda t: 100 * t.measure("n_repeat_words") > 30 * t.measure("n_words")),
)

RULES = (
    *BASE_RULES,
    Rule("symbols", lambda t: 10 * t.measure("n_symbols") > t.measure("n_words")),
    Rule("word_length", lambda t: (t.measure("word_chars") < 2 * t.measure("n_words"))
         | (t.measure("word_chars") > 20 * t.measure("n_words"))),
    Rule("few_letters", lambda t: 3 * t.measure("n_letters") < t.measure("word_chars")),
    Rule("repeated_lines", lambda t: 2 * t.measure("n_dup_lines") > np.maximum(1, _sums(t.data == 0x0A, t.bounds))),
    Rule("few_distinct_words", lambda t: 10 * t.measure("n_distinct_words") < np.minimum(t.measure("n_words"), 1000)),
)


def order_rules(sample: pa.Array, rules: tuple[Rule, ...]) -> list[Rule]:
    """The rules by falling rejections per second on the sample."""
    gain = {}
    for rule in rules:
        texts = Texts(sample)
        begin = time.perf_counter()
        rejected = int(np.count_nonzero(rule.rejects(texts)))
        gain[rule.name] = rejected / (time.perf_counter() - begin + 1e-9)
    return sorted(rules, key=lambda r: -gain[r.name])


def cascade(texts: Texts, rules: list[Rule]) -> np.ndarray:
    """Which texts pass all rules; each rule looks only at the texts still kept."""
    for rule in rules:
        texts.open = texts.open[~rule.rejects(texts)[texts.open]]
        if not len(texts.open):
            break
    kept = np.zeros(len(texts.n_words), bool)
    kept[texts.open] = True
    return kept


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, measures: tuple[str, ...] = ()) -> DataFrame:
    """The documents' rows with ``kept`` and the asked measures appended; existing columns of these names are replaced."""
    added = [*measures, "kept"]
    docs = docs.drop(*added)
    share = min(1.0, SAMPLE_ROWS / max(1, docs.count()))
    sample = docs.select(F.col("text").cast("string").alias("text")).sample(share, seed=SAMPLE_SEED).toArrow().column("text")
    order = order_rules(pa.concat_arrays(sample.chunks) if sample.num_chunks else pa.array([], pa.string()), rules)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema),
                        *(f"{m} long" for m in measures), "kept boolean"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column("text"))
            columns = [*batch.columns, *(pa.array(texts.measure(m)) for m in measures), pa.array(cascade(texts, order))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *added])

    return docs.mapInArrow(judge, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = judge_quality(docs, measures=MEASURES)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *MEASURES, failed.alias("base_failed"), "kept")
