"""The languages of a document as a mixture, by expectation-maximisation.

Counts of letter groups (three bytes within a word and its borders) per language
give each word a likelihood in each language.  For every document, EM finds the
proportions of languages that best explain its words.  Sets of its one, two and
more strongest languages are compared by likelihood less a penalty for each
further language, and the best set's largest share names the document.

The counts cover all rows given for learning; they are kept in ``GROUPS`` hashed
cells for each language, so the model's size depends on the number of languages
alone.  Texts without a letter, null and empty ones included, are ``und`` with
score 0.  Ties go to the language first in the alphabet; repeated rows get equal
results; with nothing to learn from, every document is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycast.llm.text import find_words, slices
from paycast.sources.tables import read_table

GROUPS = 1 << 17
UNDETERMINED = "und"
ROUNDS = 8
SMOOTHING = 0.5
# Likelihood, in natural logarithms times the logarithm of the word count, that a further language must add.
PENALTY = 1.5
# Languages a task counts side by side before it hands its counts on.
COUNTED = 64


def letter_groups(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed letter groups of all words, where each word's groups start, and the first word of each text."""
    words = find_words(texts, spaced=False)
    sizes = words.end - words.start + 1
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.start - ends + sizes, sizes)
    starts = ends - sizes
    here = words.data[at].astype(np.uint32)
    here[ends - 1] = 0x20
    before = np.concatenate([[0x20], here[:-1]]).astype(np.uint32)
    second = np.concatenate([[0x20], before[:-1]]).astype(np.uint32)
    before[starts] = second[starts] = 0x20
    groups = ((second << np.uint32(16) | before << np.uint32(8) | here) * np.uint32(2654435761)) >> np.uint32(15)
    return groups, starts, words.first


class LanguageModel:
    """Log-probabilities of letter groups, one row for each language in alphabetical order."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        shares = (counts + SMOOTHING) / (counts.sum(axis=1, keepdims=True) + SMOOTHING * GROUPS)
        self.logs = np.log(shares).astype(np.float32)

    def word_logs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words by languages: the log-likelihoods; and the first word of each text."""
        groups, starts, first = letter_groups(texts)
        if not len(starts):
            return np.empty((0, len(self.languages)), np.float32), first
        return np.stack([np.add.reduceat(row[groups], starts) for row in self.logs], axis=1), first


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Count the letter groups of every language over all given rows (text, lang); rows without a lang are skipped."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, total in totals.items():
                cells = np.flatnonzero(total)
                yield pa.record_batch({"lang": pa.array([lang] * len(cells), pa.string()), "cell": pa.array(cells),
                                       "n": pa.array(total[cells])})
            totals.clear()

        for batch in slices(batches):
            groups, starts, first = letter_groups(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            bounds = np.concatenate([starts, [len(groups)]])[first]
            of_group = np.repeat(langs.indices.to_numpy(), np.diff(bounds))
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                total = totals.setdefault(lang, np.zeros(GROUPS, np.int64))
                total += np.bincount(groups[of_group == i], minlength=GROUPS)
            if len(totals) > COUNTED:
                yield from rows()
        yield from rows()

    labelled = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).where("lang is not null")
    table = (labelled.mapInArrow(count, "lang string, cell long, n long")
             .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(pc.unique(table["lang"]).to_pylist())
    counts = np.zeros((len(languages), GROUPS))
    row = pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[row, table["cell"].to_numpy()] = table["n"].to_numpy()
    return LanguageModel(languages, counts)


def _mix(chances: np.ndarray, base: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text by EM over its allowed languages, and the log-likelihood they reach."""
    sizes = np.diff(first)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        parts = chances * np.repeat(shares, sizes, axis=0)
        parts /= parts.sum(axis=1, keepdims=True) + 1e-30
        shares = np.add.reduceat(parts, first[:-1], axis=0) / sizes[:, None]
    fit = np.log((chances * np.repeat(shares, sizes, axis=0)).sum(axis=1) + 1e-30) + base
    return shares, np.add.reduceat(fit, first[:-1])


def mixtures(logs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Texts by languages: the shares under each text's best set of languages; every text must have a word."""
    n_langs, sizes = logs.shape[1], np.diff(first)
    base = logs.max(axis=1)
    chances = np.exp(logs - base[:, None])
    shares, full = _mix(chances, base, first, np.ones((len(sizes), n_langs), np.float32))
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    alone = np.add.reduceat(logs, first[:-1], axis=0)
    single = np.argmax(alone, axis=1)
    out = np.eye(n_langs, dtype=np.float32)[single]
    penalty = PENALTY * np.log(sizes + 1.0)
    best = alone.max(axis=1)
    # No set fits better than that of all languages: where even its fit wouldn't pay for a second one, one is best.
    open_texts = np.flatnonzero(full - penalty > best)
    for size in range(2, n_langs + 1):
        if not len(open_texts):
            break
        words = np.concatenate([np.arange(first[t], first[t + 1]) for t in open_texts])
        own_first = np.concatenate([[0], np.cumsum(sizes[open_texts])])
        own, fit = _mix(chances[words], base[words], own_first, (rank[open_texts] < size).astype(np.float32))
        fit = fit - (size - 1) * penalty[open_texts]
        better = fit > best[open_texts]
        best[open_texts[better]], out[open_texts[better]] = fit[better], own[better]
        open_texts = open_texts[full[open_texts] - size * penalty[open_texts] > best[open_texts]]
    return out


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents' rows with ``lang_pred``, ``score`` (its share) and ``languages`` (the set, largest share first) appended."""
    added = ["lang_pred", "score", "languages"]
    docs = docs.drop(*added)
    plain = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in slices(batches):
            texts = batch.column("text")
            pred, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            sets: list[list[str]] = [[] for _ in range(len(texts))]
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            some = np.flatnonzero(lettered)
            if len(some) and model.languages:
                shares = mixtures(*model.word_logs(texts.take(pa.array(some))))
                pred[some], score[some] = shares.argmax(axis=1), shares.max(axis=1)
                for text, row in zip(some.tolist(), shares, strict=True):
                    sets[text] = [names[i] for i in np.argsort(-row, kind="stable") if row[i] > 0.005]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[pred], pa.string()), pa.array(score), pa.array(sets, pa.list_(pa.string()))],
                [*batch.schema.names, *added])

    return docs.mapInArrow(identify, f"{plain}, lang_pred string, score double, languages array<string>")


def fold_of(doc_id: str = "doc_id"):
    """One of five folds by a checksum of the document's id; fold 0 is never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled documents outside fold 0."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(fold_of() != 0))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(fold_of() == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")
