"""Spelling variants of corpus words, grouped under the form most used.

Two words are near if they differ by one inserted, deleted or replaced character.  They are
found by a dictionary of trie nodes: the nodes of the words' trie and of the trie of the
reversed words are numbered, so that a pair of numbers stands for what comes before a place of a
word and what comes after it.  Words that agree on such a pair with one character skipped in
each differ by a replaced one; with a character skipped in one only, by an inserted one.
Since pairs are numbers of true nodes, the neighbours found are exact, and a pair is
shared by one word for each letter of the alphabet at most.

The tries are built over sorted words, partition by partition.  Only what the border words of
two partitions share has to be settled between them, by one row for each partition.

A word's form is its near word of largest count, if that is used ``DOMINANCE`` times as often;
forms are followed to the root.  Null and empty texts have no words; repeated rows count each;
a document without an id counts as one with an empty id; an empty table gives no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paycast.llm.checksums import checksums, joined, running_checksums
from paycast.llm.remembered import gather
from paycast.llm.steps import saved
from paycast.llm.text import slices, text_bytes
from paycast.sources.tables import read_table

# Shortest word, in characters, and fewest occurrences.
MIN_LENGTH = 6
MIN_COUNT = 5
# How many times as often as a word its form must occur.
DOMINANCE = 5
# One word in so many, by the checksum of its document and text, loses a character.
DAMAGED = 199
# Text whose words are counted together before they are handed on.
SLICE = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def spelled_words(ids: list[str | None], texts: pa.Array) -> pa.LargeStringArray:
    """Every run of Latin letters of the texts in lower case, some of them short of a character; too short ones are left out.

    Letters beyond ASCII are those from U+00C0 to U+00FF, whose first byte is always 0xC3.
    """
    data, bounds = text_bytes(texts)
    data = _LOWER[data]
    wide = data == 0xC3
    inside = _LETTER[data] | wide
    inside[1:] |= wide[:-1]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = edges[::2], edges[1::2]
    text = np.searchsorted(bounds, start, side="right") - 1
    own = np.array([int(c) for c in checksums_of(f"{'' if i is None else i}:" for i in ids)], np.uint32)
    digest = joined(own[text], checksums(running_checksums(data), start, end), end - start)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    length = characters[end] - characters[start]
    damaged = digest % np.uint32(DAMAGED) == 0
    whole = np.flatnonzero(~damaged & (length >= MIN_LENGTH))
    letters, ends = gather(data, start[whole], end[whole] - start[whole])
    words = pa.LargeStringArray.from_buffers(len(whole), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters))
    short = []
    for i in np.flatnonzero(damaged & (length > MIN_LENGTH)).tolist():
        word, at = data[start[i]:end[i]].tobytes().decode(), int(digest[i]) % int(length[i])
        short.append(word[:at] + word[at + 1:])
    return pa.concat_arrays([words, pa.array(short, pa.large_string())])


def checksums_of(texts: Iterator[str]) -> np.ndarray:
    """The CRC-32 of each of some short texts."""
    parts = [t.encode() for t in texts]
    ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
    running = running_checksums(np.frombuffer(b"".join(parts), np.uint8))
    return checksums(running, np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(parts)], ends)


def corpus_words(docs: DataFrame) -> DataFrame:
    """The words of all documents with their number of occurrences: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            counts = pc.value_counts(spelled_words(batch.column("doc_id").to_pylist(), batch.column("text")))
            yield pa.record_batch({"word": counts.field("values").cast(pa.string()), "n": counts.field("counts")})

    docs = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = docs.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= MIN_COUNT)


def _shared(a: str, b: str) -> int:
    """How many characters two words begin with in common."""
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def trie_paths(words: DataFrame, spelling: Column) -> DataFrame:
    """Per word the numbers of the trie nodes on its way, the root's first: word, path.

    Nodes are numbered in the order of a walk through the sorted spellings, so a later word has a larger last node.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, first, last, path, nodes = TaskContext.get().partitionId(), None, "", [0], 1

        def rows(words, paths, borders):
            return pa.record_batch([pa.array(words, pa.string()), pa.array(paths, pa.list_(pa.int64())),
                                    pa.array([part] * len(words)), pa.array(borders, pa.list_(pa.string()))],
                                   ["word", "path", "part", "border"])

        for batch in batches:
            paths = []
            for spelled in batch.column("spelling").to_pylist():
                kept = _shared(last, spelled) + 1
                path = path[:kept] + list(range(nodes, nodes + len(spelled) + 1 - kept))
                nodes, last = nodes + len(spelled) + 1 - kept, spelled
                first = spelled if first is None else first
                paths.append(path)
            yield rows(batch.column("word").to_pylist(), paths, [None] * len(paths))
        if first is not None:
            yield rows([None], [[*path, nodes]], [[first, last]])

    spelled = words.select("word", spelling.alias("spelling")).repartitionByRange("spelling").sortWithinPartitions("spelling")
    walked = saved(spelled.mapInArrow(walk, "word string, path array<long>, part long, border array<string>"), "trie")

    # In each partition the first word's nodes are 0 to its length; those it shares with the word before were numbered there.
    starts, before, way, total = [], "", [0], 1
    for row in sorted(walked.where("border is not null").collect(), key=lambda r: r.border[0]):
        first, last = row.border
        *path, nodes = row.path
        head = way[:_shared(before, first) + 1]
        starts.append((row.part, head, total))
        way, before, total = [head[x] if x < len(head) else total + x for x in path], last, total + nodes
    starts = words.sparkSession.createDataFrame(starts, "part long, head array<long>, base long")
    path = F.transform("path", lambda x: F.coalesce(F.get("head", x), F.col("base") + x))
    # One row for each partition.
    return walked.where("border is null").join(F.broadcast(starts), "part").select("word", path.alias("path"))


def near_words(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The words with a number each, in their order (id, word, n); and all pairs of near words both ways (id, near, near_n)."""
    ways = trie_paths(words, F.col("word")).withColumnRenamed("path", "ahead")
    ways = ways.join(trie_paths(words, F.reverse("word")).withColumnRenamed("path", "back"), "word").join(words, "word")
    ways = saved(ways.withColumn("id", F.element_at("ahead", -1)), "ways")
    length = F.length("word")

    def letter(at: Column) -> Column:
        return F.substring(F.col("word"), at + 1, F.lit(1))

    def pair(at: Column, skipped: int) -> list[Column]:
        return [F.get("ahead", at).alias("before"), F.get("back", length - at - skipped).alias("after")]

    skipped = F.transform(F.sequence(F.lit(0), length - 1), lambda at: F.struct(
        *pair(at, 1), (letter(at) != letter(at + 1)).alias("last_alike")))
    skipped = saved(ways.select("id", "n", F.inline(skipped)), "skipped")
    inserted = ways.select("id", "n", F.inline(F.transform(F.sequence(F.lit(0), length), lambda at: F.struct(*pair(at, 0)))))

    def met(a: DataFrame, b: DataFrame) -> DataFrame:
        b = b.select("before", "after", F.col("id").alias("near"), F.col("n").alias("near_n"))
        return a.select("before", "after", "id", "n").join(b, ["before", "after"])

    replaced = met(skipped, skipped).where("id != near").select("id", "near", "near_n")
    # Skipping any of several equal letters in a row gives one word; only the last of them counts.
    longer = saved(met(skipped.where("last_alike"), inserted), "longer")
    near = replaced.union(longer.select("id", "near", "near_n")).union(longer.select("near", "id", "n"))
    return ways.select("id", "word", "n"), near


def last_forms(forms: DataFrame) -> DataFrame:
    """Each id with the last one that its forms lead to: id, root.  Every round doubles how far a word sees."""
    seen = forms.select("id", F.col("form_id").alias("root"))
    while True:
        onward = seen.select(F.col("id").alias("root"), F.col("root").alias("next"))
        found = saved(seen.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root"),
                                                              F.col("next").isNotNull().alias("moved")), "roots")
        seen = found.drop("moved")
        if found.where("moved").isEmpty():
            return seen


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Per word: word, form, root, n, n_near and form_n."""
    words, near = near_words(saved(corpus_words(docs), "words"))
    best = F.max(F.struct("near_n", (-F.col("near")).alias("order")))
    near = near.groupBy("id").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "id", "left").withColumn("dominant", F.col("best.near_n") >= DOMINANCE * F.col("n"))
    found = saved(found.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                               F.expr("if(dominant, -best.order, null)").alias("form_id"),
                               F.expr("if(dominant, best.near_n, null)").alias("form_n")), "forms")
    formed = found.where("form_id is not null")
    formed = formed.join(last_forms(formed), "id").select("id", "form_id", "root")
    for column, name in (("form_id", "form"), ("root", "root")):
        named = words.select(F.col("id").alias(column), F.col("word").alias(f"{name}_word"))
        formed = formed.join(named, column)
    formed = formed.select("id", F.col("form_word").alias("form"), F.col("root_word").alias("root"))
    return found.drop("form_id").join(formed, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(read_table(spark, data_dir, "documents"))
