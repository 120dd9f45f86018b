"""Reply threads of conversations whose messages quote each other.

Mail and forum messages repeat what they answer in lines that begin with ``>``,
once for each level.  A quoted passage is one such line.  Passages are normalised,
hashed and linked to the latest earlier message of the conversation that said them;
the message that most passages of the outermost matched level come from is the
one replied to.  Messages are given back without quotes, each with the
thread it belongs to, so that sorting by conversation, thread and turn puts every
message after the one it answers.

Messages that quote nothing known begin a thread.  Null text is empty text; rows
that share conversation and turn are all kept and share their quotes; a message
without a conversation or turn has no place in a thread and begins its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paycast.llm.steps import saved
from paycast.llm.text import slices

# Turns of a conversation that are searched together for the source of a line.
RANGE = 1024

_QUOTE = re.compile(r"[ \t]*((?:>[ \t]?)+)")
_WORDS = re.compile(r"\w+")
# The line that introduces a quote, as mail programs write it.
_INTRODUCTION = re.compile(r"(?i)^(on|am|le|el)\b.*\b(wrote|schrieb|écrit|escribió)\b.*:\s*$")


def passage_hash(line: str) -> int | None:
    """A hash of the line's words without case, marks and spacing; None without words."""
    words = " ".join(_WORDS.findall(line.lower()))
    return xxhash.xxh64_intdigest(words.encode("utf-8", "replace")) - 2**63 if words else None


def split_quotes(text: str) -> tuple[list[tuple[str, int | None]], list[tuple[int, int]], list[int]]:
    """A message's parts as (text, the passage it repeats or None), its quoted passages as (level, hash), and the hashes of its own lines.

    What introduces a quote, and quoted lines without words, go with the passage next to them.
    """
    lines: list[tuple[str, int | None]] = []
    quoted: list[tuple[int, int]] = []
    marked = ((line, _QUOTE.match(line)) for line in text.split("\n"))
    for own, run in groupby(marked, lambda pair: pair[1] is None):
        if own:
            lines += [(line, None) for line, _ in run]
            continue
        run = list(run)
        found = [passage_hash(line[mark.end():]) for line, mark in run]
        quoted += [(mark[1].count(">"), h) for (_, mark), h in zip(run, found, strict=True) if h is not None]
        last = next((h for h in found if h is not None), None)
        first = len(lines)
        while first and (_INTRODUCTION.match(lines[first - 1][0]) or not lines[first - 1][0].strip()):
            first -= 1
        lines[first:] = [(line, last) for line, _ in lines[first:]]
        for (line, _), h in zip(run, found, strict=True):
            last = last if h is None else h
            lines.append((line, last))
    said = dict.fromkeys(h for line, passage in lines if passage is None for h in [passage_hash(line)] if h is not None)
    parts = [("\n".join(line for line, _ in run), passage) for passage, run in groupby(lines, lambda line: line[1])]
    return parts, list(dict.fromkeys(quoted)), list(said)


def read_messages(messages: DataFrame) -> DataFrame:
    """Per message row: conv_id, turn, role, its ``parts``, and ``quoted`` and ``said`` passages."""
    messages = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", F.col("text").cast("string").alias("text"))
    kinds = {f.name: f.dataType.simpleString() for f in messages.schema}
    parts_type = pa.list_(pa.struct([("text", pa.string()), ("passage", pa.int64())]))
    quoted_type = pa.list_(pa.struct([("level", pa.int64()), ("passage", pa.int64())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [split_quotes(t or "") for t in batch.column("text").to_pylist()]
            parts = [[{"text": text, "passage": h} for text, h in f[0]] for f in found]
            quoted = [[{"level": level, "passage": h} for level, h in f[1]] for f in found]
            yield pa.record_batch({
                **{c: batch.column(c) for c in ("conv_id", "turn", "role")}, "parts": pa.array(parts, parts_type),
                "quoted": pa.array(quoted, quoted_type), "said": pa.array([f[2] for f in found], pa.list_(pa.int64()))})

    return messages.mapInArrow(read, f"conv_id {kinds['conv_id']}, turn long, role {kinds['role']}, parts array<struct<text:string,passage:long>>,"
                                     " quoted array<struct<level:long,passage:long>>, said array<long>")


def replies(read: DataFrame) -> DataFrame:
    """The message each one answers and the passages it repeats: conv_id, turn, reply_to, linked; those that answer none are left out."""
    said = read.select("conv_id", "turn", F.lit(None).cast("long").alias("level"), F.explode("said").alias("passage"))
    quoted = read.select("conv_id", "turn", F.explode("quoted").alias("q")).select("conv_id", "turn", "q.level", "q.passage")
    lines = said.unionByName(quoted).where("conv_id is not null and turn is not null")
    lines = lines.groupBy("conv_id", "passage", "turn", "level").agg(F.count("*").alias("n"))
    lines = lines.withColumns({"range": F.floor(F.col("turn") / RANGE), "said": F.expr("if(level is null, turn, null)")})

    # A line's source is sought in its own range of turns, then in the ranges before, so no long conversation is one task's.
    earlier = Window.partitionBy("conv_id", "passage", "range").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    lines = saved(lines.withColumn("source", F.max("said").over(earlier)), "lines")
    ranges = lines.groupBy("conv_id", "passage", "range").agg(F.max("said").alias("last"))
    before = Window.partitionBy("conv_id", "passage").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.max("last").over(before)).where("before is not null").drop("last")
    found = (lines.where("level is not null").join(ranges, ["conv_id", "passage", "range"], "left")
             .withColumn("source", F.coalesce("source", "before")).where("source is not null"))
    votes = found.groupBy("conv_id", "turn", "level", "source").agg(F.sum("n").alias("n"), F.collect_set("passage").alias("passages"))
    best = F.max(F.struct((-F.col("level")).alias("level"), "n", "source"))
    linked = F.flatten(F.collect_list("passages")).alias("linked")
    return votes.groupBy("conv_id", "turn").agg(best.alias("best"), linked).select("conv_id", "turn", F.col("best.source").alias("reply_to"), "linked")


def thread_starts(links: DataFrame) -> DataFrame:
    """For every reply the turn its thread starts with, and how many replies lie between: conv_id, turn, reply_to, thread, depth.

    Each round doubles how far back a message sees, so a thread of n messages takes log2(n) rounds.
    Messages that have reached the start are only looked up from then on.
    """
    columns = ["conv_id", "turn", "reply_to", "thread", "depth"]
    moving = saved(links.withColumns({"thread": F.col("reply_to"), "depth": F.lit(1).cast("long")}).select(columns), "threads")
    settled = moving.limit(0)
    while not moving.isEmpty():
        above = settled.union(moving).select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("up"), F.col("depth").alias("more"))
        seen = saved(moving.join(above, ["conv_id", "thread"], "left"), "threads")
        settled = settled.union(seen.where("up is null").select(columns))
        moving = seen.where("up is not null").select("conv_id", "turn", "reply_to", F.col("up").alias("thread"),
                                                     (F.col("depth") + F.col("more")).alias("depth"))
    return settled


def reply_threads(messages: DataFrame) -> DataFrame:
    """Per message: conv_id, thread, turn, reply_to, depth, role and text without linked quotes, in reply order."""
    read = saved(read_messages(messages), "messages")
    links = saved(replies(read), "replies")
    placed = (read.select("conv_id", "turn", "role", "parts").join(links.select("conv_id", "turn", "linked"), ["conv_id", "turn"], "left")
              .join(thread_starts(links), ["conv_id", "turn"], "left"))
    own = F.filter("parts", lambda p: p["passage"].isNull() | F.col("linked").isNull() | ~F.array_contains("linked", p["passage"]))
    text = F.btrim(F.array_join(F.transform(own, lambda p: p["text"]), "\n"), F.lit("\n"))
    return placed.select("conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "reply_to",
                         F.coalesce("depth", F.lit(0)).alias("depth"), "role", text.alias("text")).orderBy("conv_id", "thread", "turn")
