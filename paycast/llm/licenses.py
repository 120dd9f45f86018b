"""Licenses named or quoted in documents, found by diagonal voting.

All runs of ``GRAM`` words of every document are hashed and joined to their
places in the license templates.  Where a passage follows a template, document
place minus template place is constant, so hits are counted by that diagonal;
a changed or missing word moves the rest to a neighbouring diagonal, and
diagonals of one passage that lie near each other are merged.

A phrase is a template that must be found whole: all its runs on one diagonal.  A license text (the files of
``license_texts``, named for their labels, and ``NOTICES``) may be quoted in part and changed here and there: a span is
compared with its stretch of the template, place by place, and holds if enough distinct places are found again.
Licenses share sentences, so of spans that overlap only the one that follows its template over most places is kept.

Null text counts as empty.  Rows are told apart by their place in the scan, so
rows that share a doc_id each get their own result.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paycast.llm.text import find_words, gram_hashes, slices
from paycast.sources.tables import read_table

GRAM = 3
# How far apart two diagonals of one passage may lie, in words.
DRIFT = 4
# Share of a template's stretch that a span must hold.
COVERAGE = 0.6
# Runs of words in one piece, at least, for a diagonal to say more than chance.
LEAST_VOTES = 3
# Length of a stretch, in runs of words, that is enough of any text.
ENOUGH = 20

PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published by the
Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program is distributed in
the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
PARTICULAR PURPOSE. See the {0} for more details. You should have received a copy of the {0} along with this program."""

# What files and pages say to name their license.
NOTICES = (
    *((label, text.format(name))
      for label, name in (("gpl", "GNU General Public License"), ("lgpl", "GNU Lesser General Public License"),
                          ("agpl", "GNU Affero General Public License"))
      for text in (_GNU, "licensed under the {0}")),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    *((f"cc-by{label}", f"licensed under a Creative Commons Attribution{name} International License")
      for label, name in (("", " 4.0"), ("-sa", "-ShareAlike 4.0"), ("-nd", "-NoDerivatives 4.0"), ("-nc", "-NonCommercial 4.0"),
                          ("-nc-sa", "-NonCommercial-ShareAlike 4.0"), ("-nc-nd", "-NonCommercial-NoDerivatives 4.0"))),
)


def license_texts() -> list[tuple[str, str]]:
    """Label and text of every license text that comes with this package."""
    files = sorted((f for f in resources.files("paycast.llm").joinpath("license_texts").iterdir()), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt").split("_")[0], f.read_text(encoding="utf-8")) for f in files]


def template_grams(spark: SparkSession) -> DataFrame:
    """Every run of ``GRAM`` words of the templates: gram, template, place, n_grams, label, phrase; some ten thousand rows."""
    parts = []
    for number, (label, text) in enumerate([*PHRASES, *NOTICES, *license_texts()]):
        grams = gram_hashes(find_words(pa.array([text]), spaced=False).hash, GRAM).astype(np.int64)
        parts.append(pd.DataFrame({"gram": grams, "template": number, "place": np.arange(len(grams)), "n_grams": len(grams),
                                   "label": label, "phrase": number < len(PHRASES)}))
    schema = "gram long, template int, place long, n_grams long, label string, phrase boolean"
    return spark.createDataFrame(pa.Table.from_pandas(pd.concat(parts), preserve_index=False), schema)


def document_grams(docs: DataFrame) -> DataFrame:
    """Per document one row with its word count and a null gram, and a row for every run of ``GRAM`` words."""
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text"))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"), spaced=False)
            n_words = np.diff(words.first)
            n_grams = np.maximum(n_words - GRAM + 1, 0)
            text = np.repeat(np.arange(len(n_words)), n_grams)
            at = np.arange(len(text)) - np.repeat(np.cumsum(n_grams) - n_grams, n_grams)
            all_grams = gram_hashes(words.hash, GRAM)
            rows = batch.column("row")
            yield pa.record_batch({"row": rows, "doc_id": batch.column("doc_id"), "n_words": pa.array(n_words),
                                   "at": pa.nulls(len(rows), pa.int64()), "gram": pa.nulls(len(rows), pa.int64())})
            yield pa.record_batch({"row": rows.take(pa.array(text)), "doc_id": pa.nulls(len(text), batch.column("doc_id").type),
                                   "n_words": pa.nulls(len(text), pa.int64()), "at": pa.array(at),
                                   "gram": pa.array(all_grams[words.first[:-1][text] + at].astype(np.int64))})

    return docs.mapInArrow(grams, f"row long, doc_id {id_kind}, n_words long, at long, gram long")


def find_licenses(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words and ``spans``, a list of (label, phrase, first, last, score) in words from 0."""
    spark = docs.sparkSession
    # The template side is built from the texts of this package, so its size is known.
    hits = document_grams(docs).join(F.broadcast(template_grams(spark)), "gram", "left")
    hits = hits.where(F.col("gram").isNull() | F.col("template").isNotNull())
    diagonal = ["row", "template", F.when(F.col("template").isNotNull(), F.col("at") - F.col("place")).alias("diagonal")]
    votes = hits.groupBy(*diagonal).agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.first("n_grams").alias("n_grams"),
        F.first("label").alias("label"), F.first("phrase").alias("phrase"), F.count("template").alias("votes"),
        F.min("at").alias("first"), F.max("at").alias("last"), F.collect_list("place").alias("places"))
    # A phrase has to be whole; only texts are pieced together from neighbouring diagonals.
    least = F.when(F.col("phrase"), F.col("n_grams")).otherwise(LEAST_VOTES)
    votes = votes.where(F.col("template").isNull() | (F.col("votes") >= least))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT)
    votes = votes.withColumn("passage", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(order))
    spans = votes.groupBy("row", "template", "passage").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.first("label").alias("label"),
        F.first("phrase").alias("phrase"), F.min("first").alias("first"), (F.max("last") + GRAM - 1).alias("last"),
        F.first("n_grams").alias("n_grams"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
    # A license text is no longer than its template, so neither is the list of its places.
    stretch = F.array_max("places") - F.array_min("places") + 1
    spans = spans.withColumn("held", F.size("places")).withColumn("score", F.col("held") / stretch)
    holds = (F.col("score") >= COVERAGE) & (F.col("held") >= COVERAGE * F.least("n_grams", F.lit(ENOUGH)))
    span = F.when(F.col("label").isNotNull() & holds, F.struct("label", "phrase", "first", "last", "score", "held", "template"))
    found = spans.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.sort_array(F.collect_list(span)).alias("all"))
    return found.select("doc_id", "n_words", F.expr("""
        transform(filter(all, s -> s.phrase or not exists(all, t -> not t.phrase and t.first <= s.last and s.first <= t.last
                                                          and (t.held, t.score, t.template) > (s.held, s.score, s.template))),
                  s -> struct(s.label, s.phrase, s.first, s.last, s.score))""").alias("spans"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and texts of every document."""
    found = find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["phrase"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda s: s["first"])).alias("first_word"),
        F.array_max(F.transform(base, lambda s: s["first"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"))
