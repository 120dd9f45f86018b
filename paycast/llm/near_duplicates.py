"""Groups of near-duplicate documents by MinHash with sequential Bayesian verification.

Two documents are linked when the Jaccard similarity of their word shingle sets
is at least ``MIN_SIMILARITY`` percent.  The steps:

1. Every document gets a MinHash signature.  Equal sets become one node, so
   exact copies are never compared.
2. Signatures are cut into bands; nodes that agree on a band share a bucket.  At
   the least similarity a pair misses all bands with a chance below one in a million.
3. A node whose own shingles, found in no other candidate, exceed what the
   similarity allows can't be linked and leaves.
4. Each remaining node is compared with the most typical node of its buckets, not
   with all.  Only where a bucket then still holds several components are the
   nodes outside the main one compared with the rest.
5. A pair's signatures are compared in batches.  It is dropped once the posterior
   chance of reaching the similarity falls below ``MISS_CHANCE``; survivors are
   confirmed on the full shingle sets.
6. Connected components of the links are the groups.

Documents with fewer words than a shingle have their whole word sequence as one
shingle; those without words, null texts included, are linked with nothing, as
are rows without a doc_id.  Rows that share a doc_id are judged each by its text.
Equal sets are told by a 64-bit digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paycast.llm.steps import bit_filter, connected_components, may_hold, saved
from paycast.llm.text import find_words, gram_hashes, mix, slices
from paycast.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 85
BANDS = 24
BAND_ROWS = 5
BATCH_VALUES = 20
MISS_CHANCE = 1e-6

_ROW = "__row"
_VALUES = BANDS * BAND_ROWS
_FACTORS = np.random.default_rng(5).integers(1, 2**63, (2, _VALUES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(words: np.ndarray) -> np.ndarray:
    """The distinct shingles of a document's word hashes, sorted."""
    return np.unique(gram_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else np.empty(0, np.uint64)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The signature: the least value of the set under each of the hash functions."""
    least = np.full(_VALUES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at:at + 4096] * _FACTORS[0] + _FACTORS[1]).min(axis=1), out=least)
    return least


def _digest(shingles: np.ndarray) -> np.uint64:
    return mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0]


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, node (a digest of its set) and one bucket key for each band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = np.arange(BANDS, dtype=np.uint64)
        for batch in slices(batches):
            words = find_words(batch.column("text"), spaced=True)
            sets = [shingle_set(words.hash[words.of(t)]) for t in range(batch.num_rows)]
            mins = np.array([minhash(s) for s in sets]).reshape(-1, BANDS, BAND_ROWS)
            keys = mix(band)[None, :].repeat(len(sets), 0)
            for row in range(BAND_ROWS):
                keys = mix(keys ^ mins[:, :, row])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array(np.array([_digest(s) for s in sets], np.uint64).astype(np.int64)),
                "buckets": pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS),
                                                    pa.array(keys.reshape(-1).astype(np.int64)))})

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, node long, buckets array<long>")


def shingles_of(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, node, ``sketch`` (the low byte of each signature value) and its shingle set."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"), spaced=True)
            sets = [shingle_set(words.hash[words.of(t)]) for t in range(batch.num_rows)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "node": pa.array(np.array([_digest(s) for s in sets]).astype(np.int64)),
                "sketch": pa.array([(minhash(s) >> np.uint64(40)).astype(np.uint8).tobytes() for s in sets], pa.binary()),
                "shingles": pa.array([s.astype(np.int64) for s in sets], pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(shingle, "doc_id long, node long, sketch binary, shingles array<long>")


def least_matches() -> np.ndarray:
    """For each number of compared values, the fewest matches that keep a pair alive.

    With a uniform prior over similarity, matches among n values make the
    posterior a beta distribution; unlike sets match on a byte one time in 256.
    """
    grid = (np.arange(20000) + 0.5) / 20000
    similar = grid >= MIN_SIMILARITY / 100
    chance = grid + (1 - grid) / 256
    least = np.zeros(_VALUES + 1, np.int64)
    for n in range(BATCH_VALUES, _VALUES + 1, BATCH_VALUES):
        for m in range(n + 1):
            weight = m * np.log(chance) + (n - m) * np.log1p(-chance)
            weight = np.exp(weight - weight.max())
            if weight[similar].sum() >= MISS_CHANCE * weight.sum():
                least[n] = m
                break
    return least


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose sets reach the similarity, by signature batches and then by the full sets.

    A pair given twice may come back twice: no aggregate stands above the joins, so
    that AQE can split the rows of a node in very many pairs.
    """
    least = least_matches()

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, _VALUES)
                           for c in ("sketch_a", "sketch_b"))
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for at in range(0, _VALUES, BATCH_VALUES):
                part = slice(at, at + BATCH_VALUES)
                matches = matches + (left[alive, part] == right[alive, part]).sum(axis=1)
                stay = matches >= least[at + BATCH_VALUES]
                alive, matches = alive[stay], matches[stay]
            yield pa.record_batch({c: batch.column(c).take(pa.array(alive)) for c in ("a", "b")})

    def side(name: str, column: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col(column).alias(f"{column}_{name}"))

    hopeful = pairs.join(side("a", "sketch"), "a").join(side("b", "sketch"), "b").mapInArrow(prune, "a long, b long")
    full = saved(hopeful, "hopeful").join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return full.where(100 * common >= MIN_SIMILARITY * union).select("a", "b")


def rare_shingle_pairs(nodes: DataFrame, sets: DataFrame, counts: DataFrame) -> DataFrame:
    """Pairs of nodes of different components, one of them outside the main one, that may reach the similarity.

    Sets of sizes m and n need ``c`` common shingles for it.  With all shingles in
    one order, rarest first, such sets share one among the first m - c + 1 and
    n - c + 1 of theirs.  Copies that differ from each other have their own edits
    there, so even in a large group few pairs are left.
    """
    ordered = Window.partitionBy("node").orderBy("n", "shingle")
    placed = (sets.select("node", F.explode("shingles").alias("shingle")).join(nodes, "node").join(counts, "shingle")
              .withColumn("place", F.row_number().over(ordered) - 1))
    placed = saved(placed.where(100 * F.col("place") <= (100 - MIN_SIMILARITY) * F.col("size")).drop("n"), "rarest")
    x, y = placed.where("outside").alias("x"), placed.alias("y")
    common = F.ceil((MIN_SIMILARITY * (F.col("x.size") + F.col("y.size"))) / (100 + MIN_SIMILARITY) - 1e-9)
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                   & (~F.col("y.outside") | (F.col("x.node") < F.col("y.node")))
                   & (F.col("x.place") + common <= F.col("x.size")) & (F.col("y.place") + common <= F.col("y.size")))
    return pairs.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per row of the documents: doc_id, n_shingles, component_id (the smallest linked doc_id) and kept."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = saved(signatures(docs), "signatures")
    linkable = signed.where("n_shingles > 0 and doc_id is not null")

    placed = linkable.select("node", F.explode("buckets").alias("bucket"))
    crowded = placed.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    crowded = saved(crowded.select("bucket"), "crowded")
    close = saved(may_hold(placed, "bucket", bit_filter(crowded, "bucket")).distinct().join(crowded, "bucket"), "close")

    chosen = linkable.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    chosen = saved(chosen.join(close.select("node").distinct(), "node"), "chosen")
    sets = shingles_of(may_hold(docs, "doc_id", bit_filter(chosen, "doc_id")))
    # A repeated row brings its set again; each shingle of a node must be counted and placed once.
    sets = saved(sets.join(chosen, ["doc_id", "node"], "left_semi").dropDuplicates(["node"]), "sets")

    counts = saved(sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
                   .agg(F.count("*").alias("n"), F.min("node").alias("node")), "counts")
    own = counts.where("n = 1").groupBy("node").agg(F.count("*").alias("own"))
    sizes = sets.select("node", F.size("shingles").alias("size")).distinct().join(own, "node", "left")
    sizes = sizes.select("node", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("shared"))
    sizes = saved(sizes.where(100 * F.col("shared") >= MIN_SIMILARITY * F.col("size")), "sizes")
    members = saved(close.join(sizes, "node"), "members")

    typical = F.struct((-F.col("shared") / F.col("size")).alias("own"), "node", "size", "shared")
    typical = saved(members.groupBy("bucket").agg(F.min(typical).alias("p")), "typical")
    best = (members.alias("m").join(typical.alias("t"), "bucket").groupBy("m.node")
            .agg(F.min("p").alias("p")).where("p.node <> node").select(F.col("node").alias("a"), F.col("p.node").alias("b")))
    links = saved(similar_pairs(saved(best, "pairs"), sets), "links")

    groups = connected_components(links)
    labelled = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    labelled = saved(labelled, "labelled")
    mixed = labelled.groupBy("bucket").agg(
        F.min(F.struct((-F.col("shared") / F.col("size")).alias("own"), "node", "component")).alias("home"),
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    mixed = saved(mixed.select("bucket", F.col("home.component").alias("home")), "mixed")
    nodes = labelled.join(mixed, "bucket").groupBy("node", "component", "size").agg(F.max(F.expr("component <> home")).alias("outside"))
    rest = rare_shingle_pairs(saved(nodes, "nodes"), sets, counts.select("shingle", "n"))
    links = links.union(similar_pairs(saved(rest, "pairs"), sets))

    groups = saved(connected_components(links), "groups")
    first = linkable.groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).join(groups, "node", "left")
    first = first.where("n > 1 or component is not null").withColumn("component", F.coalesce("component", "node"))
    first = saved(first, "first")
    smallest = saved(first.groupBy("component").agg(F.min("first").alias("component_id")), "smallest")
    named = saved(first.join(smallest, "component").select("node", "component_id"), "named")
    label = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    out = signed.select("doc_id", "n_shingles", "node").join(named, "node", "left")
    out = out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(label, "doc_id")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row of each group left, one with the smallest doc_id.

    Every row has a key of its own here, so repeated ids and null ones are no matter.
    """
    own = saved(docs.withColumn(_ROW, F.monotonically_increasing_id()), "documents")
    groups = near_duplicate_groups(own.select(F.col(_ROW).alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias(_ROW), F.col("component_id").alias("component"))
    members = saved(groups.join(own.select(_ROW, "doc_id"), _ROW), "members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", _ROW))[_ROW].alias("first")
    left = saved(members.groupBy("component").agg(first, F.count("*").alias("n")).where("n > 1"), "left")
    gone = saved(members.join(left, "component").where(F.col(_ROW) != F.col("first")).select(_ROW), "duplicates")
    return own.join(gone, _ROW, "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
