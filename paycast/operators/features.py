"""Feature encoders for the clean survey table, fitted without leakage.

:class:`SurveyFeatureEncoder` is a Spark ML ``Estimator``.  Its fit counts the
values of the fitting rows once.  Category order, capped vocabularies and the exact
lower median follow from these counts, and for cross-validation those of every fold do
too (:func:`fit_encoders`).  It returns a ``PipelineModel`` made purely of built-in stages:

``StringIndexerModel`` (7 columns, ``keep``) -> ``OneHotEncoderModel``
(``keep``: n + 1 slots, unseen and null set slot n) -> ``SQLTransformer``
(median imputation) -> ``RegexTokenizer`` x 4 -> ``CountVectorizerModel`` x 4
(binary, fixed vocabulary) -> ``VectorAssembler``.

So a saved model reloads with ``PipelineModel.load`` alone, and scoring is a
chain of projections that runs unchanged on a stream.  Category and vocabulary
order is deterministic: count descending, then text by code point.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark import StorageLevel
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import (CountVectorizerModel, OneHotEncoder, RegexTokenizer, SQLTransformer,
                                StringIndexerModel, VectorAssembler)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycast.operators.profiling import rank_tokens
from paycast.operators.quantiles import numbered, values_at
from paycast.spec import DEFAULT_SPEC, SurveySpec


def index_col(c: str) -> str:
    return f"{c}_index"


def onehot_col(c: str) -> str:
    return f"{c}_onehot"


def tokens_col(c: str) -> str:
    return f"{c}_tokens"


def multihot_col(c: str) -> str:
    return f"{c}_multihot"


def imputed_col(spec: SurveySpec) -> str:
    return f"{spec.numeric}_imputed"


def category_counts(df: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Per categorical column and distinct non-null value: its row count and its index.

    Index 0 is the most frequent value; ties go by text in code-point order.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in spec.categorical])
    counts = (df.select(F.inline(cells)).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    placed = numbered(counts, ["column_name"], [-F.col("count"), F.col("value")], "category_index")
    return placed.withColumn("category_index", (F.col("category_index") - 1).cast("int"))


def token_occurrences(df: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Per list column and token (split on the delimiter, empty tokens dropped): total occurrences."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("cell"))
                      for c in spec.list_columns])
    tokens = (df.select(F.inline(cells)).where(F.col("cell").isNotNull())
              .select("column_name", F.explode(F.split("cell", spec.delimiter)).alias("token"))
              .where(F.length("token") > 0))
    return tokens.groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("occurrences"))


def vocabularies(df: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """The capped vocabulary of each list column: ``column_name, rank, token, occurrences``."""
    ranked = rank_tokens(token_occurrences(df, spec).withColumnRenamed("occurrences", "count"),
                         dict(spec.multi_valued))
    return ranked.withColumnRenamed("count", "occurrences")


def build_encoder_model(spec: SurveySpec, labels: dict[str, list[str]], median: float,
                        vocab: dict[str, list[str]], schema_source: DataFrame) -> PipelineModel:
    """Assemble the fitted encoder stages from learnt labels, median and vocabularies."""
    cats = list(spec.categorical)
    # One indexer per column: a multi-column indexer pads every column's
    # metadata to the longest label list, which would size the one-hot blocks wrongly.
    indexers = [StringIndexerModel.from_labels(labels.get(c, []), inputCol=c, outputCol=index_col(c),
                                               handleInvalid="keep") for c in cats]
    indexed = PipelineModel(stages=indexers).transform(schema_source.limit(0))
    # The encoder reads category counts from the indexers' column metadata, so
    # fitting it on an empty frame needs no pass over the data.
    encoder = OneHotEncoder(inputCols=[index_col(c) for c in cats], outputCols=[onehot_col(c) for c in cats],
                            handleInvalid="keep", dropLast=True).fit(indexed)
    impute = SQLTransformer(statement=(
        f"SELECT *, coalesce(`{spec.numeric}`, CAST('{median!r}' AS DOUBLE)) AS `{imputed_col(spec)}` FROM __THIS__"))
    stages = [*indexers, encoder, impute]
    for c in spec.list_columns:
        stages.append(RegexTokenizer(inputCol=c, outputCol=tokens_col(c), pattern=spec.delimiter,
                                     gaps=True, toLowercase=False, minTokenLength=1))
    for c in spec.list_columns:
        stages.append(CountVectorizerModel.from_vocabulary(vocab[c], inputCol=tokens_col(c),
                                                           outputCol=multihot_col(c), binary=True))
    stages.append(VectorAssembler(
        inputCols=[onehot_col(c) for c in cats] + [imputed_col(spec)] + [multihot_col(c) for c in spec.list_columns],
        outputCol="features", handleInvalid="keep"))
    return PipelineModel(stages=stages)


def value_counts(df: DataFrame, spec: SurveySpec = DEFAULT_SPEC, fold: Column | None = None) -> DataFrame:
    """How often each encoded column holds each value or token in each fold: column_name, value, fold, count."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in (*spec.categorical, spec.numeric)]

    def tokens(c: str) -> Column:
        found = F.filter(F.split(F.coalesce(F.col(c).cast("string"), F.lit("")), spec.delimiter), lambda t: F.length(t) > 0)
        return F.transform(found, lambda t: F.struct(F.lit(c).alias("column_name"), t.alias("value")))

    fold = F.lit(None).cast("int") if fold is None else fold.cast("int")
    values = df.select(fold.alias("fold"), F.inline(F.concat(F.array(*cells), *map(tokens, spec.list_columns))))
    return values.where("value is not null").groupBy("column_name", "value", "fold").agg(F.count(F.lit(1)).alias("count"))


def fit_encoders(df: DataFrame, spec: SurveySpec = DEFAULT_SPEC, fold_col: str | None = None,
                 folds: int = 0) -> dict[int | None, PipelineModel]:
    """The encoders fitted on all rows (``None``), and for each fold those fitted on the rows outside it.

    The rows are read once.  What a fold's encoders learn are the counts of all rows less the fold's own.
    """
    counts = value_counts(df, spec, F.col(fold_col) if fold_col else None).persist(StorageLevel.MEMORY_AND_DISK)
    left_out = [None, *range(folds)]
    each = F.explode(F.array(*(F.lit(f).cast("int") for f in left_out))).alias("left_out")
    known = (counts.select("*", each).where(~F.equal_null("fold", "left_out") | F.col("left_out").isNull())
             .groupBy("left_out", "column_name", "value").agg(F.sum("count").alias("count")))
    caps = dict(spec.multi_valued)
    try:
        # Spark's indexer holds all labels of a column in the driver, so they have to come here.
        labels = (known.where(F.col("column_name").isin(*spec.categorical))
                  .orderBy("left_out", "column_name", F.desc("count"), "value").select("left_out", "column_name", "value").collect())
        tokens = known.where(F.col("column_name").isin(*caps)).withColumnRenamed("value", "token")
        tokens = rank_tokens(tokens, caps, groups=["left_out"]).orderBy("rank").collect()
        medians = values_at(known.where(F.col("column_name") == spec.numeric), ["left_out"], "value", {"median": Fraction(1, 2)}, "count")
        medians = {r["left_out"]: r["value"] for r in medians.collect()}
    finally:
        counts.unpersist()
    models = {}
    for f in left_out:
        vocab = {c: [r["token"] for r in tokens if (r["left_out"], r["column_name"]) == (f, c)] for c in spec.list_columns}
        empty = [c for c, v in vocab.items() if not v]
        if empty:
            raise ValueError(f"no tokens to learn a vocabulary from in {empty}")
        if f not in medians:
            raise ValueError(f"cannot impute {spec.numeric}: every value is null")
        own: dict[str, list[str]] = {c: [] for c in spec.categorical}
        for r in labels:
            if r["left_out"] == f:
                own[r["column_name"]].append(r["value"])
        models[f] = build_encoder_model(spec, own, medians[f], vocab, df)
    return models


class SurveyFeatureEncoder(Estimator):
    """Fits all survey encoders on the rows it is given, and nothing else."""

    def __init__(self, spec: SurveySpec = DEFAULT_SPEC):
        super().__init__()
        self.spec = spec

    def _fit(self, df: DataFrame) -> PipelineModel:
        return fit_encoders(df, self.spec)[None]


def stored_slots(vector: Column | str) -> tuple[Column, Column]:
    """A vector's size, and its non-zero slots as an ascending array of ``(slot, value)``.

    Sparse vectors are read by their stored indices, so their zeros are never written out.
    """
    v = F.unwrap_udt(vector)
    slots = F.coalesce(v["indices"], F.sequence(F.lit(0), F.size(v["values"]) - 1))
    pairs = F.zip_with(slots, v["values"], lambda slot, value: F.struct(slot.alias("slot"), value.alias("value")))
    return F.coalesce(v["size"], F.size(v["values"])), F.filter(pairs, lambda pair: pair["value"] != 0.0)


def vector_slots(df: DataFrame, vector: str, keys: list[str]) -> DataFrame:
    """A vector column as ``(keys..., slot, value, vector_size)`` rows for its non-zero slots."""
    size, pairs = stored_slots(vector)
    return df.select(*keys, size.alias("vector_size"), F.inline(pairs)).select(*keys, "slot", "value", "vector_size")


def column_slots(encoded: DataFrame, columns: list[str], vector_of, key: str) -> DataFrame:
    """Per row and column: the size of the column's vector and its non-zero slots, ascending."""
    cells = []
    for c in columns:
        size, pairs = stored_slots(vector_of(c))
        cells.append(F.struct(F.lit(c).alias("column_name"), size.alias("vector_size"), pairs["slot"].alias("hot_slots")))
    return encoded.select(key, F.inline(F.array(*cells)))


def onehot_slots(encoded: DataFrame, spec: SurveySpec, key: str) -> DataFrame:
    """Per row and categorical column: the one-hot vector size and its hot slot."""
    return column_slots(encoded, list(spec.categorical), onehot_col, key).select(
        key, "column_name", "vector_size", F.get("hot_slots", F.lit(0)).alias("hot_slot"))


def multihot_slots(encoded: DataFrame, spec: SurveySpec, key: str) -> DataFrame:
    """Per row and list column: the multi-hot vector size and its hot slots, ascending."""
    return column_slots(encoded, spec.list_columns, multihot_col, key)


def token_arrays(encoded: DataFrame, spec: SurveySpec, key: str) -> DataFrame:
    """Per row and list column: the token array the tokenizer produced."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(tokens_col(c)).alias("tokens"))
                      for c in spec.list_columns])
    return encoded.select(key, F.inline(cells))
