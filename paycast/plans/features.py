"""Jobs that fit the survey encoders on clean rows and show what they learn and emit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycast.operators import features as FE
from paycast.operators import splitting
from paycast.plans.survey import SPEC, clean_rows
from paycast.workspace import checkpoint_root

KEY = SPEC.key


def _encoded_all(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    clean = clean_rows(spark, data_dir).checkpoint()
    model = FE.SurveyFeatureEncoder(SPEC).fit(clean)
    return model.transform(clean)


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category index of every categorical value of the clean rows."""
    return FE.category_counts(clean_rows(spark, data_dir), SPEC).select(
        "column_name", "value", F.col("count").cast("long"), "category_index")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.onehot_slots(_encoded_all(spark, data_dir), SPEC, KEY)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    encoded = _encoded_all(spark, data_dir)
    return encoded.select(KEY, SPEC.numeric, F.col(FE.imputed_col(SPEC)).alias("imputed"))


def tokenize_multi_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.token_arrays(_encoded_all(spark, data_dir), SPEC, KEY)


def multi_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.vocabularies(clean_rows(spark, data_dir), SPEC)


def multi_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.multihot_slots(_encoded_all(spark, data_dir), SPEC, KEY)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.vector_slots(_encoded_all(spark, data_dir), "features", [KEY])


def fit_encoders_on_train(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Encoders fitted on the train split only, applied to every clean row."""
    checkpoint_root(spark)
    tagged = splitting.split_dataset(clean_rows(spark, data_dir), seed, SPEC).checkpoint()
    model = FE.SurveyFeatureEncoder(SPEC).fit(tagged.where(F.col("split") == "train"))
    return FE.vector_slots(model.transform(tagged), "features", [KEY, "split"]).select(
        KEY, "slot", "value", "vector_size", "split")
