"""Reproducible splits, folds and row limits.

A row's split and fold come from a hash of its key and a seed, never from
``randomSplit``: the assignment is the same on rerun, under any partitioning
or row order, and when rows are added.  No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycast.functions.columns import unit_hash
from paycast.spec import DEFAULT_SPEC, SurveySpec

SPLIT_NAMES = ("train", "validation", "test")
SPLIT_WEIGHTS = (0.6, 0.2, 0.2)


def split_column(key: Column | str, seed: int = 42, weights: Sequence[float] = SPLIT_WEIGHTS,
                 names: Sequence[str] = SPLIT_NAMES) -> Column:
    """Split name from the key's hash; the cumulative weights cut [0, 1)."""
    u = unit_hash(key, f"{seed}:split")
    total = float(sum(weights))
    expr, upper = None, 0.0
    for name, w in zip(names[:-1], weights[:-1]):
        upper += w / total
        expr = F.when(u < F.lit(upper), F.lit(name)) if expr is None else expr.when(u < F.lit(upper), F.lit(name))
    return expr.otherwise(F.lit(names[-1]))


def fold_column(key: Column | str, k: int = 3, seed: int = 42) -> Column:
    """Fold number in 0..k-1 from the key's hash, salted apart from the split."""
    u = unit_hash(key, f"{seed}:fold")
    return F.least(F.floor(u * F.lit(k)).cast("int"), F.lit(k - 1))


def split_dataset(df: DataFrame, seed: int = 42, spec: SurveySpec = DEFAULT_SPEC,
                  key: str | None = None) -> DataFrame:
    """Add a ``split`` column (train / validation / test, 60/20/20)."""
    return df.withColumn("split", split_column(F.col(key or spec.key), seed))


def kfold_assign(df: DataFrame, k: int = 3, seed: int = 42, spec: SurveySpec = DEFAULT_SPEC,
                 key: str | None = None) -> DataFrame:
    """Add a ``fold`` column in 0..k-1."""
    if k < 2:
        raise ValueError("k must be at least 2")
    return df.withColumn("fold", fold_column(F.col(key or spec.key), k, seed))


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in the given order (a top-n sort, no full ordering shuffle)."""
    return df.orderBy(*order_by).limit(n)
