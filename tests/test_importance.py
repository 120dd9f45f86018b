"""What a model loses without each answer, and tuning of regressors that the caller brings."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from paycast.operators import regression as RG
from paycast.plans import models
from paycast.plans.survey import clean_rows
from paycast.spec import DEFAULT_SPEC


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return clean_rows(spark, small_dir).withColumn("Age", F.lit("one value throughout")).checkpoint()


def test_importance_of_each_feature(spark, rows):
    model = RG.fit_pipeline(rows, RG.Candidate(LinearRegression), {"regParam": 0.1})
    found = {r.feature: r for r in models.shuffled_importance(model, rows).collect()}
    assert sorted(found) == sorted([*DEFAULT_SPEC.text_features, DEFAULT_SPEC.numeric])
    base = RG.metrics_row(RG.score(model, rows, [DEFAULT_SPEC.label]), DEFAULT_SPEC.label, RG.PREDICTION)["rmse"]
    assert all(r.base_rmse == pytest.approx(base, rel=1e-12) for r in found.values())
    assert all(r.importance == r.shuffled_rmse - r.base_rmse for r in found.values())
    assert found["Age"].importance == 0 and found["Country"].importance > 0
    again = {r.feature: r.importance for r in models.shuffled_importance(model, rows.repartition(3)).collect()}
    assert all(math.isclose(again[f], r.importance, abs_tol=1e-6) for f, r in found.items())
    nothing = models.shuffled_importance(model, rows.limit(0)).collect()
    assert len(nothing) == 12 and all(r.base_rmse is r.shuffled_rmse is r.importance is None for r in nothing)


def test_custom_models_are_tuned_by_their_own_metric(spark, small_dir):
    found = models.tune_custom_model(spark, small_dir).collect()
    assert [(r.call, r.params, r.metric) for r in found] == [("plain", "{}", "rmse")] + [
        ("glm", f'{{"regParam": {value}}}', "r2") for value in (0.01, 0.1, 1.0)]
    assert found[0].is_best and found[0].avg_metric >= 0
    best = max(found[1:], key=lambda r: r.avg_metric)
    assert [r for r in found[1:] if r.is_best] == [best] and best.avg_metric <= 1
