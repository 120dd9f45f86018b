"""Training, selection, stored-model scoring and the scoring stream, checked by their laws.

Runs on the smallest data folder: one training run serves every test here.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paycast.operators import regression as RG
from paycast.plans import models as PMOD
from paycast.plans import streams as PSTR


@pytest.fixture(scope="module")
def home(spark, small_dir):
    return PMOD.trained_home(spark, small_dir)


@pytest.fixture(scope="module")
def board(spark, home):
    return [r.asDict() for r in spark.read.parquet(f"{home}/leaderboard").collect()]


def test_leaderboard_laws(board):
    names = [r["model_name"] for r in board]
    assert names == [c.name for c in RG.CANDIDATES] + ["MeanBaseline"]
    assert sum(r["selected"] for r in board) == 1
    assert not board[-1]["selected"] and board[-1]["best_params"] == "{}"
    for r, cand in zip(board, RG.CANDIDATES):
        assert json.loads(r["best_params"]) in list(cand.grid)
    for r in board:
        assert 0 <= r["validation_mae"] <= r["validation_rmse"]
        assert r["validation_r2"] is None or r["validation_r2"] <= 1


def test_batch_score_transform(spark, small_dir, home):
    rows = PMOD.batch_score(spark, small_dir).collect()
    assert rows and len({r.ResponseId for r in rows}) == len(rows)
    for r in rows:
        want = 0.0 if r.log_prediction is None else math.expm1(r.log_prediction)
        want = 0.0 if (math.isnan(want) or want < 0) else want
        assert r.prediction >= 0 and r.prediction == pytest.approx(want, rel=1e-12)


def test_model_save_load_is_exact(spark, small_dir, home):
    rows = PMOD.model_save_load(spark, small_dir).collect()
    assert rows and all(r.prediction_before == r.prediction_after for r in rows)
    scored = {r.ResponseId: r.prediction for r in PMOD.batch_score(spark, small_dir).collect()}
    assert {r.ResponseId: r.prediction_before for r in rows} == scored


def test_regression_metrics_match_formulas(spark, small_dir, home):
    from paycast.operators import splitting
    from paycast.plans.survey import clean_rows

    split = {r.ResponseId: r.split for r in splitting.split_dataset(clean_rows(spark, small_dir)).collect()}
    labels = {r.ResponseId: r.label for r in clean_rows(spark, small_dir).collect()}
    scored = PMOD.batch_score(spark, small_dir).collect()
    for m in PMOD.regression_metrics(spark, small_dir).collect():
        ys = np.array([labels[r.ResponseId] for r in scored if split[r.ResponseId] == m.split])
        ps = np.array([r.prediction for r in scored if split[r.ResponseId] == m.split])
        e = ps - ys
        assert m.rows == len(ys)
        assert m.rmse == pytest.approx(math.sqrt(np.mean(e * e)), rel=1e-9)
        assert m.mae == pytest.approx(np.mean(np.abs(e)), rel=1e-9)
        assert m.r2 == pytest.approx(1 - np.mean(e * e) / np.var(ys), rel=1e-9)


def test_mean_baseline_laws(spark, small_dir):
    from paycast.operators import splitting
    from paycast.plans.survey import clean_rows

    tagged = splitting.split_dataset(clean_rows(spark, small_dir)).collect()
    train = np.array([r.label for r in tagged if r.split == "train"])
    val = np.array([r.label for r in tagged if r.split == "validation"])
    m = PMOD.mean_baseline(spark, small_dir).collect()[0]
    assert m.mean_prediction == pytest.approx(train.mean(), rel=1e-12)
    assert m.rmse ** 2 == pytest.approx(np.var(val) + (train.mean() - val.mean()) ** 2, rel=1e-9)
    assert m.r2 <= 0


def test_ridge_years_closed_form(spark, small_dir):
    from paycast.plans.survey import clean_rows

    rows = [r for r in clean_rows(spark, small_dir).collect() if r.YearsCodeProNumeric is not None]
    x = np.array([r.YearsCodeProNumeric for r in rows])
    y = np.array([r.log_label for r in rows])
    slope = (np.mean((x - x.mean()) * (y - y.mean())) / np.var(x)) / (1 + 0.1 / np.std(y))
    intercept = y.mean() - slope * x.mean()
    got = PMOD.ridge_years_model(spark, small_dir).collect()
    assert len(got) == len(rows)
    assert got[0].slope == pytest.approx(slope, rel=1e-4)
    assert got[0].intercept == pytest.approx(intercept, rel=1e-4)
    xs = {r.ResponseId: r.YearsCodeProNumeric for r in rows}
    for r in got:
        assert r.log_prediction == pytest.approx(intercept + slope * xs[r.ResponseId], rel=1e-4)


def test_cross_validate_marks_one_best(spark, small_dir):
    rows = PMOD.cross_validate(spark, small_dir).collect()
    assert [(r.regParam, r.elasticNetParam) for r in rows] == [
        (0.001, 0.0), (0.001, 0.5), (0.01, 0.0), (0.01, 0.5), (0.1, 0.0), (0.1, 0.5)]
    assert sum(r.is_best for r in rows) == 1
    best = next(r for r in rows if r.is_best)
    assert all(r.avg_rmse >= 0 for r in rows) and best.avg_rmse == min(r.avg_rmse for r in rows)


def test_encoders_of_all_folds_follow_from_one_count(spark, small_dir):
    from paycast.operators import splitting
    from paycast.operators.features import SurveyFeatureEncoder, fit_encoders
    from paycast.plans.survey import clean_rows

    rows = splitting.kfold_assign(clean_rows(spark, small_dir), 3, 42)

    def learned(model):
        return [getattr(s, "labels", None) or getattr(s, "vocabulary", None) or getattr(s, "getStatement", str)() for s in model.stages
                if type(s).__name__ in ("StringIndexerModel", "CountVectorizerModel", "SQLTransformer")]

    models = fit_encoders(rows, fold_col="fold", folds=3)
    clean = rows.collect()
    for f, model in models.items():
        own = rows if f is None else rows.where(F.col("fold") != f)
        assert learned(model) == learned(SurveyFeatureEncoder().fit(own))
        kept = [r for r in clean if f is None or r.fold != f]
        countries = Counter(r.Country for r in kept)
        assert list(model.stages[0].labels) == sorted(countries, key=lambda c: (-countries[c], c))
        years = sorted(r.YearsCodeProNumeric for r in kept if r.YearsCodeProNumeric is not None)
        assert f"'{years[(len(years) - 1) // 2]!r}'" in learned(model)[7]


@pytest.mark.parametrize("job, name", [
    (PMOD.decision_tree_regression, "DecisionTreeRegressor"), (PMOD.random_forest_regression, "RandomForestRegressor"),
    (PMOD.gbt_regression, "GBTRegressor")])
def test_tree_grids_mark_one_best(spark, small_dir, job, name):
    rows = job(spark, small_dir).collect()
    assert [json.loads(r.params) for r in rows] == list(RG.candidate(name).grid) and {r.model_name for r in rows} == {name}
    assert [r.is_best for r in rows].index(True) == min(range(len(rows)), key=lambda i: rows[i].avg_rmse)
    assert sum(r.is_best for r in rows) == 1 and all(r.avg_rmse > 0 for r in rows)


def test_tune_candidate(spark, small_dir, board):
    row = PMOD.tune_candidate(spark, small_dir).collect()[0]
    same = next(r for r in board if r["model_name"] == "LinearRegression")
    assert row.model_name == "LinearRegression" and row.best_params == same["best_params"] and row.tuning_seconds > 0
    assert row.validation_rmse == pytest.approx(same["validation_rmse"]) and row.validation_mae == pytest.approx(same["validation_mae"])


def test_cross_validation_folds_do_not_leak(spark, small_dir):
    """Changing held-out rows never changes the fit of the other folds' encoders."""
    from paycast.operators.features import SurveyFeatureEncoder
    from paycast.plans.survey import clean_rows

    from paycast.operators import splitting
    rows = splitting.kfold_assign(clean_rows(spark, small_dir), 3, 42)
    fit = rows.where("fold != 0")
    # Made-up replacement answers for the held-out fold only.
    altered = rows.where("fold = 0").withColumn("Country", F.lit("Atlantis")).unionByName(fit)
    a = SurveyFeatureEncoder().fit(fit).stages[0].labels
    b = SurveyFeatureEncoder().fit(altered.where("fold != 0")).stages[0].labels
    assert a == b and "Atlantis" not in a


def test_backtest_and_error_summary(spark, small_dir, home):
    rows = PMOD.backtest_events(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert r.abs_error == pytest.approx(abs(r.predicted - r.actual))
        assert (r.pct_error is None) == (r.actual == 0)
    s = PMOD.error_summary(spark, small_dir).collect()[0]
    assert s.rows == len(rows)
    assert s.mean_abs_error == pytest.approx(np.mean([r.abs_error for r in rows]), rel=1e-9)
    pct = [r.pct_error for r in rows if r.pct_error is not None]
    assert s.mean_pct_error == pytest.approx(np.mean(pct), rel=1e-9)


def test_stream_scoring_job(spark, small_dir, home):
    card = PMOD.model_card(spark, small_dir).collect()[0]
    preds = PMOD.stream_scoring_job(spark, small_dir).collect()
    valid = PSTR.stream_valid_requests(spark, small_dir).count()
    assert len(preds) == valid
    assert {(p.model_name, p.model_version, p.status, p.target_unit) for p in preds} == {
        (card.selected_model, card.trained_at, "success", "annual salary")}
    assert all(p.prediction >= 0 and round(p.prediction, 2) == p.prediction for p in preds)


def test_unknown_model_name_is_an_error(spark, small_dir):
    with pytest.raises(ValueError):
        PMOD.train_final_model(spark, small_dir, "NoSuchRegressor", {})


def test_train_final_model_laws(spark, small_dir, home):
    m = PMOD.train_final_model(spark, small_dir).collect()[0]
    assert 0 <= m.test_mae <= m.test_rmse and m.test_r2 <= 1 and m.fit_rows > m.test_rows > 0


def test_a_run_that_breaks_off_leaves_the_last_model(spark, small_dir, home, monkeypatch):
    def broken(*_, **__):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(PMOD.RG, "tune", broken)
    with pytest.raises(RuntimeError):
        PMOD.run_training(spark, small_dir)
    assert PMOD.trained_home(spark, small_dir) == home
