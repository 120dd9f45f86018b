"""Leaderboard selection and report formatting checked against plain Python."""

from __future__ import annotations

import math
import re

import duckdb

from paycast.operators.profiling import raw_pay_values
from paycast.plans import models as PMOD
from paycast.plans import survey as PS


def close(a, b):
    if math.isnan(a) or math.isnan(b):
        return False
    return abs(a - b) / max(abs(a), abs(b), 1e-9) <= 1e-6


def less(a, b):
    return not (math.isnan(a) or math.isnan(b)) and a < b


def python_winners(rows):
    runs = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        runs.setdefault(r[0], []).append(r)
    out = {}
    for run, cands in runs.items():
        best = cands[0]
        for c in cands[1:]:
            if not close(c[4], best[4]):
                wins = less(c[4], best[4])
            elif not close(c[5], best[5]):
                wins = less(c[5], best[5])
            else:
                wins = less(best[6], c[6])
            if wins:
                best = c
        out[run] = best[1]
    return out


def test_select_best_model_matches_python(spark, sf_dir):
    rows = duckdb.sql(f"SELECT run_id, candidate_order, model_name, best_params, validation_rmse, validation_mae, "
                      f"validation_r2 FROM read_parquet('{sf_dir}/tuning_results.parquet')").fetchall()
    got = {r.run_id: r.candidate_order for r in PMOD.select_best_model(spark, sf_dir).collect()}
    assert got == python_winners(rows)


def test_select_best_model_ties_and_nan(spark):
    from paycast.operators.regression import select_best

    nan = float("nan")
    rows = [
        (1, 1, "A", 100.0, 10.0, 0.5), (1, 2, "B", 100.00001, 9.0, 0.1),   # rmse close, mae decides
        (2, 1, "A", 100.0, 10.0, 0.5), (2, 2, "B", 100.00001, 10.000001, 0.6),  # both close, r2 decides
        (3, 1, "A", 100.0, 10.0, 0.5), (3, 2, "B", 100.0, 10.0, 0.5),      # full tie, earlier wins
        (4, 1, "A", nan, 10.0, 0.5), (4, 2, "B", 50.0, 1.0, 0.9),          # NaN never wins or ties
        (5, 1, "A", 100.0, 10.0, 0.5), (5, 2, "B", 100.0002, 1.0, 0.9),    # just outside tolerance
    ]
    df = spark.createDataFrame(rows, "run_id long, candidate_order int, model_name string, validation_rmse double, "
                                     "validation_mae double, validation_r2 double")
    got = {r.run_id: r.model_name for r in select_best(df).collect()}
    assert got == {1: "B", 2: "B", 3: "A", 4: "A", 5: "A"}


def python_sorted_params(text):
    pairs = re.findall(r'"((?:[^"\\]|\\.)*)"\s*:\s*("(?:[^"\\]|\\.)*"|[^,}\s]+)', text)
    return "{" + ", ".join(f'"{k}": {v}' for k, v in sorted(pairs)) + "}"


def fmt(x, places):
    return "NaN" if math.isnan(x) else format(x, f".{places}f")


def test_model_comparison_report_matches_python(spark, sf_dir):
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{sf_dir}/tuning_results.parquet')").fetchall()
    want = sorted((r[0], r[1], r[2], python_sorted_params(r[3]), fmt(r[4], 4), fmt(r[5], 4), fmt(r[6], 6), fmt(r[7], 2))
                  for r in rows)
    got = sorted(tuple(r) for r in PMOD.model_comparison_report(spark, sf_dir).collect())
    assert got == want


def test_quantile_summary_approx_within_rank_error(spark, sf_dir):
    exact = {r.stat: r.value for r in PS.quantile_summary(spark, sf_dir).collect()}
    approx = {r.stat: r.value for r in PS.quantile_summary_approx(spark, sf_dir).collect()}
    vals = sorted(r.label for r in raw_pay_values(PS.survey(spark, sf_dir)).collect())
    n = len(vals)
    assert approx["max"] == exact["max"]
    for stat, pct in (("p1", 1), ("p25", 25), ("p50", 50), ("p75", 75), ("p95", 95), ("p99", 99)):
        v = approx[stat]
        first, last = vals.index(v) + 1, n - vals[::-1].index(v)
        target = -(-pct * n // 100)
        assert first - 0.01 * n <= target <= last + 0.01 * n, stat


def test_cardinality_approx_within_five_percent(spark, sf_dir):
    exact = {r.column_name: r.distinct_values for r in PS.cardinality_summary(spark, sf_dir).collect()}
    nulls = {c: PS.survey(spark, sf_dir).where(f"`{c}` IS NULL").limit(1).count() for c in exact}
    for r in PS.cardinality_approx(spark, sf_dir).collect():
        want = exact[r.column_name] - nulls[r.column_name]
        assert abs(r.approx_distinct - want) <= 0.05 * want


def test_a_callers_own_estimator_grid_and_metric(spark, small_dir):
    from pyspark.ml.evaluation import Evaluator
    from pyspark.ml.regression import LinearRegression
    from pyspark.sql import functions as F

    from paycast.operators import regression
    from paycast.plans import models

    train, validation, _ = models.parts(models._prepared(spark, small_dir, "own_model"))
    entry = regression.tune(train, validation, regression.Candidate(LinearRegression), metric="r2")
    assert (entry["model_name"], entry["best_params"]) == ("LinearRegression", "{}")
    assert regression.best_of([({}, 0.1), ({}, 0.4), ({}, 0.4)], "r2") == 1

    class LargestError(Evaluator):
        """A metric that Spark doesn't know."""

        def _evaluate(self, rows):
            return rows.agg(F.max(F.abs(F.col("log_label") - F.col("log_prediction")))).first()[0]

        def isLargerBetter(self):
            return False

    found = models.tune_model(train, regression.Candidate(LinearRegression, ()), LargestError(), "own").collect()
    assert [(r.params, r.metric, r.is_best) for r in found] == [("{}", "LargestError", True)] and found[0].avg_metric > entry["grid"][0][1]
    trees = regression.candidate("RandomForestRegressor").regressor({"numTrees": 3})
    assert trees.getSeed() == regression.SEED


def test_boosted_models_of_fewer_rounds_are_read_off_the_longest_fit(spark, small_dir):
    from pyspark.ml.regression import GBTRegressor

    from paycast.operators import regression
    from paycast.operators.features import fit_encoders

    fitted = []

    class Counted(GBTRegressor):
        def _fit(self, rows):
            fitted.append(self.getMaxIter())
            return super()._fit(rows)

    train, _, _ = PMOD.parts(PMOD._prepared(spark, small_dir, "boosted"))
    encoders = fit_encoders(train, PMOD.SPEC, "fold", 2)
    grid = ({"maxIter": 3, "maxDepth": 2}, {"maxIter": 1, "maxDepth": 2})
    apart = [regression.cross_validate(train, regression.Candidate(Counted, (p,)), k=2, encoders=encoders)[0][1] for p in grid]
    assert sorted(fitted) == [1, 1, 3, 3]
    fitted.clear()
    together = regression.cross_validate(train, regression.Candidate(Counted, grid), k=2, encoders=encoders)
    assert fitted == [3, 3]
    assert [p for p, _ in together] == list(grid)
    assert all(math.isclose(a, b, rel_tol=1e-9) for a, (_, b) in zip(apart, together))


def test_encoded_rows_of_large_tables_are_spread_and_carry_no_intermediate_columns(spark, small_dir, monkeypatch):
    from paycast.operators import regression
    from paycast.operators.features import SurveyFeatureEncoder

    train, _, _ = PMOD.parts(PMOD._prepared(spark, small_dir, "spread"))
    encoder = SurveyFeatureEncoder(PMOD.SPEC).fit(train)
    rows, cores = train.count(), spark.sparkContext.defaultParallelism
    monkeypatch.setattr(regression, "ROWS_PER_TASK", rows / (2 * cores))
    encoded = regression.encode(train, encoder)
    assert encoded.columns == [*train.columns, regression.FEATURES]
    assert encoded.count() == rows and encoded.rdd.getNumPartitions() == 2 * cores


def fits_apart_and_together(train, estimator, grid):
    """The parameters of each fit of one cross-validation, its errors, and those of each grid point validated alone."""
    from paycast.operators import regression
    from paycast.operators.features import fit_encoders

    fitted = []

    class Counted(estimator):
        def _fit(self, rows):
            fitted.append(tuple(self.getOrDefault(n) for n in grid[0]))
            return super()._fit(rows)

    encoders = fit_encoders(train, PMOD.SPEC, "fold", 2)
    apart = [regression.cross_validate(train, regression.Candidate(Counted, (p,)), k=2, encoders=encoders)[0][1] for p in grid]
    fitted.clear()
    together = regression.cross_validate(train, regression.Candidate(Counted, grid), k=2, encoders=encoders)
    assert [p for p, _ in together] == list(grid)
    return sorted(fitted), apart, [error for _, error in together]


def test_shallower_trees_are_read_off_the_deepest_fit(spark, small_dir):
    from pyspark.ml.regression import DecisionTreeRegressor

    train, _, _ = PMOD.parts(PMOD._prepared(spark, small_dir, "trees"))
    grid = ({"maxDepth": 2, "minInstancesPerNode": 1}, {"maxDepth": 6, "minInstancesPerNode": 1}, {"maxDepth": 2, "minInstancesPerNode": 10})
    fitted, apart, together = fits_apart_and_together(train, DecisionTreeRegressor, grid)
    assert fitted == [(2, 10), (2, 10), (6, 1), (6, 1)]
    assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(apart, together))


def test_smaller_forests_are_read_off_the_largest_fit(spark, small_dir):
    from pyspark.ml.regression import RandomForestRegressor
    from pyspark.sql import functions as F

    from paycast.operators import regression
    from paycast.operators.features import SurveyFeatureEncoder

    train, held, _ = PMOD.parts(PMOD._prepared(spark, small_dir, "forests"))
    grid = ({"numTrees": 2, "maxDepth": 4}, {"numTrees": 5, "maxDepth": 2}, {"numTrees": 5, "maxDepth": 4}, {"numTrees": 1, "maxDepth": 2})
    fitted, apart, together = fits_apart_and_together(train, RandomForestRegressor, grid)
    assert fitted == [(1, 2), (1, 2), (5, 4), (5, 4)]
    assert all(math.isclose(apart[i], together[i], rel_tol=1e-9) for i in (1, 2, 3))

    # Two trees of five, each asked on its own.
    encoder = SurveyFeatureEncoder(PMOD.SPEC).fit(train)
    cand = regression.Candidate(RandomForestRegressor, grid)
    model = cand.regressor(grid[2]).fit(regression.encode(train, encoder))
    held = regression.encode(held, encoder)
    said = held
    for n, tree in enumerate(model.trees[:2]):
        said = tree.setPredictionCol(f"tree_{n}").transform(said)
    want = said.agg(F.sqrt(F.avg(F.pow((F.col("tree_0") + F.col("tree_1")) / 2 - F.col("log_label"), 2)))).first()[0]
    assert math.isclose(regression.errors_of_parts(model, held, [cand.regressor(grid[0])])[0], want, rel_tol=1e-9)
