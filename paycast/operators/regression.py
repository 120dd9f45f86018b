"""Regression of log pay: candidates, cross-validation, metrics and model selection.

Models learn ``log_label`` (log1p of pay) from the assembled ``features``;
predictions go back to dollars with ``exp(p) - 1``.  Cross-validation refits
the feature encoders inside every fold, so held-out rows never shape the
categories, vocabularies or median their own fold is scored with.  The
encoders of all folds follow from one count of the training rows and are shared by all grid
points.  Fits of small tables run side by side, as each leaves most cores idle; those of
large ones run one after another, as each fills the cores and much of the memory.

Metrics are plain DataFrame aggregates (one pass, map-side combined); only
one row per split reaches the driver.
"""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import groupby, product
from math import ceil, sqrt

from pyspark import StorageLevel
from pyspark.ml import Model, PipelineModel
from pyspark.ml.evaluation import Evaluator, RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (DecisionTreeRegressionModel, DecisionTreeRegressor, GBTRegressionModel, GBTRegressor,
                                   LinearRegression, RandomForestRegressionModel, RandomForestRegressor)
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from paycast.functions.columns import invert_log1p
from paycast.operators.features import SurveyFeatureEncoder, fit_encoders
from paycast.spec import DEFAULT_SPEC, SurveySpec
from paycast.workspace import fresh_dir

FEATURES = "features"
LOG_PREDICTION = "log_prediction"
PREDICTION = "prediction"
SEED = 42
FOLDS = 3
PARALLELISM = 8
# Spark's trees hold a number for each feature of each row, about 1 KB a row: so many rows are held at once by all fits.
ROWS_AT_ONCE = 4_000_000
ROWS_PER_TASK = 50_000
BASELINE_NAME = "MeanBaseline"


@dataclass(frozen=True)
class Candidate:
    """A Spark ML regressor class, or anything called like one, and its grid of parameters in grid order."""

    estimator: Callable
    grid: tuple[dict, ...] = ({},)

    def __post_init__(self):
        # An empty grid is one point, the estimator's own settings.
        object.__setattr__(self, "grid", tuple(self.grid) or ({},))

    @property
    def name(self) -> str:
        return self.estimator.__name__

    def params_json(self, params: dict) -> str:
        return json.dumps(params)

    def regressor(self, params: dict, spec: SurveySpec = DEFAULT_SPEC):
        """The regressor of ``log_label`` on ``features``; one that draws at random always has a seed."""
        made = self.estimator(featuresCol=FEATURES, labelCol=spec.log_label, predictionCol=LOG_PREDICTION, **params)
        if made.hasParam("seed") and "seed" not in params:
            made.set(made.seed, SEED)
        return made


def _grid(fixed: dict, **axes) -> tuple[dict, ...]:
    """The cross product of the axes, the first axis varying slowest."""
    names = list(axes)
    return tuple({**dict(zip(names, values)), **fixed} for values in product(*axes.values()))


# The four candidates and their grids, in the order they are tuned and compared.
CANDIDATES: tuple[Candidate, ...] = (
    Candidate(LinearRegression, _grid({"maxIter": 100}, regParam=[0.001, 0.01, 0.1], elasticNetParam=[0.0, 0.5])),
    Candidate(DecisionTreeRegressor, _grid({"seed": SEED}, maxDepth=[5, 10, 15], minInstancesPerNode=[1, 10])),
    Candidate(RandomForestRegressor, _grid({"seed": SEED}, numTrees=[10, 20, 30], maxDepth=[5, 8])),
    Candidate(GBTRegressor, _grid({"seed": SEED}, maxIter=[10, 20, 30], maxDepth=[3, 5])),
)


def candidate(name: str) -> Candidate:
    for c in CANDIDATES:
        if c.name == name:
            return c
    raise ValueError(f"unknown model {name!r}; expected one of {[c.name for c in CANDIDATES]}")


def original_scale(log_prediction: Column | str) -> Column:
    """Dollars from a log1p prediction: ``exp(p) - 1``; null, NaN or negative give 0.0."""
    return invert_log1p(log_prediction)


def encode(rows: DataFrame, encoder: PipelineModel) -> DataFrame:
    """``rows`` with their features but none of the encoder's other columns; large tables are spread over more tasks."""
    tasks = ceil(rows.count() / ROWS_PER_TASK)
    spread = rows.repartition(tasks) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows
    encoded = encoder.transform(spread)
    return encoded.drop(*(c for c in encoded.columns if c not in (*rows.columns, FEATURES)))


def fit_pipeline(rows: DataFrame, cand: Candidate, params: dict, spec: SurveySpec = DEFAULT_SPEC,
                 encoder: PipelineModel | None = None) -> PipelineModel:
    """Encoders and regressor fitted on ``rows`` only, as one flat PipelineModel of built-in stages.

    ``encoder`` saves a pass where the encoders of these rows are known already.
    """
    encoder = encoder or SurveyFeatureEncoder(spec).fit(rows)
    encoded = encode(rows, encoder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = cand.regressor(params, spec).fit(encoded)
    finally:
        encoded.unpersist()
    return PipelineModel(stages=[*encoder.stages, model])


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the model's log prediction and the prediction in dollars."""
    out = model.transform(rows)
    return out.select(*keep, F.col(LOG_PREDICTION), original_scale(F.col(LOG_PREDICTION)).alias(PREDICTION))


def error_metrics(df: DataFrame, label: str, prediction: str, by: list[str] | None = None) -> DataFrame:
    """``rows, rmse, mae, r2`` per group (or overall) with e = prediction - label.

    r2 = 1 - mean(e^2) / population variance of label; null when that variance
    is 0.  All metrics are null for an empty input.
    """
    e = F.col(prediction) - F.col(label)
    by = by or []
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(F.col(label)).alias("_var"),
    )
    return agg.select(
        *by, F.col("rows").cast("long"),
        F.sqrt("_mse").alias("rmse"), "mae",
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_mse") / F.col("_var")).alias("r2"),
    )


def metrics_row(df: DataFrame, label: str, prediction: str) -> dict:
    """Overall metrics as a dict; an empty input gives nulls."""
    r = error_metrics(df, label, prediction).collect()
    if not r:
        return {"rows": 0, "rmse": None, "mae": None, "r2": None}
    return r[0].asDict()


def evaluator_of(metric: str | Evaluator, spec: SurveySpec = DEFAULT_SPEC) -> Evaluator:
    """The caller's own evaluator of ``log_label`` and ``log_prediction``, or Spark's for a metric it knows by name."""
    if isinstance(metric, Evaluator):
        return metric
    return RegressionEvaluator(labelCol=spec.log_label, predictionCol=LOG_PREDICTION, metricName=metric)


# What only makes a model longer, so that one with less of it is a part of one with more.
GROWS = {GBTRegressor: ("maxIter",), DecisionTreeRegressor: ("maxDepth",), RandomForestRegressor: ("numTrees", "maxDepth")}


def shared_fits(cand: Candidate, metric: str | Evaluator, spec: SurveySpec = DEFAULT_SPEC) -> list[list[int]]:
    """The grid points of a candidate, grouped by the fit that answers them; the largest model of a group comes first.

    Boosting adds one tree after another, so a model of fewer rounds is the beginning of a longer one.
    A tree grows level by level, so a shallower one is the top of a deeper one.  The trees of a
    forest are drawn independently, so its first trees are a smaller forest.
    """
    points = range(len(cand.grid))
    grows = next((names for kind, names in GROWS.items() if isinstance(cand.estimator, type) and issubclass(cand.estimator, kind)), ())
    if metric != "rmse" or not grows:
        return [[i] for i in points]
    made = [cand.regressor(p, spec) for p in cand.grid]
    sizes = [[m.getOrDefault(n) for n in grows] for m in made]

    def rest(i: int) -> str:
        # Rounds judged by rows set aside may end early, and a forest of one tree uses all rows and features.
        alone = i if "validationIndicatorCol" in cand.grid[i] else "numTrees" in grows and made[i].getNumTrees() == 1
        return json.dumps([alone, {n: v for n, v in cand.grid[i].items() if n not in grows}], sort_keys=True, default=repr)

    groups: list[list[int]] = []
    for i in sorted(points, key=lambda i: sizes[i], reverse=True):
        for group in groups:
            if rest(group[0]) == rest(i) and all(a >= b for a, b in zip(sizes[group[0]], sizes[i])):
                group.append(i)
                break
        else:
            groups.append([i])
    return groups


def cut_leaves(nodes: list[Row], depth: int) -> list[float]:
    """What a tree predicts at each of its leaves, from left to right, when it is cut at ``depth``.

    ``nodes`` are numbered from 0 in their order, each before those below it.
    """
    known, leaves = {0: (0, nodes[0].prediction)}, []
    for node in nodes:
        level, value = known.pop(node.id)
        if node.leftChild < 0:
            leaves.append(value)
            continue
        for child in (node.leftChild, node.rightChild):
            known[child] = (level + 1, nodes[child].prediction if level < depth else value)
    return leaves


def stored_nodes(model: DecisionTreeRegressionModel | RandomForestRegressionModel, spark: SparkSession) -> list[list[Row]]:
    """The nodes of each tree of a model, read from its stored form."""
    folder = fresh_dir(spark, "trees")
    model.write().save(folder)
    nodes = spark.read.parquet(f"{folder}/data")
    nodes = nodes.select("treeID", "nodeData.*") if "nodeData" in nodes.columns else nodes.withColumn("treeID", F.lit(0))
    found = nodes.select("treeID", "id", "prediction", "leftChild", "rightChild").orderBy("treeID", "id").collect()
    return [list(tree) for _, tree in groupby(found, key=lambda node: node.treeID)]


def errors_of_parts(model: Model, held: DataFrame, parts: list, spec: SurveySpec = DEFAULT_SPEC) -> list[float]:
    """The RMSE on ``held`` rows of what each regressor of ``parts`` would fit, read off a model that holds them all."""
    if isinstance(model, GBTRegressionModel):
        errors = model.evaluateEachIteration(held, "squared")
        return [sqrt(errors[p.getMaxIter() - 1]) for p in parts]
    forest = isinstance(model, RandomForestRegressionModel)
    depths = sorted({p.getMaxDepth() for p in parts})
    trees = stored_nodes(model, held.sparkSession)
    said = held.sparkSession.createDataFrame([([[cut_leaves(t, d) for t in trees] for d in depths],)], "said array<array<array<double>>>")
    reached = model.setLeafCol("leaf").transform(held).select(
        F.col(spec.log_label).alias("label"), (vector_to_array("leaf") if forest else F.array("leaf")).alias("leaves"))

    def error(p) -> Column:
        count, at_depth = p.getNumTrees() if forest else 1, F.get("said", F.lit(depths.index(p.getMaxDepth())))
        each = F.transform(F.slice("leaves", 1, count), lambda leaf, tree: F.get(F.get(at_depth, tree), leaf.cast("int")))
        return F.sqrt(F.avg(F.pow(F.aggregate(each, F.lit(0.0), lambda a, b: a + b) / count - F.col("label"), 2)))

    found = reached.crossJoin(F.broadcast(said)).agg(*(error(p).alias(f"error_{i}") for i, p in enumerate(parts))).first()
    return [float("nan") if e is None else e for e in found]


class EncodedFolds:
    """For each fold the encoded rows outside it and inside it, kept until closed so that several candidates can use them."""

    def __init__(self, train: DataFrame, encoders: dict[int | None, PipelineModel], fold_col: str = "fold"):
        self.train, self.encoders, self.fold_col = train, encoders, fold_col
        self.kept: dict[int, tuple[DataFrame, DataFrame]] = {}
        self.lock = threading.Lock()

    def __getitem__(self, f: int) -> tuple[DataFrame, DataFrame]:
        with self.lock:
            if f not in self.kept:
                sides = (self.train.where(F.col(self.fold_col) != f), self.train.where(F.col(self.fold_col) == f))
                self.kept[f] = tuple(encode(rows, self.encoders[f]).persist(StorageLevel.MEMORY_AND_DISK) for rows in sides)
            return self.kept[f]

    def release(self, f: int) -> None:
        for rows in self.kept.pop(f, ()):
            rows.unpersist()

    def __enter__(self) -> EncodedFolds:
        return self

    def __exit__(self, *_) -> None:
        for f in list(self.kept):
            self.release(f)


def fits_at_once(train: DataFrame, k: int = FOLDS) -> int:
    """How many fits on all folds but one may hold their rows at the same time."""
    return max(1, ROWS_AT_ONCE * k // ((k - 1) * max(1, train.count())))


def cross_validate(train: DataFrame, cand: Candidate, fold_col: str = "fold", k: int = FOLDS,
                   spec: SurveySpec = DEFAULT_SPEC, parallelism: int = PARALLELISM, metric: str | Evaluator = "rmse",
                   encoders: dict[int | None, PipelineModel] | None = None,
                   folds: EncodedFolds | None = None) -> list[tuple[dict, float]]:
    """Average held-out metric (RMSE of the log label unless another is given) of every grid point over the k folds.

    For each fold the encoders are fitted on the other folds only, all of them from one
    count of the rows (``encoders``, if the caller has them already); the grid
    points are then fitted on the same encoded rows (``folds``, if the caller keeps them for
    other candidates too).  At most ``parallelism`` fits run at a time, fewer on large tables.
    """
    evaluator = evaluator_of(metric, spec)
    own = folds or EncodedFolds(train, encoders or fit_encoders(train, spec, fold_col, k), fold_col)
    fits = shared_fits(cand, metric, spec)
    at_once = min(parallelism, fits_at_once(train, k))

    def one(fit_enc: DataFrame, held_enc: DataFrame, points: list[int]) -> list[tuple[int, float]]:
        model = cand.regressor(cand.grid[points[0]], spec).fit(fit_enc)
        if len(points) == 1:
            return [(points[0], evaluator.evaluate(model.transform(held_enc)))]
        return list(zip(points, errors_of_parts(model, held_enc, [cand.regressor(cand.grid[i], spec) for i in points], spec)))

    def one_fold(f: int) -> dict[int, float]:
        sides = own[f]
        try:
            return dict(found for each in pool.map(lambda points: one(*sides, points), fits) for found in each)
        finally:
            if folds is None:
                own.release(f)

    with ThreadPoolExecutor(at_once) as pool, ThreadPoolExecutor(min(k, at_once)) as fold_pool:
        found = list(fold_pool.map(one_fold, range(k)))
    return [(params, sum(of_fold[i] for of_fold in found) / k) for i, params in enumerate(cand.grid)]


def best_of(results: list[tuple[dict, float]], metric: str | Evaluator = "rmse") -> int:
    """Index of the best average metric; the earliest grid point wins ties."""
    sign = -1 if evaluator_of(metric).isLargerBetter() else 1
    return min(range(len(results)), key=lambda i: sign * results[i][1])


def tune(train: DataFrame, validation: DataFrame, cand: Candidate, spec: SurveySpec = DEFAULT_SPEC,
         fold_col: str = "fold", k: int = FOLDS, metric: str | Evaluator = "rmse",
         encoders: dict[int | None, PipelineModel] | None = None, folds: EncodedFolds | None = None) -> dict:
    """Cross-validate on train, refit the best point on all train rows, score validation in dollars.

    Returns the leaderboard entry (with ``grid`` results and the fitted model).
    """
    start = time.perf_counter()
    encoders = encoders or fit_encoders(train, spec, fold_col, k)
    results = cross_validate(train, cand, fold_col, k, spec, metric=metric, encoders=encoders, folds=folds)
    best = best_of(results, metric)
    params = cand.grid[best]
    model = fit_pipeline(train, cand, params, spec, encoders[None])
    scored = score(model, validation, [spec.label])
    m = metrics_row(scored, spec.label, PREDICTION)
    return {
        "model_name": cand.name,
        "best_params": cand.params_json(params),
        "params": params,
        "validation_rmse": m["rmse"],
        "validation_mae": m["mae"],
        "validation_r2": m["r2"],
        "tuning_seconds": time.perf_counter() - start,
        "grid": results,
        "best_index": best,
        "model": model,
    }


def mean_baseline(train: DataFrame, validation: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Validation rows predicted with the average train label: ``mean_prediction, rmse, mae, r2``.

    The train mean is a scalar subquery: Spark computes it once as its own
    job and inlines the value into the validation aggregate, no join needed.
    """
    mean = train.agg(F.avg(spec.label)).scalar()
    scored = validation.select(spec.label, mean.alias("_p"))
    m = error_metrics(scored, spec.label, "_p")
    return m.select(mean.alias("mean_prediction"), "rmse", "mae", "r2")


def _close(a: Column, b: Column, tolerance: float) -> Column:
    """Relative closeness; false whenever either side is NaN."""
    both = ~F.isnan(a) & ~F.isnan(b)
    return both & (F.abs(a - b) / F.greatest(F.abs(a), F.abs(b), F.lit(1e-9)) <= F.lit(tolerance))


def _less(a: Column, b: Column) -> Column:
    return ~F.isnan(a) & ~F.isnan(b) & (a < b)


def select_best(leaderboard: DataFrame, group: str = "run_id", order: str = "candidate_order",
                tolerance: float = 1e-6) -> DataFrame:
    """The winner of each group by RMSE, then MAE, then R2, with a relative tie tolerance.

    Candidates are folded in ``order``: a later one replaces the current best
    when its RMSE is not close and smaller, or, RMSE being close, its MAE is not
    close and smaller, or, both close, its R2 is larger.  NaN never ties and
    never wins; earlier rows keep full ties.  A group holds one row per
    candidate model, so its sorted list is small whatever the table size.
    """
    fields = ["model_name", "validation_rmse", "validation_mae", "validation_r2"]
    rows = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), *[F.col(c) for c in fields])))

    def step(best: Column, c: Column) -> Column:
        r_close = _close(c["validation_rmse"], best["validation_rmse"], tolerance)
        m_close = _close(c["validation_mae"], best["validation_mae"], tolerance)
        wins = (F.when(~r_close, _less(c["validation_rmse"], best["validation_rmse"]))
                .when(~m_close, _less(c["validation_mae"], best["validation_mae"]))
                .otherwise(_less(best["validation_r2"], c["validation_r2"])))
        return F.when(wins, c).otherwise(best)

    grouped = leaderboard.groupBy(group).agg(rows.alias("_rows"))
    winner = F.aggregate(F.slice("_rows", 2, 1 << 30), F.col("_rows")[0], step)
    return grouped.select(group, winner.alias("w")).select(
        group, F.col("w.o").cast("int").alias(order), *[F.col(f"w.{c}").alias(c) for c in fields])
