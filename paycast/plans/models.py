"""Model jobs: tuning, selection, final fit, stored-model scoring, backtests and the scoring stream.

:func:`run_training` does the whole training run and stores its results in a
model folder keyed by the survey input it was trained on; jobs that need "the
saved model" load it from there and only train when no finished run exists.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycast.functions.codec import decode_json
from paycast.functions.columns import unit_hash
from paycast.operators import cleaning, regression as RG, reports, splitting
from paycast.operators.features import fit_encoders
from paycast.operators.quantiles import numbered
from paycast.plans.messages import decode_events, log_at, tuning_results
from paycast.plans.survey import SPEC, SURVEY, survey
from paycast.sources import models as store
from paycast.sources.logs import LogLocation, read_log_stream
from paycast.sources.csv import read_csv_export
from paycast.sources.reports import write_single_csv
from paycast.sources.tables import table_path
from paycast.spec import PREDICTION_SCHEMA
from paycast.streaming import requests as R
from paycast.streaming.scoring import ModelInfo, start_scoring
from paycast.workspace import checkpoint_root, fresh_dir, input_fingerprint, job_dir

KEY = SPEC.key
SELECTION_METRIC = "validation_rmse"
TARGET_TRANSFORMATION = "log1p"


# ---------------------------------------------------------------- preparation

def prepare(raw: DataFrame, out_dir: str, seed: int = 42, k: int = RG.FOLDS) -> DataFrame:
    """Clean rows with their split and fold, written once and read back to cut the lineage."""
    clean = cleaning.clean_survey(raw, SPEC, keep_key=True)
    tagged = splitting.kfold_assign(splitting.split_dataset(clean, seed, SPEC), k, seed, SPEC)
    tagged.write.mode("overwrite").parquet(f"{out_dir}/prepared")
    return raw.sparkSession.read.parquet(f"{out_dir}/prepared")


def parts(prepared: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(prepared.where(F.col("split") == n) for n in splitting.SPLIT_NAMES)


def model_home(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, "models", input_fingerprint(spark, table_path(data_dir, SURVEY)))


# ---------------------------------------------------------------- training run

def finished_runs(spark: SparkSession, data_dir: str) -> str:
    """Where the finished training runs on this input are listed."""
    return f"{model_home(spark, data_dir)}/finished"


def final_fit(prepared: DataFrame, name: str, params: dict) -> tuple[PipelineModel, dict]:
    """Refit on train plus validation, score test once on the original scale."""
    train, validation, test = parts(prepared)
    fit_rows = train.unionByName(validation)
    model = RG.fit_pipeline(fit_rows, RG.candidate(name), params, SPEC)
    m = RG.metrics_row(RG.score(model, test, [SPEC.label]), SPEC.label, RG.PREDICTION)
    metrics = {"model_name": name, "fit_rows": fit_rows.count(), "test_rows": int(m["rows"]),
               "test_rmse": m["rmse"], "test_mae": m["mae"], "test_r2": m["r2"]}
    return model, metrics


def run_training(spark: SparkSession, data_dir: str) -> str:
    """Clean, split, tune the four candidates, compare with the mean baseline, select, refit, store.

    Writes the clean rows as the fitted model scores them before it is saved, then the model,
    the card, the test metrics, the comparison report and the leaderboard to a new folder
    and returns it.  Only then is the run entered
    in the list of finished runs, so one that breaks off leaves the last in use.
    """
    home = f"{model_home(spark, data_dir)}/{uuid.uuid4().hex}"
    work = fresh_dir(spark, "training_run")
    prepared = prepare(survey(spark, data_dir), work)
    train, validation, _ = parts(prepared)
    encoders = fit_encoders(train, SPEC, "fold", RG.FOLDS)
    # The last candidate takes longest, so it starts first; on small tables the others are tuned beside it.
    side_by_side = max(1, min(len(RG.CANDIDATES), RG.fits_at_once(train) // RG.PARALLELISM))
    with RG.EncodedFolds(train, encoders) as folds, ThreadPoolExecutor(side_by_side) as pool:
        tuned = pool.map(lambda cand: RG.tune(train, validation, cand, SPEC, encoders=encoders, folds=folds), RG.CANDIDATES[::-1])
        entries = list(tuned)[::-1]
    board = spark.createDataFrame(
        [(1, i + 1, e["model_name"], e["best_params"], e["validation_rmse"], e["validation_mae"],
          e["validation_r2"], e["tuning_seconds"]) for i, e in enumerate(entries)],
        "run_id long, candidate_order int, model_name string, best_params string, validation_rmse double, "
        "validation_mae double, validation_r2 double, tuning_seconds double")
    winner = RG.select_best(board).collect()[0]
    chosen = entries[winner["candidate_order"] - 1]
    trained_at = dt.datetime.now(dt.timezone.utc).isoformat()
    model, test = final_fit(prepared, chosen["model_name"], chosen["params"])
    baseline = RG.mean_baseline(train, validation, SPEC).collect()[0]

    before = RG.score(model, prepared, prepared.columns).drop(RG.LOG_PREDICTION)
    before.withColumnRenamed(RG.PREDICTION, "prediction_before").write.parquet(f"{home}/scored_unsaved")
    store.save_pipeline(model, f"{home}/pipeline")
    store.write_card(spark, {
        "selected_model": chosen["model_name"], "selection_metric": SELECTION_METRIC,
        "best_parameters": chosen["best_params"], "validation_rmse": chosen["validation_rmse"],
        "validation_mae": chosen["validation_mae"], "validation_r2": chosen["validation_r2"],
        "test_rmse": test["test_rmse"], "test_mae": test["test_mae"], "test_r2": test["test_r2"],
        "target_column": SPEC.target, "target_transformation": TARGET_TRANSFORMATION,
        "feature_version": SPEC.feature_version, "trained_at": trained_at,
    }, f"{home}/card")
    store.write_test_metrics(spark, test, f"{home}/test_metrics")
    base_df = spark.createDataFrame([baseline.asDict()], "mean_prediction double, rmse double, mae double, r2 double")
    report = reports.with_baseline(reports.comparison_rows(board), base_df, 1, len(entries) + 1)
    write_single_csv(report, f"{home}/comparison")
    rows = [(e["model_name"], e["best_params"], e["validation_rmse"], e["validation_mae"], e["validation_r2"],
             e["model_name"] == chosen["model_name"]) for e in entries]
    rows.append((RG.BASELINE_NAME, "{}", baseline["rmse"], baseline["mae"], baseline["r2"], False))
    spark.createDataFrame(rows, LEADERBOARD_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{home}/leaderboard")
    spark.createDataFrame([(home, trained_at)], "folder string, trained_at string").write.mode("append").parquet(
        finished_runs(spark, data_dir))
    return home


LEADERBOARD_SCHEMA = ("model_name string, best_params string, validation_rmse double, validation_mae double, "
                      "validation_r2 double, selected boolean")


def trained_home(spark: SparkSession, data_dir: str) -> str:
    """The model folder of the last finished training run on this input, training first if there is none."""
    finished = finished_runs(spark, data_dir)
    if not store.exists(spark, f"{finished}/_SUCCESS"):
        return run_training(spark, data_dir)
    return spark.read.parquet(finished).orderBy(F.desc("trained_at")).first()["folder"]


def training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training and return its leaderboard (four candidates and the mean baseline)."""
    home = run_training(spark, data_dir)
    return spark.read.parquet(f"{home}/leaderboard")


def stored_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, dict]:
    home = trained_home(spark, data_dir)
    card = store.read_card(spark, f"{home}/card").collect()[0].asDict()
    return store.load_pipeline(f"{home}/pipeline"), card


# ---------------------------------------------------------------- tuning jobs

def _prepared(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(survey(spark, data_dir), fresh_dir(spark, name))


def candidate_grid(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Cross-validated log-RMSE of every grid point of one candidate, best point marked and refitted."""
    train, _, _ = parts(_prepared(spark, data_dir, name))
    cand = RG.candidate(name)
    encoders = fit_encoders(train, SPEC, "fold", RG.FOLDS)
    results = RG.cross_validate(train, cand, encoders=encoders)
    best = RG.best_of(results)
    RG.fit_pipeline(train, cand, cand.grid[best], SPEC, encoders[None])
    rows = [(name, cand.params_json(p), float(r), i == best) for i, (p, r) in enumerate(results)]
    return spark.createDataFrame(rows, "model_name string, params string, avg_rmse double, is_best boolean")


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidate_grid(spark, data_dir, "LinearRegression")


def decision_tree_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidate_grid(spark, data_dir, "DecisionTreeRegressor")


def random_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidate_grid(spark, data_dir, "RandomForestRegressor")


def gbt_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidate_grid(spark, data_dir, "GBTRegressor")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear candidate's grid with its average held-out RMSE; the best point is refitted on train."""
    grid = linear_regression(spark, data_dir)
    params = F.from_json("params", "regParam double, elasticNetParam double")
    return grid.select(params["regParam"].alias("regParam"), params["elasticNetParam"].alias("elasticNetParam"),
                       "avg_rmse", "is_best")


def tune_candidate(spark: SparkSession, data_dir: str, name: str = "LinearRegression") -> DataFrame:
    train, validation, _ = parts(_prepared(spark, data_dir, "tune_candidate"))
    e = RG.tune(train, validation, RG.candidate(name), SPEC)
    return spark.createDataFrame(
        [(e["model_name"], e["best_params"], e["validation_rmse"], e["validation_mae"], e["validation_r2"],
          float(e["tuning_seconds"]))],
        "model_name string, best_params string, validation_rmse double, validation_mae double, "
        "validation_r2 double, tuning_seconds double")


def tune_model(train: DataFrame, cand: RG.Candidate, metric: str | Evaluator, call: str,
               encoders: dict[int | None, PipelineModel] | None = None) -> DataFrame:
    """The average held-out metric of each grid point of any regressor; the best point is refitted on all rows.

    ``metric`` is a name that Spark's regression evaluator knows, or the caller's own evaluator.
    """
    encoders = encoders or fit_encoders(train, SPEC, "fold", RG.FOLDS)
    results = RG.cross_validate(train, cand, metric=metric, encoders=encoders)
    best = RG.best_of(results, metric)
    RG.fit_pipeline(train, cand, cand.grid[best], SPEC, encoders[None])
    named = metric if isinstance(metric, str) else type(metric).__name__
    return train.sparkSession.createDataFrame(
        [(call, cand.params_json(p), named, float(v), i == best) for i, (p, v) in enumerate(results)],
        "call string, params string, metric string, avg_metric double, is_best boolean")


def tune_custom_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two regressors outside the standard candidates, each tuned by a grid and metric of its own."""
    train, _, _ = parts(_prepared(spark, data_dir, "tune_custom_model"))
    encoders = fit_encoders(train, SPEC, "fold", RG.FOLDS)
    plain = tune_model(train, RG.Candidate(LinearRegression, ()), "rmse", "plain", encoders)
    glm = RG.Candidate(GeneralizedLinearRegression, tuple({"regParam": r} for r in (0.01, 0.1, 1.0)))
    return plain.unionByName(tune_model(train, glm, "r2", "glm", encoders))


def train_final_model(spark: SparkSession, data_dir: str, name: str | None = None,
                      params: dict | None = None) -> DataFrame:
    """Refit a named model (default: the stored winner) on train plus validation and score test."""
    if name is None:
        _, card = stored_model(spark, data_dir)
        name, params = card["selected_model"], json.loads(card["best_parameters"])
    RG.candidate(name)
    _, metrics = final_fit(_prepared(spark, data_dir, "train_final_model"), name, params or {})
    return spark.createDataFrame([metrics], store.TEST_METRICS_SCHEMA)


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    train, validation, _ = parts(_prepared(spark, data_dir, "mean_baseline"))
    return RG.mean_baseline(train, validation, SPEC)


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.select_best(tuning_results(spark, data_dir))


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leaderboard row formatted for the report, written as one CSV file that replaces the last, and returned."""
    rows = reports.comparison_rows(tuning_results(spark, data_dir))
    out = job_dir(spark, "model_comparison_report", input_fingerprint(spark, table_path(data_dir, "tuning_results")))
    write_single_csv(rows, out)
    return read_csv_export(spark, out, rows.schema)


def ridge_years_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge regression (regParam 0.1, standardised) of log pay on years of professional coding."""
    clean = cleaning.clean_survey(survey(spark, data_dir), SPEC, keep_key=True)
    rows = clean.where(F.col(SPEC.numeric).isNotNull())
    assembled = VectorAssembler(inputCols=[SPEC.numeric], outputCol="x").transform(rows)
    model = LinearRegression(featuresCol="x", labelCol=SPEC.log_label, predictionCol="log_prediction",
                             regParam=0.1, elasticNetParam=0.0, standardization=True, fitIntercept=True,
                             solver="normal").fit(assembled)
    slope, intercept = float(model.coefficients[0]), float(model.intercept)
    return model.transform(assembled).select(KEY, "log_prediction", F.lit(slope).alias("slope"),
                                             F.lit(intercept).alias("intercept"))


# ---------------------------------------------------------------- stored-model jobs

def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_survey(survey(spark, data_dir), SPEC, keep_key=True)


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = stored_model(spark, data_dir)
    return RG.score(model, _clean(spark, data_dir), [KEY])


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = stored_model(spark, data_dir)
    tagged = splitting.split_dataset(_clean(spark, data_dir), 42, SPEC)
    scored = RG.score(model, tagged, ["split", SPEC.label])
    return RG.error_metrics(scored, SPEC.label, RG.PREDICTION, ["split"])


def shuffled_importance(model: PipelineModel, rows: DataFrame, seed: int = 42) -> DataFrame:
    """The error that a model gains on ``rows`` when the values of one feature are exchanged at random.

    Rows and, for each feature, its values are numbered in two random orders; row
    n then takes value n, so each value is used once.  All features are scored in
    one pass over a row for each feature.  Without rows the metrics are null.
    """
    features = [*SPEC.text_features, SPEC.numeric]
    spark = rows.sparkSession
    checkpoint_root(spark)
    error = F.pow(F.col(RG.PREDICTION) - F.col(SPEC.label), 2)
    base = RG.score(model, rows, [KEY, SPEC.label, *features]).withColumn("base_error", error).drop(RG.PREDICTION, RG.LOG_PREDICTION)
    base = numbered(base.checkpoint(), [], [unit_hash(KEY, f"{seed}"), F.col(KEY)], "at").checkpoint()
    cells = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("given")) for f in features))
    given = numbered(base.select(KEY, F.inline(cells)), ["feature"],
                     [unit_hash(F.concat_ws(":", "feature", KEY), f"{seed}"), F.col(KEY)], "at").drop(KEY)
    each = base.withColumn("feature", F.explode(F.array(*map(F.lit, features)))).join(given, ["feature", "at"])
    kinds = dict(base.dtypes)
    changed = each.withColumns({f: F.when(F.col("feature") == f, F.col("given").cast(kinds[f])).otherwise(F.col(f)) for f in features})
    scored = RG.score(model, changed, ["feature", "base_error", SPEC.label]).withColumn("error", error)
    found = scored.groupBy("feature").agg(
        F.sqrt(F.avg("error")).alias("shuffled"), F.max(F.abs(F.col("error") - F.col("base_error"))).alias("change"))
    total = base.agg(F.sqrt(F.avg("base_error")).alias("base_rmse"))
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    # Sums in another order may differ in their last digits; without any change the errors are the same.
    shuffled = F.when(F.col("change") == 0, F.col("base_rmse")).otherwise(F.col("shuffled"))
    return (names.join(F.broadcast(found), "feature", "left").join(F.broadcast(total))
            .select("feature", "base_rmse", shuffled.alias("shuffled_rmse"), (shuffled - F.col("base_rmse")).alias("importance")))


def feature_importance(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """How much the stored model relies on each survey answer, measured on the test rows."""
    model, _ = stored_model(spark, data_dir)
    test = splitting.split_dataset(_clean(spark, data_dir), 42, SPEC).where(F.col("split") == "test")
    return shuffled_importance(model, test, seed)


def model_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.read_card(spark, f"{trained_home(spark, data_dir)}/card")


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for all clean rows by the model of the training run before it was saved, and as reloaded."""
    home = trained_home(spark, data_dir)
    before = spark.read.parquet(f"{home}/scored_unsaved")
    return RG.score(store.load_pipeline(f"{home}/pipeline"), before, [KEY, "prediction_before"]).select(
        KEY, "prediction_before", F.col(RG.PREDICTION).alias("prediction_after"))


def backtest(events: DataFrame, model: PipelineModel) -> DataFrame:
    """Labelled events scored as the request stream scores requests, with their errors."""
    kept = events.where(F.col("event_id").isNotNull() & F.col(SPEC.target).isNotNull())
    aligned = R.align_features(kept, SPEC)
    scored = model.transform(aligned)
    predicted = F.round(RG.original_scale(F.col(RG.LOG_PREDICTION)), 2)
    out = scored.select("event_id", "Country", "DevType", F.col(SPEC.target).alias("actual"),
                        predicted.alias("predicted"))
    abs_error = F.abs(F.col("predicted") - F.col("actual"))
    return out.withColumns({
        "abs_error": abs_error,
        "pct_error": F.when(F.col("actual") != 0, abs_error / F.col("actual") * 100.0),
    })


def backtest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = stored_model(spark, data_dir)
    return backtest(decode_events(spark, data_dir), model)


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = backtest_events(spark, data_dir)
    return rows.agg(F.count(F.lit(1)).alias("rows"), F.avg("abs_error").alias("mean_abs_error"),
                    F.avg("pct_error").alias("mean_pct_error"))


def stream_scoring_job(spark: SparkSession, data_dir: str, available_now: bool = True) -> DataFrame:
    """Score the request log as a stream, publish predictions and dead letters, return the predictions."""
    model, card = stored_model(spark, data_dir)
    info = ModelInfo(card["selected_model"], card["trained_at"])
    out = fresh_dir(spark, "stream_scoring_job")
    source = log_at(data_dir, "request_log")
    preds_to, dead_to = LogLocation(f"{out}/predictions"), LogLocation(f"{out}/dead_letters")
    queries = start_scoring(read_log_stream(spark, source, "earliest"), read_log_stream(spark, source, "earliest"),
                            model, info, preds_to, dead_to, f"{out}/checkpoints", available_now, SPEC)
    # Waiting on each in turn for a short while raises the failure of either query.
    while any(q.isActive for q in queries):
        for q in queries:
            q.awaitTermination(1)
    for q in queries:
        q.awaitTermination()
    published = spark.read.parquet(preds_to.path_or_topic)
    return published.select(decode_json("value", PREDICTION_SCHEMA).alias("p")).select("p.*")
