"""Drift, response times, the pay trend stream and cleaned exports, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from paycast.plans import insights, streams, survey
from paycast.sources.logs import LogLocation, read_log_stream
from paycast.spec import DEFAULT_SPEC, LOG_SCHEMA
from tests.helpers import rows_multiset

NOON = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)


def write_records(spark, path, bodies, mode="overwrite"):
    """Log records with the given (body, seconds after noon) pairs."""
    rows = [(None, body if isinstance(body, bytes) else json.dumps(body).encode(), "t", 0, i, NOON + dt.timedelta(seconds=after), 0)
            for i, (body, after) in enumerate(bodies)]
    spark.createDataFrame(rows, LOG_SCHEMA).write.mode(mode).parquet(path)


def test_latency_counts_a_repeated_request_once(spark, tmp_path):
    write_records(spark, f"{tmp_path}/request_log.parquet",
                  [({"request_id": "a"}, 0), ({"request_id": "a"}, 60), ({"request_id": ""}, 10), ({"request_id": "late"}, 3599),
                   ({"request_id": "next hour"}, 3600), (b"not json", 5), ({"request_id": None}, 6)])
    write_records(spark, f"{tmp_path}/prediction_log.parquet",
                  [({"request_id": "a"}, 9), ({"request_id": "a"}, 4), ({"request_id": ""}, 9), ({"request_id": "unasked"}, 9)])
    found = insights.request_latency(spark, str(tmp_path))
    epoch = found.selectExpr("unix_seconds(hour)", *found.columns[1:]).collect()
    noon = int(NOON.timestamp())
    assert sorted(map(tuple, epoch)) == [(noon, 3, 2, -1.0, 4.0, 4.0, 4.0), (noon + 3600, 1, 0, None, None, None, None)]


def test_drift_shares_add_up_and_mark_unseen_values(spark, small_dir):
    rows = insights.drift_report(spark, small_dir).collect()
    clean = survey.clean_survey(spark, small_dir)
    for column in DEFAULT_SPEC.categorical:
        mine = [r for r in rows if r.column_name == column]
        assert sum(r.request_share for r in mine) == pytest.approx(1)
        assert sum(r.training_share for r in mine) == pytest.approx(1)
        counts = {r[column]: r["count"] for r in clean.groupBy(column).count().collect()}
        assert {r.value: r.training_count for r in mine if r.training_count} == counts
        assert all(r.unseen for r in mine if not r.training_count)


def test_pay_trend_counts_resent_events_once_across_restarts(spark, tmp_path):
    def event(name, pay, day="2025-03-01T23:59:59Z", country="Chad"):
        return {"event_id": name, "event_time": day, "Country": country, "ConvertedCompYearly": pay}

    log, out = f"{tmp_path}/log", f"{tmp_path}/out"

    def follow():
        streams.start_pay_trend(read_log_stream(spark, LogLocation(log)), out).awaitTermination()
        return sorted(map(tuple, streams.pay_trend(spark, out).collect()))

    write_records(spark, log, [(event("a", 2000.0), 0), (event("a", 2000.0), 1), (event("b", 10.0), 2),
                               (event("c", None, country=None), 3), (event("d", 5000.0, "2025-02-30T00:00:00Z"), 4),
                               (event("e", 5000.0, "2025-03-01T24:00:00Z"), 5), (event(None, 5000.0), 6)])
    day = dt.date(2025, 3, 1)
    assert follow() == [(day, "Chad", 2, 1, 2000.0), (day, "Unknown", 1, 0, None)]
    write_records(spark, log, [(event("a", 2000.0), 9), (event("f", 4000.0), 9)], "append")
    assert follow() == [(day, "Chad", 3, 2, 3000.0), (day, "Unknown", 1, 0, None)]
    assert follow() == [(day, "Chad", 3, 2, 3000.0), (day, "Unknown", 1, 0, None)]


def test_cleaning_without_any_row(spark, small_dir, tmp_path):
    paths = survey.cleaning_job(survey.survey(spark, small_dir).limit(0), str(tmp_path))
    assert spark.read.parquet(paths["clean"]).count() == 0
    assert {r.row_count for r in spark.read.json(paths["funnel"]).collect()} == {0}


def test_contradictory_answers_are_set_apart(spark, tmp_path):
    columns = ["ResponseId", "Currency", "CompTotal", "CompFreq", "ConvertedCompYearly", "YearsCode", "YearsCodePro"]
    usual = [(i, "EUR", "1000", "Monthly", "12000", "9", "5") for i in range(5)]
    made_up = [(10, "EUR", "10000", "Yearly", "1000.5", "5", "5"), (11, "EUR", "10000", "Yearly", "999", "5", "6"), (11, "EUR", "10000", "Yearly", "999", "5", "6"),
               (12, "EUR", "1,000", "Yearly", "10000", "Less than 1 year", "1"), (13, "EUR", "1000", "Yearly", "10001", None, "6"),
               (14, "EUR", "0", "Yearly", "50000", "NA", "6"), (15, "XYZ", "1", "Yearly", None, "5", "6"), (16, None, "1", "Yearly", "5000", "3", "4"),
               (17, "EUR", "10000", "Yearly", "0", "4", "4")]
    raw = spark.createDataFrame(usual + made_up, ", ".join(f"{c} {'long' if c == 'ResponseId' else 'string'}" for c in columns))
    raw.write.parquet(f"{tmp_path}/survey_responses.parquet")
    got = {tuple(r) for r in ((r[0], tuple(r[1]), *r[2:]) for r in insights.contradictory_answers(spark, str(tmp_path)).collect())}
    assert got == {(11, ("pay", "experience"), 999.0, 10000.0, 6.0, 5.0), (12, ("experience",), 10000.0, 1000.0, 1.0, 0.5), (13, ("pay",), 10001.0, 1000.0, 6.0, None),
                   (15, ("experience",), None, None, 6.0, 5.0), (16, ("experience",), 5000.0, None, 4.0, 3.0)}
    paths = insights.quarantine_contradictions(raw, f"{tmp_path}/out")
    accepted = spark.read.parquet(paths["accepted"])
    assert accepted.columns == columns and rows_multiset(accepted.collect()) == rows_multiset(raw.where("ResponseId not in (11, 12, 13, 15, 16)").collect())


def test_rollouts_are_compared_by_country(spark, tmp_path):
    def answer(name, version, pay):
        return {"request_id": name, "model_version": version, "prediction": pay}

    write_records(spark, f"{tmp_path}/request_log.parquet",
                  [({"request_id": "a", "Country": "Chad"}, 5), ({"request_id": "a", "Country": "Peru"}, 4), ({"request_id": "b", "Country": None}, 0),
                   ({"request_id": "c", "Country": "Peru"}, 0)])
    write_records(spark, f"{tmp_path}/prediction_log.parquet",
                  [(answer("a", "v2", 30.0), 60), (answer("a", "v2", 99.0), 61), (answer("a", "v1", 20.0), 10), (answer("c", "v1", None), 11),
                   (answer("b", "v1", 0.0), 12), (answer("b", "v2", 5.0), 70), (answer("unasked", "v2", 7.0), 71), (answer("c", "v0", 10.0), 10),
                   (answer(None, "v0", 10.0), 1), (answer("c", None, 10.0), 1), (b"not json", 5)])
    found = insights.rollout_report(spark, str(tmp_path)).withColumn("started_at", F.unix_seconds("started_at") - int(NOON.timestamp()))
    assert sorted(map(tuple, found.collect())) == [
        ("v0", "Peru", 10, 1, 10.0, None, None, None), ("v1", "Peru", 10, 2, 20.0, "v0", 10.0, 1.0), ("v1", "Unknown", 10, 1, 0.0, "v0", None, None),
        ("v2", "Peru", 60, 1, 30.0, "v1", 20.0, 0.5), ("v2", "Unknown", 60, 2, 6.0, "v1", 0.0, None)]
