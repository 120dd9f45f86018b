"""Log scans, event publishing, JSON and CSV round trips, request matching and request streams."""

from __future__ import annotations

import json

import duckdb
import pytest
from pyspark.sql import functions as F

from paycast.functions.codec import log_records
from paycast.plans import messages as PM
from paycast.plans import streams as PS
from paycast.spec import DEFAULT_SPEC


def table(folder, name):
    return duckdb.sql(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')")


def strict_json(text):
    """Python's own decoding, for values that are plain JSON objects."""
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def test_log_batch_scan_keeps_every_record(spark, sf_dir):
    got = PM.log_batch_scan(spark, sf_dir)
    want = duckdb.sql(" UNION ALL ".join(
        f"SELECT topic, partition, \"offset\", decode(key) AS key, decode(value) AS value FROM read_parquet('{sf_dir}/{n}.parquet')"
        for n in PM.LOGS)).fetchall()
    rows = [tuple(r) for r in got.drop("timestamp").collect()]
    assert sorted(rows, key=repr) == sorted(want, key=repr)


def test_decode_events_agrees_with_python_on_plain_json(spark, sf_dir):
    decoded = {(r.partition, r.offset): r.asDict() for r in PM.decode_events(spark, sf_dir).collect()}
    raw = table(sf_dir, "event_log").fetchall()
    checked = 0
    for key, value, _topic, partition, offset, *_ in raw:
        obj = strict_json(bytes(value).decode() if value is not None else None)
        row = decoded[(partition, offset)]
        if obj is None:
            continue
        for name in ("event_id", "Country", "DevType"):
            v = obj.get(name)
            if isinstance(v, str) or v is None:
                assert row[name] == v
        y = obj.get("ConvertedCompYearly")
        if isinstance(y, (int, float)) and not isinstance(y, bool):
            assert row["ConvertedCompYearly"] == pytest.approx(float(y))
        checked += 1
    assert checked > len(raw) * 0.9


def test_labelled_events_is_the_filtered_decode(spark, sf_dir):
    decoded = PM.decode_events(spark, sf_dir).where("event_id IS NOT NULL AND ConvertedCompYearly IS NOT NULL")
    assert PM.labelled_events(spark, sf_dir).count() == decoded.count() == PM.count_labelled_events(spark, sf_dir)


def test_json_encode_keyed_round_trips(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/survey_responses.parquet")
    got = PM.json_encode_keyed(spark, odd_dir).collect()
    want = [r.asDict() for r in raw.collect()]
    decoded = [json.loads(r.value) for r in got]
    assert sorted(json.dumps(d, sort_keys=True) for d in decoded) == sorted(json.dumps(d, sort_keys=True) for d in want)
    assert all(r.key == str(json.loads(r.value)["ResponseId"]) for r in got)
    assert list(decoded[0]) == raw.columns
    unkeyed = log_records(raw.limit(3), raw.columns, "rows").collect()
    assert all(r.key is None for r in unkeyed)


def test_csv_round_trip_keeps_text(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/survey_responses.parquet")
    back = PM.csv_survey_scan(spark, odd_dir)
    assert back.schema == raw.schema
    def norm(row):
        return tuple(None if v == "" else v for v in row)

    assert sorted(map(norm, raw.collect()), key=repr) == sorted(map(norm, back.collect()), key=repr)


def test_publish_survey_events(spark, odd_dir):
    rows = PM.publish_survey_events(spark, odd_dir).collect()
    raw = spark.read.parquet(f"{odd_dir}/survey_responses.parquet")
    assert len(rows) == raw.count()
    by_id = {}
    for r in rows:
        assert len(r.event_id) == 36 and r.key == r.event_id
        by_id.setdefault(r.ResponseId, set()).add(r.event_id)
        body = json.loads(r.value)
        assert list(body) == ["event_id", "event_time", *DEFAULT_SPEC.raw_features, DEFAULT_SPEC.target]
        assert body["Country"] == r.Country and body["event_id"] == r.event_id
    assert all(len(ids) == 1 for ids in by_id.values())
    assert len({next(iter(ids)) for ids in by_id.values()}) == len(by_id)


def test_request_streams_route_every_record_once(spark, sf_dir):
    total = spark.read.parquet(f"{sf_dir}/request_log.parquet").count()
    parsed = PS.stream_parse_requests(spark, sf_dir)
    valid = PS.stream_valid_requests(spark, sf_dir)
    dead = PS.stream_dead_letters(spark, sf_dir)
    assert parsed.count() == total
    assert valid.count() + dead.count() == total
    assert valid.where("request_id IS NULL").count() == 0
    assert dead.where(F.col("error_reason") != "missing or unparseable request_id").count() == 0
    assert parsed.where("request_id IS NULL").count() == dead.count()
    assert valid.where(F.col("Country").isNull()).count() == 0


def test_align_serving_features_normalises_markers(spark, sf_dir):
    aligned = PS.align_serving_features(spark, sf_dir)
    for c in ("Age", "Country", "DevType"):
        assert aligned.where(F.trim(F.col(c)).isin("", "NA") | F.col(c).isNull()).count() == 0
