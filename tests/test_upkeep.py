"""Repaired dead letters, the log archive and alerts for overdue requests, each also across a restart."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from paycast.plans import streams as PS
from paycast.plans import upkeep as PU
from paycast.plans.messages import LOGS, log_at
from paycast.sources.logs import LogLocation, read_log, read_log_stream
from paycast.streaming import archive, overdue
from paycast.streaming.repair import repair_requests, start_replay

FOLDERS = ("sf_dir", "odd_dir")


def records(spark, rows):
    """Log records from (partition, offset, seconds after midnight, key, value)."""
    frame = spark.createDataFrame(rows, "partition int, offset long, after int, key string, value string")
    return frame.selectExpr("cast(key as binary) as key", "cast(value as binary) as value", "'t' as topic", "partition", "offset",
                            "timestamp_seconds(1740787200 + after) as timestamp", "0 as timestampType")


def test_looser_reading_repairs_requests(spark):
    # Made-up requests without a usable id, some of them broken on purpose.
    rows = [
        ('k', '{"Request_ID": "a", "age": "30", "AGE": "31"}', ("a", "30", None, None)),
        ('k', '[{"request_id": 1.50, "Country": "Chad", "YEARScodepro": 5}]', ("1.50", None, "Chad", 5.0)),
        ('k', '{"REQUEST_ID": null, "Request_id": "b", "Age": null, "age": " NA "}', ("b", " NA ", None, None)),
        ('', '{"country": 1e3}', ("", None, "1e3", None)),
        ('k', '{"yearscodepro": "5", "YearsCodePro": 7}', ("k", None, None, 7.0)),
        ('k', '{"yearscodepro": "5"}', None),
        (None, '{"Age": "30"}', None),
        ('k', '[{"Age": "30"}, {"Age": "30"}]', None),
        ('k', '{"Age": "30", "Coun', None),
        ('k', '{"event_time": "2025-03-01T00:00:00Z"}', None),
        ('k', '[]', None), ('k', '"Age"', None), ('k', '', None), ('k', None, None),
    ]
    log = records(spark, [(0, i, 0, key, value) for i, (key, value, _) in enumerate(rows)])
    got = repair_requests(log).orderBy("offset").collect()
    assert [(r.request_id, r.Age, r.Country, r.YearsCodePro) if r.repaired else None for r in got] == [want for *_, want in rows]
    assert all(r.request_id is None and r.Age is None for r in got if not r.repaired)
    assert repair_requests(records(spark, [(0, 1, 0, "k", '{"request_id": "a", "Age": "30"}')])).count() == 0


def test_every_dead_letter_is_replayed_or_kept(spark, sf_dir):
    rows = PU.replay_dead_letters(spark, sf_dir).collect()
    log = read_log(spark, log_at(sf_dir, "request_log"))
    want = {(r.partition, r.offset): r.asDict() for r in repair_requests(log).collect()}
    assert len(rows) == len(want) == PS.stream_dead_letters(spark, sf_dir).count()
    assert any(r.repaired for r in rows) and not all(r.repaired for r in rows)
    for r in rows:
        assert all(want[r.partition, r.offset][name] == value for name, value in r.asDict().items())


def test_a_second_replay_sends_nothing_again(spark, small_dir, tmp_path):
    log = read_log(spark, log_at(small_dir, "request_log"))
    source, sinks = LogLocation(f"{tmp_path}/log"), [LogLocation(f"{tmp_path}/{n}") for n in ("requests", "dead_letters")]
    for part in (0, 1, None):
        if part is not None:
            log.where(F.pmod("offset", F.lit(2)) == part).write.mode("append").parquet(source.path_or_topic)
        streams = [read_log_stream(spark, source, "earliest") for _ in sinks]
        for query in start_replay(*streams, *sinks, f"{tmp_path}/checkpoints", available_now=True):
            query.awaitTermination()
    places = PU.replayed(spark, *sinks).select("partition", "offset")
    assert places.count() == places.distinct().count() == repair_requests(log).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_archive_report_counts_every_record(spark, request, folder, monkeypatch):
    monkeypatch.setattr(archive, "OFFSETS_A_BLOCK", 100)
    data_dir = request.getfixturevalue(folder)
    logs = defaultdict(list)
    for name in LOGS:
        for r in read_log(spark, log_at(data_dir, name)).selectExpr(
                "topic", "partition", "offset", "cast(unix_seconds(timestamp) div 86400 as int) as day", "octet_length(value) as size").collect():
            logs[r.topic, r.partition].append((r.offset, r.day, r["size"] or 0))
    want = defaultdict(lambda: [0, 0, 0])
    for log, rows in logs.items():
        last = None
        for offset, day, size in sorted(rows):
            found = want[*log, dt.date(1970, 1, 1) + dt.timedelta(day)]
            found[0] += 1
            found[1] += size
            found[2] += 0 if last is None else offset - last - 1
            last = offset
    got = {(r.topic, r.partition, r.day): [r.records, r.value_bytes, r.missing_before] for r in PU.archive_logs(spark, data_dir).collect()}
    assert got == dict(want)


def test_archive_keeps_records_unchanged_and_once(spark, small_dir, tmp_path):
    log = read_log(spark, log_at(small_dir, "request_log"))
    source = LogLocation(f"{tmp_path}/log")
    for part in (0, 1, None):
        if part is not None:
            log.where(F.pmod("offset", F.lit(2)) == part).write.mode("append").parquet(source.path_or_topic)
        archive.start_archive([read_log_stream(spark, source, "earliest")], str(tmp_path), available_now=True).awaitTermination()
    kept = archive.read_archive(spark, str(tmp_path)).select(*log.columns)
    assert kept.count() == log.count() and kept.exceptAll(log).count() == 0


def test_overdue_alerts_do_not_depend_on_batches(spark, tmp_path):
    # Made-up logs: "late" is answered after six minutes, "open" never, "new" is too young to judge.
    asked = [(0, 0, 60, None, '{"request_id": "late"}'), (0, 1, 0, None, '{"request_id": "late"}'), (0, 2, 0, None, '{"request_id": "open"}'),
             (0, 3, 390, None, '{"request_id": "new"}'), (0, 4, 0, None, '{"request_id": "good"}'), (0, 5, 400, None, None)]
    answers = [(0, 0, 360, None, '{"request_id": "late"}'), (0, 1, 300, None, '{"request_id": "good"}'), (0, 2, 0, None, '{"request_id": "other"}')]
    found = []
    for name, order in (("forth", 1), ("back", -1)):
        sources = [LogLocation(f"{tmp_path}/{name}/{log}") for log in ("requests", "responses")]
        for log, source in ((asked, sources[0]), (answers, sources[1])):
            records(spark, log[:1]).limit(0).write.parquet(source.path_or_topic)
        for log, source in [(asked, sources[0]), (answers, sources[1])][::order]:
            for row in log[::order]:
                records(spark, [row]).write.mode("append").parquet(source.path_or_topic)
            overdue.start_watch(*(read_log_stream(spark, s, "earliest") for s in sources), f"{tmp_path}/{name}", True).awaitTermination()
        found.append({r.request_id for r in overdue.overdue_requests(spark, f"{tmp_path}/{name}").collect()})
    assert found == [{"late", "open"}] * 2
