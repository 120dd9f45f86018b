"""CSV exports with headers of their own and inferred types, and the files of a written profile."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json
import re

import duckdb
import pytest
from pyspark.sql.types import StructType
from paycast.operators.profiling import target_audit
from paycast.plans.survey import survey, write_profile


def test_profile_files(spark, small_dir, tmp_path):
    rows = [tuple(r) for r in write_profile(survey(spark, small_dir), str(tmp_path)).collect()]
    nested = [json.loads(line) for file in glob.glob(f"{tmp_path}/report_json/*.json") for line in open(file)]
    assert sorted((s["section"], e["column_name"], e["item"], e["value"]) for s in nested for e in s["entries"]) == sorted(rows)
    file, = glob.glob(f"{tmp_path}/missing_csv/*.csv")
    lines = list(csv.DictReader(open(file)))
    found = {("missing", r["column"], item, float(r[item])) for r in lines for item in ("missing_count", "missing_percentage")}
    assert found == {r for r in rows if r[0] == "missing"} and len(lines) == 13


def test_a_missing_target_is_an_error(spark, small_dir, tmp_path):
    raw = survey(spark, small_dir).drop("ConvertedCompYearly")
    for job in (target_audit, lambda table: write_profile(table, str(tmp_path))):
        with pytest.raises(RuntimeError, match="ConvertedCompYearly"):
            job(raw)
