"""Every job with reference SQL returns exactly the rows its DuckDB SQL returns."""

from __future__ import annotations

import pytest

from paycast.plans import features, insights, oracles, survey
from tests.conftest import duckdb_for
from tests.helpers import assert_same_rows

NAMES = oracles.names()


def job(name):
    for module in (survey, features, insights):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def test_every_sql_has_a_job():
    for name in NAMES:
        assert callable(job(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf_dir, name):
    df = job(name)(spark, sf_dir)
    con = duckdb_for(sf_dir)
    cursor = con.execute(oracles.sql_for(name))
    assert df.columns == [d[0] for d in cursor.description]
    assert_same_rows(df, cursor.fetchall())


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = job(name)(spark, odd_dir)
    assert_same_rows(df, duckdb_for(odd_dir).execute(oracles.sql_for(name)).fetchall())
