"""Every query that has expected-result SQL returns exactly what the SQL states."""

import pytest

from flightrisk import jobs
from flightrisk.compare import compare
from flightrisk.plans.sql import available, expected_sql, without_load_time

# Queries whose input is files or streams rather than the raw tables.
ELSEWHERE = {"land_bronze", "stream_operator_safety", "stream_daily_incident_counts",
             "stream_run_monitor"}


def job_for(name):
    return getattr(jobs, f"{name}_job", None) or getattr(jobs, name)


@pytest.mark.parametrize("name", [n for n in available() if n not in ELSEWHERE])
def test_matches_expected_sql(spark, sf_small, name):
    df = job_for(name)(spark, sf_small)
    assert compare(df, expected_sql(name), sf_small) == []


@pytest.mark.parametrize("name", without_load_time())
def test_silver_matches_expected_sql_apart_from_load_time(spark, sf_small, name):
    df = job_for(name)(spark, sf_small)
    assert df.columns[-1] == "DwhLoadDate"
    assert df.where("DwhLoadDate IS NULL").count() == 0
    assert compare(df.drop("DwhLoadDate"), expected_sql(f"{name}_columns"), sf_small) == []
