"""The joins that Spark chooses when lookup tables are too large to broadcast.

With automatic broadcasting off, the star and views must still equal their
expected SQL.
"""

import pytest

from flightrisk.compare import compare
from flightrisk.plans import analytics, quality, reports
from flightrisk.plans.sql import expected_sql
from flightrisk.plans.warehouse import Warehouse, load_platinum, load_silver
from flightrisk.sources.tables import SourceTables


@pytest.fixture
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_star_and_views_without_broadcast(spark, sf_small, scratch, no_broadcast):
    wh = Warehouse(spark, scratch)
    load_silver(wh, SourceTables(spark, sf_small))
    load_platinum(wh, wh.silver(), check=quality.star_violations)
    star = wh.star()
    fact = star["FactIncidents"]
    plan = reports.operator_safety(star)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    for name, df in (("fact_incidents", fact),
                     ("operator_safety", reports.operator_safety(star)),
                     ("aircraft_risk", reports.aircraft_risk(star)),
                     ("manufacturer_risk", analytics.manufacturer_risk(star)),
                     ("fleet_exposure", analytics.fleet_exposure(star))):
        assert compare(df, expected_sql(name), sf_small) == [], name
