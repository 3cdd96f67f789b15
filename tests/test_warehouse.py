"""Versioned layers: reuse while inputs are unchanged, rebuild when they change."""

from flightrisk import jobs


def test_open_warehouse_reuses_then_rebuilds_on_changed_input(spark, sf_small, scratch):
    source = f"{scratch}/source"
    for name in ("ref_operator", "ref_airport", "ref_aircraft", "incident_reports"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    wh = jobs.open_warehouse(spark, source)
    first = (wh.current_version("silver"), wh.current_version("platinum"))
    wh = jobs.open_warehouse(spark, source)
    assert (wh.current_version("silver"), wh.current_version("platinum")) == first

    extra = spark.read.parquet(f"{sf_small}/incident_reports.parquet").limit(5)
    extra.write.mode("append").parquet(f"{source}/incident_reports.parquet")
    wh = jobs.open_warehouse(spark, source)
    assert wh.current_version("silver") != first[0]
    assert wh.current_version("platinum") != first[1]
