"""The six reporting views under their SQL names.

The yearly views are small; their rows are stored with the star from which they were computed.
The incident detail view joins the stored star when it is read.  Views live in the session's
catalog, so they last as long as that does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightrisk.functions.risk import has_casualties, has_fatalities, zero_if_null
from flightrisk.operators.checks import union_all
from flightrisk.plans import reports
from flightrisk.plans.warehouse import Warehouse, run_concurrently

DETAIL_VIEW = "VW_IncidentDetail"
YEARLY_VIEWS = {
    "VW_OperatorSafety": reports.operator_safety,
    "VwAirportRisk": reports.airport_risk,
    "VW_PhaseOfFlightRisk": reports.phase_of_flight_risk,
    "VW_WeatherImpact": reports.weather_impact,
    "VW_AircraftRisk": reports.aircraft_risk,
}
TOTALS = ["IncidentCount", "TotalInjuries", "TotalFatalities", "FatalIncidentCount", "CasualtyIncidentCount"]


def detail_sql(folders: dict[str, str]) -> str:
    """The incident detail view as SQL over the folders of the star's tables."""
    shown, joins = [], []
    for name, (key, attributes) in reports.DETAIL.items():
        shown += [f"f.{key}", *(f"{name}.{column} AS {out}" for out, column in attributes.items())]
        joins.append(f"LEFT JOIN parquet.`{folders[name]}` AS {name} ON f.{key} = {name}.{key}")
    injuries, fatalities = "coalesce(f.InjuriesCount, 0)", "coalesce(f.FatalitiesCount, 0)"
    return f"""SELECT f.IncidentId, f.ReportNumber, f.FlightNumber, {', '.join(shown)}, f.InjuriesCount, f.FatalitiesCount,
        int({injuries} > 0) AS HasInjuriesFlag, int({fatalities} > 0) AS HasFatalitiesFlag,
        int({injuries} > 0 OR {fatalities} > 0) AS HasCasualtiesFlag, {injuries} + {fatalities} AS TotalCasualtiesCount, f.Narrative
        FROM parquet.`{folders['FactIncidents']}` AS f {' '.join(joins)}"""


def create_views(wh: Warehouse, schema: str = "gold") -> None:
    """Store the yearly views of the current star and (re)define all six."""
    star, version = wh.star(), wh.current_version("platinum")
    write = wh.begin("gold")
    run_concurrently({name: (lambda name=name, view=view: write.write(name, view(star))) for name, view in YEARLY_VIEWS.items()})
    write.commit(note=version)
    state = wh.state()
    wh.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    wh.spark.sql(f"CREATE OR REPLACE VIEW {schema}.{DETAIL_VIEW} AS {detail_sql(state['platinum']['tables'])}")
    for name in YEARLY_VIEWS:
        wh.spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT * FROM parquet.`{state['gold']['tables'][name]}`")


def publish_views(wh: Warehouse, schema: str = "gold") -> None:
    """Create the views, and renew them whenever ``wh`` commits another star."""
    create_views(wh, schema)

    def follow() -> None:
        if wh.commit_note("gold") != wh.current_version("platinum"):
            create_views(wh, schema)
    wh.after_commit.append(follow)


def view_totals(spark, schema: str = "gold") -> DataFrame:
    """Rows and totals of each published view, read through its name; all views must agree on the totals."""
    detail = spark.table(f"{schema}.{DETAIL_VIEW}")
    injuries, fatalities = F.col("InjuriesCount"), F.col("FatalitiesCount")
    whole = lambda column: F.coalesce(F.sum(column.cast("long")), F.lit(0))
    rows = F.count(F.lit(1))
    figures = [rows, whole(zero_if_null(injuries)), whole(zero_if_null(fatalities)), F.count_if(has_fatalities(fatalities)),
               F.count_if(has_casualties(injuries, fatalities))]
    totals = [detail.agg(F.lit(DETAIL_VIEW).alias("ViewName"), rows.alias("RowCount"), *(f.alias(n) for f, n in zip(figures, TOTALS)))]
    totals += [spark.table(f"{schema}.{name}").agg(F.lit(name).alias("ViewName"), rows.alias("RowCount"),
                                                   *(whole(F.col(n)).alias(n) for n in TOTALS)) for name in YEARLY_VIEWS]
    return union_all(totals)
