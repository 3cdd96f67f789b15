"""Reporting views over the star: yearly risk per member, and incident detail.

Each view aggregates the fact first, keyed by (year, member key), and attaches
member attributes afterwards: the key is unique in its dimension, so this
equals grouping by all attributes but shuffles far fewer, narrower rows.  The
date and severity dimensions are broadcast (size-checked), so the only shuffle
is the partial aggregate on the small (year, key) domain; a hot operator or
airport is combined map-side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightrisk.functions.risk import casualty_flags, mask_label
from flightrisk.operators.aggregates import finish_risk, risk_aggregates
from flightrisk.operators.joins import lookup
from flightrisk.plans.star import CATEGORY_DIMS

Star = dict[str, DataFrame]


def dated_fact(star: Star, *columns: str, severity: bool = True) -> DataFrame:
    """Fact columns plus IncidentYear (the date dimension's Year) and, if asked, SeverityLevel.

    Spark does not drop an unused outer join, so callers that never look at
    severity pass ``severity=False`` and skip that join.
    """
    fact = star["FactIncidents"].select("DateKey", "SeverityKey", "InjuriesCount",
                                        "FatalitiesCount", *columns)
    dates = star["DimDate"].select(F.col("DateKey").alias("_dk"),
                                    F.col("Year").alias("IncidentYear"))
    out = fact.join(dates, fact["DateKey"] == dates["_dk"], "left").drop("_dk")
    if severity:
        sev = star["DimSeverity"].select(F.col("SeverityKey").alias("_sk"),
                                        "SeverityLevel")
        out = out.join(sev, out["SeverityKey"] == sev["_sk"], "left").drop("_sk")
    return out


def _risk_by(star: Star, key: str) -> DataFrame:
    base = dated_fact(star, key)
    return base.groupBy("IncidentYear", key).agg(
        *risk_aggregates(F.col("InjuriesCount"), F.col("FatalitiesCount"), F.col("SeverityLevel")))


def _member_view(star: Star, dim_name: str, key: str, attributes: list) -> DataFrame:
    """Risk block per (year, key), then the member's attributes by key lookup.

    ``attributes`` holds column names or (output name, expression) pairs.
    """
    agg = _risk_by(star, key)
    cols = [F.col(a) if isinstance(a, str) else a[1].alias(a[0]) for a in attributes]
    names = [a if isinstance(a, str) else a[0] for a in attributes]
    dim = star[dim_name].select(F.col(key).alias("_mk"), *cols)
    out = lookup(agg, dim, key, "_mk")
    return finish_risk(out, ["IncidentYear", key, *names])


def operator_safety(star: Star) -> DataFrame:
    """Yearly risk block per operator, with operator attributes."""
    return _member_view(star, "DimOperator", "OperatorKey", [
        "OperatorCode",
        ("OperatorName", mask_label(F.col("OperatorName"), "Unknown Operator")),
        "OperatorType",
        ("OperatorCountry", F.col("Country")),
        "Alliance",
        ("OperatorIsActive", F.col("IsActive")),
    ])


def airport_risk(star: Star) -> DataFrame:
    """Yearly risk block per airport, with airport attributes."""
    return _member_view(star, "DimAirport", "AirportKey", [
        "AirportCode",
        "IataCode",
        ("AirportName", mask_label(F.col("AirportName"), "Unknown Airport")),
        ("AirportCity", F.col("City")),
        ("AirportStateProvince", F.col("StateProvince")),
        ("AirportCountry", F.col("Country")),
        ("AirportRegion", F.col("Region")),
        "AirportType",
        ("AirportIsActive", F.col("IsActive")),
    ])


def aircraft_risk(star: Star) -> DataFrame:
    """Yearly risk block per airframe, with aircraft attributes."""
    return _member_view(star, "DimAircraft", "AircraftKey", [
        "AircraftRegistration",
        "AircraftTypeCode",
        ("AircraftManufacturer", mask_label(F.col("Manufacturer"), "Unknown")),
        ("AircraftModel", mask_label(F.col("Model"), "Unknown")),
        ("AircraftManufactureYear", F.col("ManufactureYear")),
        ("AircraftEngineType", F.col("EngineType")),
        ("AircraftEngineCount", F.col("EngineCount")),
        ("AircraftMaxSeatingCapacity", F.col("MaxSeatingCapacity")),
        "AircraftCategory",
        ("AircraftIsActive", F.col("IsActive")),
    ])


def _label_view(star: Star, dim_name: str, key: str, label: str) -> DataFrame:
    return _member_view(star, dim_name, key,
                        [(label, mask_label(F.col(label), "Unknown"))])


def phase_of_flight_risk(star: Star) -> DataFrame:
    """Yearly risk block per flight phase."""
    return _label_view(star, "DimPhaseOfFlight", "PhaseOfFlightKey", "PhaseOfFlight")


def weather_impact(star: Star) -> DataFrame:
    """Yearly risk block per weather condition."""
    return _label_view(star, "DimWeatherCondition", "WeatherConditionKey", "WeatherCondition")


def event_type_risk(star: Star) -> DataFrame:
    """Yearly risk block per event type."""
    return _label_view(star, "DimEventType", "EventTypeKey", "EventType")


def casualty_totals_by_year(star: Star) -> DataFrame:
    """Whole-industry risk block per year."""
    agg = dated_fact(star).groupBy("IncidentYear").agg(
        *risk_aggregates(F.col("InjuriesCount"), F.col("FatalitiesCount"), F.col("SeverityLevel")))
    return finish_risk(agg, ["IncidentYear"])


# Attributes of the detail view: per dimension its key and, by output name, the columns shown.
DETAIL = {
    "DimDate": ("DateKey", {
        "IncidentDate": "Date", "IncidentYear": "Year", "IncidentQuarter": "Quarter", "IncidentMonth": "Month",
        "IncidentMonthName": "MonthName", "IncidentDay": "Day", "IncidentWeekdayNum": "WeekdayNum",
        "IncidentWeekdayName": "WeekdayName"}),
    "DimAirport": ("AirportKey", {
        "AirportCode": "AirportCode", "IataCode": "IataCode", "AirportName": "AirportName", "AirportCity": "City",
        "AirportStateProvince": "StateProvince", "AirportCountry": "Country", "AirportRegion": "Region",
        "AirportLatitude": "Latitude", "AirportLongitude": "Longitude", "AirportElevationFt": "ElevationFt",
        "AirportType": "AirportType", "AirportIsActive": "IsActive"}),
    "DimOperator": ("OperatorKey", {
        "OperatorCode": "OperatorCode", "OperatorName": "OperatorName", "OperatorType": "OperatorType",
        "OperatorCountry": "Country", "OperatorFoundedYear": "FoundedYear", "OperatorFleetSize": "FleetSize",
        "OperatorAlliance": "Alliance", "OperatorIsActive": "IsActive"}),
    "DimAircraft": ("AircraftKey", {
        "AircraftRegistration": "AircraftRegistration", "AircraftTypeCode": "AircraftTypeCode",
        "AircraftManufacturer": "Manufacturer", "AircraftModel": "Model", "AircraftManufactureYear": "ManufactureYear",
        "AircraftEngineType": "EngineType", "AircraftEngineCount": "EngineCount",
        "AircraftMaxSeatingCapacity": "MaxSeatingCapacity", "AircraftCategory": "AircraftCategory",
        "AircraftIsActive": "IsActive"}),
    **{spec.name: (spec.key, {spec.column: spec.column}) for spec in CATEGORY_DIMS},
}


def incident_detail(star: Star) -> DataFrame:
    """One row per incident with every dimension attribute (66 columns), nothing masked."""
    df, shown = star["FactIncidents"], []
    for name, (key, attributes) in DETAIL.items():
        side = star[name].select(F.col(key).alias("_member"), *(F.col(c).alias(out) for out, c in attributes.items()))
        df = lookup(df, side, key, "_member").drop("_member")
        shown += [key, *attributes]
    return df.select("IncidentId", "ReportNumber", "FlightNumber", *shown, "InjuriesCount", "FatalitiesCount",
                     *casualty_flags(F.col("InjuriesCount"), F.col("FatalitiesCount")), "Narrative")
