"""Edge values of the silver cleaning rules."""

import datetime as dt
from decimal import Decimal

import pytest

from flightrisk.functions import cleaning as cl


def one(spark, value, rule):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(rule("v").alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", [
    ("52", 52), (" 12", 12), ("-1", -1), ("+7", 7), ("2.0", None), ("N/A", None),
    ("none", None), ("", None), (None, None), ("1e3", None), ("\t5", None),
    ("99999999999", None),
])
def test_int_strict(spark, value, expected):
    assert one(spark, value, cl.int_strict) == expected


@pytest.mark.parametrize("value,expected", [
    ("52.0", 52), ("52.99", 52), ("52.999", 53), ("-3.7", -3), ("12.99", 12), ("72.999", 73),
    ("-4", -4), ("N/A", None), ("two", None), (".5", 0), ("5.", 5), ("1e3", None), ("", None),
])
def test_num_to_int(spark, value, expected):
    assert one(spark, value, cl.num_to_int) == expected


@pytest.mark.parametrize("value,expected", [
    ("2", 2), ("200", 200), ("300", None), ("-1", None), ("two", None), ("2.0", None),
])
def test_small_count(spark, value, expected):
    assert one(spark, value, cl.small_count) == expected


@pytest.mark.parametrize("value,expected", [
    ("12.3456785", Decimal("12.345679")), ("-8.4397488", Decimal("-8.439749")),
    ("1234.5", None), ("999.9999995", None), ("east", None), ("N/A", None), ("", None),
])
def test_coordinate(spark, value, expected):
    assert one(spark, value, cl.coordinate) == expected


@pytest.mark.parametrize("value,expected", [
    ("1", True), ("true", True), (" Y", True), ("yes", True), ("0", False), ("FALSE", False),
    ("n", False), ("No", False), ("t", None), ("", None), (None, None),
])
def test_flag(spark, value, expected):
    assert one(spark, value, cl.flag) == expected


@pytest.mark.parametrize("value,expected", [
    ("na", "NORTH AMERICA"), (" apac", "ASIA PACIFIC"), ("EU ", "EUROPE"), ("latam", "LATIN AMERICA"),
    ("Mea", "MIDDLE EAST AND AFRICA"), ("Oceania", "OCEANIA"), ("", None),
])
def test_region(spark, value, expected):
    assert one(spark, value, cl.region) == expected


@pytest.mark.parametrize("value,expected", [
    ("2024-03-05", dt.date(2024, 3, 5)),
    ("2024-03-05 13:05:00", dt.date(2024, 3, 5)),
    ("2024-3-5 7:30", dt.date(2024, 3, 5)),
    ("2024-03-05T13:05:00.123", dt.date(2024, 3, 5)),
    ("3/5/2024 7:30", dt.date(2024, 3, 5)),
    ("3/5/2024", dt.date(2024, 3, 5)),
    ("12/31/2023 11:59 PM", dt.date(2023, 12, 31)),
    ("2024/03/05", dt.date(2024, 3, 5)),
    ("20240305", dt.date(2024, 3, 5)),
    (" 2024-03-05 ", dt.date(2024, 3, 5)),
    ("2019-02-30", None), ("2000-02-30", None), ("05.03.2024", None), ("N/A", None), ("", None),
    ("2024-03-05 junk", None), ("2024-03", None), ("2024-03-05 24:00", None),
    ("13/5/2024", None), ("2024-03-05T13:05", None),
])
def test_event_date(spark, value, expected):
    assert one(spark, value, cl.event_date) == expected


def test_text_and_code_trim_spaces_only(spark):
    df = spark.createDataFrame([(" ab\t ",), ("   ",), (None,)], "v string")
    got = [tuple(r) for r in df.select(cl.text("v"), cl.code("v"), cl.is_blank("v")).collect()]
    assert got == [("ab\t", "AB\t", False), (None, None, True), (None, None, True)]


def test_record_time_is_zone_less(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("3/10/2024 2:30",), ("junk",)], "v string")
        got = [r[0] for r in df.select(
            cl.record_time("v", cl.INCIDENT_CREATED_FORMATS).cast("string")).collect()]
        assert got == ["2024-03-10 02:30:00", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
