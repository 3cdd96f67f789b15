"""Calendar attributes of a date (English names, Sunday is weekday 1)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """yyyyMMdd as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(d: Column) -> list[Column]:
    """DateKey, Date, Year, Quarter, Month, MonthName, Day, WeekdayNum, WeekdayName."""
    return [
        date_key(d).alias("DateKey"),
        d.alias("Date"),
        F.year(d).alias("Year"),
        F.quarter(d).alias("Quarter"),
        F.month(d).alias("Month"),
        F.date_format(d, "MMMM").alias("MonthName"),
        F.dayofmonth(d).alias("Day"),
        F.dayofweek(d).alias("WeekdayNum"),
        F.date_format(d, "EEEE").alias("WeekdayName"),
    ]


def year_of_date_key(key: Column) -> Column:
    """Year encoded in a DateKey; the Unknown key -1 stands for 1900."""
    return F.when(key == -1, F.lit(1900)).otherwise(F.floor(key / 10000)).cast("int")
