"""Casualty flags, severity buckets and exactly rounded rates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity buckets of the risk block; other labels count in no bucket.
SEVERITY_BUCKETS = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def has_injuries(inj: Column) -> Column:
    return zero_if_null(inj) > 0


def has_fatalities(fat: Column) -> Column:
    return zero_if_null(fat) > 0


def has_casualties(inj: Column, fat: Column) -> Column:
    return has_injuries(inj) | has_fatalities(fat)


def casualty_flags(inj: Column, fat: Column) -> list[Column]:
    """HasInjuriesFlag, HasFatalitiesFlag, HasCasualtiesFlag (0/1) and the total."""
    return [
        has_injuries(inj).cast("int").alias("HasInjuriesFlag"),
        has_fatalities(fat).cast("int").alias("HasFatalitiesFlag"),
        has_casualties(inj, fat).cast("int").alias("HasCasualtiesFlag"),
        (zero_if_null(inj) + zero_if_null(fat)).alias("TotalCasualtiesCount"),
    ]


def mask_label(c: Column, sentinel: str) -> Column:
    """Show a label as NULL when it equals the sentinel, ignoring case and trailing spaces."""
    return F.when(F.upper(F.rtrim(c)) != F.lit(sentinel.upper()), c)


def rounded_ratio(num: Column, den: Column, scale: int = 4, precision: int = 10) -> Column:
    """num / den rounded half up (away from zero) to ``scale`` places, exactly.

    Integer arithmetic only, so no value passes through floating point and no
    double rounding occurs.  A zero or NULL denominator gives NULL.
    """
    unit = 10 ** scale
    n = num.cast("long")
    d = den.cast("long")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    an, ad = F.abs(n), F.abs(d)
    q = F.call_function("div", an * (2 * unit) + ad, ad * 2)
    value = (q * sign).cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-scale))
    return F.when(d != 0, value.cast(f"decimal({precision},{scale})"))
