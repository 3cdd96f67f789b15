"""Cleaning rules that turn raw text into typed silver values.

Every rule is a native Column expression, so it stays inside whole-stage code
generation.  ``trim`` removes spaces only (tabs and no-break spaces stay).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

ColumnLike = Column | str

# All patterns end in \z: $ would let a final line break pass.
# Integer text: optional sign and digits only ('2.0' and '1e3' are rejected).
INT_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal text: optional sign, digits, at most one point.
NUM_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

TRUE_TOKENS = ["1", "TRUE", "Y", "YES"]
FALSE_TOKENS = ["0", "FALSE", "N", "NO"]

# Region codes of the airport master and their spelled-out names.
REGION_NAMES = {
    "NA": "NORTH AMERICA",
    "APAC": "ASIA PACIFIC",
    "EU": "EUROPE",
    "LATAM": "LATIN AMERICA",
    "MEA": "MIDDLE EAST AND AFRICA",
}

# Accepted event date-time shapes; each keeps year, month and day in groups 1-3
# (month-first texts are reordered below).  Hours, minutes and seconds are
# range-checked by the pattern; the calendar date is checked by the parser.
_H24 = r"(?:[01]?[0-9]|2[0-3])"
_H12 = r"(?:0?[1-9]|1[0-2])"
_MI = r"[0-5][0-9]"
_YMD_DASH = (rf"^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})"
             rf"(?: {_H24}:{_MI}(?::{_MI}(?:[.][0-9]+)?)?|T{_H24}:{_MI}:{_MI}(?:[.][0-9]+)?)?\z")
_YMD_SLASH = rf"^([0-9]{{4}})/([0-9]{{1,2}})/([0-9]{{1,2}})(?: {_H24}:{_MI}(?::{_MI})?)?\z"
_YMD_COMPACT = r"^([0-9]{4})([0-9]{2})([0-9]{2})\z"
_MDY = (rf"^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})"
        rf"(?: {_H24}:{_MI}(?::{_MI})?| {_H12}:{_MI}(?::{_MI})? [AaPp][Mm])?\z")
EVENT_DATE_PATTERNS = {"ymd_dash": _YMD_DASH, "ymd_slash": _YMD_SLASH,
                       "ymd_compact": _YMD_COMPACT, "mdy": _MDY}

# Record-time formats of the sources, used only to order repeated records.
MASTER_CREATED_FORMATS = ["M/d/yyyy H:mm"]
INCIDENT_CREATED_FORMATS = ["M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss"]


def _c(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text(c: ColumnLike) -> Column:
    """TEXT: trim spaces, blank to NULL, case kept."""
    return F.nullif(F.trim(_c(c)), F.lit(""))


def code(c: ColumnLike) -> Column:
    """CODE: trim spaces, upper-case, blank to NULL."""
    return F.upper(text(c))


def narrative(c: ColumnLike) -> Column:
    """Narratives: lower-cased, trimmed, blank to NULL."""
    return F.lower(text(c))


def is_blank(c: ColumnLike) -> Column:
    """True when the value is NULL, empty or only spaces."""
    return text(c).isNull()


def int_strict(c: ColumnLike) -> Column:
    """INT: integer text within int range, else NULL; negatives kept."""
    t = F.trim(_c(c))
    return F.when(t.rlike(INT_PATTERN), t.try_cast(IntegerType()))


def num_to_int(c: ColumnLike) -> Column:
    """NUM: decimal text rounded half up to 2 places, then truncated toward zero."""
    t = F.trim(_c(c))
    return F.when(t.rlike(NUM_PATTERN),
                  t.try_cast(DecimalType(18, 2)).try_cast(IntegerType()))


def small_count(c: ColumnLike) -> Column:
    """INT limited to 0..255, else NULL."""
    n = int_strict(c)
    return F.when(n.between(0, 255), n)


def coordinate(c: ColumnLike) -> Column:
    """Decimal text rounded half up to 6 places; NULL if junk or 1000 or more."""
    t = F.trim(_c(c))
    return F.when(t.rlike(NUM_PATTERN), t.try_cast(DecimalType(9, 6)))


def flag(c: ColumnLike) -> Column:
    """FLAG: 1/TRUE/Y/YES true, 0/FALSE/N/NO false, anything else NULL."""
    v = code(c)
    return F.when(v.isin(TRUE_TOKENS), F.lit(True)).when(v.isin(FALSE_TOKENS), F.lit(False))


def recode(c: ColumnLike, mapping: dict[str, str]) -> Column:
    """Replace values found in ``mapping``; other values (and NULL) pass through."""
    v = _c(c)
    out = None
    for old, new in mapping.items():
        out = F.when(v == old, F.lit(new)) if out is None else out.when(v == old, F.lit(new))
    return v if out is None else out.otherwise(v)


def region(c: ColumnLike) -> Column:
    """CODE, with region codes spelled out; other labels pass through."""
    return recode(code(c), REGION_NAMES)


def event_date(c: ColumnLike) -> Column:
    """Date of an event date-time text in one of the accepted shapes, else NULL.

    The whole trimmed text must match; the time of day is dropped; impossible
    dates such as 2019-02-30 give NULL.
    """
    t = F.trim(_c(c))
    y = m = d = None
    for name, pattern in EVENT_DATE_PATTERNS.items():
        groups = (3, 1, 2) if name == "mdy" else (1, 2, 3)
        hit = t.rlike(pattern)
        parts = [F.regexp_extract(t, pattern, g) for g in groups]
        if y is None:
            y, m, d = (F.when(hit, p) for p in parts)
        else:
            y, m, d = (acc.when(hit, p) for acc, p in zip((y, m, d), parts))
    ymd = F.concat_ws("-", y, m, d)
    return F.try_to_date(ymd, "yyyy-M-d")


def record_time(c: ColumnLike, formats: list[str]) -> Column:
    """Parse a source record time with the first matching format, else NULL.

    The result is a zone-less ``timestamp_ntz``, so the order of record times
    never depends on the session time zone (no daylight-saving gaps).  The
    ``try_`` parse decides validity, so unreadable text gives NULL even under
    ANSI mode.
    """
    parsed = [F.when(F.try_to_timestamp(_c(c), F.lit(fmt)).isNotNull(),
                     F.to_timestamp_ntz(_c(c), F.lit(fmt))) for fmt in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def seconds_since_epoch(ts: Column) -> Column:
    """Whole seconds of a ``timestamp_ntz`` since 1970-01-01 00:00:00 (zone-less)."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def fold_key(c: ColumnLike) -> Column:
    """Key comparison that ignores case and trailing spaces."""
    return F.upper(F.rtrim(_c(c)))
