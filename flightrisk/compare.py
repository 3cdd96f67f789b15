"""Compare a Spark result with a DuckDB statement over the same raw tables.

Used by the test suite: both sides are reduced to sorted lists of normalised
rows (decimals and dates as text, floats rounded) and compared as multisets.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame

RAW_AND_LOG_TABLES = ["ref_operator", "ref_airport", "ref_aircraft", "incident_reports",
                      "incident_report_updates", "run_log", "step_log", "step_table_count_log"]


def _norm(v, float_digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, float_digits)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else format(v, "f").rstrip("0")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), float_digits)
    return v


def normalise(rows, float_digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, float_digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_rows(sql: str, source_dir: str, tables=RAW_AND_LOG_TABLES):
    import duckdb
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df: DataFrame, sql: str, source_dir: str, float_digits: int = 6) -> list[str]:
    """Differences between ``df`` and ``sql`` (empty when they agree)."""
    cols, expected = duckdb_rows(sql, source_dir)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark {df.columns} duckdb {cols}")
        return problems
    got = normalise(df.collect(), float_digits)
    want = normalise(expected, float_digits)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        problems.append(f"rows differ: spark {len(got)} duckdb {len(want)}; "
                        f"missing {missing}; extra {extra}")
    return problems
