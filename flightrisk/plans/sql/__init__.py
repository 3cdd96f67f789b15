"""DuckDB SQL that states what the warehouse queries return.

Each ``<query>.sql`` file is the final statement of one query; its first line
``-- uses: ...`` names the shared CTE files it builds on (silver, star), and
``{risk_block}`` stands for the 14 risk-block columns; a ``-- recursive`` line
allows recursive CTEs.  ``expected_sql``
assembles the runnable statement; the raw tables are expected as views under
their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent
SHARED = ("silver_tables", "star_tables", "risk_block", "update_tables")


def _read(name: str) -> str:
    if name == "update_tables":
        return _update_tables()
    return (SQL_DIR / f"{name}.sql").read_text()


def _update_tables() -> str:
    """The silver incident CTEs applied to the update batch (``silver_updates``).

    Needs ``silver_tables`` first (for the aircraft master).
    """
    text = (SQL_DIR / "silver_tables.sql").read_text()
    start = text.index("inc_ranked AS (")
    incidents = text[start:]
    for old, new in (("incident_reports", "incident_report_updates"), ("inc_", "upd_"),
                     ("silver_incidents", "silver_updates")):
        incidents = incidents.replace(old, new)
    return incidents


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def expected_sql(name: str) -> str:
    text = _read(name)
    first = text.splitlines()[0]
    uses = first.split(":", 1)[1].split() if first.startswith("-- uses:") else []
    body = _body(text).replace("{risk_block}", _body(_read("risk_block")))
    if not uses:
        return body
    ctes = ",\n".join(_body(_read(u)) for u in uses)
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    recursive = "RECURSIVE " if "-- recursive" in text.splitlines() else ""
    return f"WITH {recursive}{ctes}{joiner}{body}"


def available() -> list[str]:
    """Queries whose full result is stated (``*_columns`` files state all but the load time)."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql")
                  if p.stem not in SHARED and not p.stem.endswith("_columns"))


def without_load_time() -> list[str]:
    """Silver queries whose SQL states every column except DwhLoadDate."""
    return sorted(p.stem[: -len("_columns")] for p in SQL_DIR.glob("*_columns.sql"))
