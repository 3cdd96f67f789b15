"""Layer storage and the loads that fill it.

Tables are written into a fresh version folder ``<root>/<layer>/v=<id>/<table>``.  A commit is
one small file below ``<root>/_commits`` that names the folder of every current table, of all
layers.  Readers take the newest commit, so a failed or interrupted load leaves everything
readable as it was, a rerun never appends, a single table can be replaced alone, and tables of
several layers can change at the same moment.  One process at a time may write.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from flightrisk import storage
from flightrisk.plans import silver as sv
from flightrisk.plans import star as st

COMMITS = "_commits"
SILVER_TABLES = ["RefOperator", "RefAirport", "RefAircraft", "IncidentReports"]
PLATINUM_TABLES = st.DIM_NAMES + ["FactIncidents"]
BRONZE_TABLES = ["ref_operator", "ref_airport", "ref_aircraft", "incident_reports"]


class LayerFailed(RuntimeError):
    """A layer could not be built or did not pass its checks; nothing was published."""


def now_seconds() -> str:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0).isoformat(sep=" ")


def new_version_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_concurrently(tasks: dict[str, Callable[[], object]], workers: int = 8) -> dict[str, object]:
    """Run independent Spark actions from driver threads and return their results.

    Small jobs (dimension writes, checks, counts) then share the cluster instead
    of running one after another; the first failure is re-raised.
    """
    with ThreadPoolExecutor(max_workers=min(workers, max(1, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


class Warehouse:
    """Versioned tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written: set[str] = set()          # version folders made by this object
        self.after_commit: list[Callable[[], object]] = []

    def state(self) -> dict[str, dict]:
        """Per layer its ``version``, ``note`` and ``tables`` (name to folder), as last committed."""
        names = [name for name, _, _ in storage.list_files(self.spark, f"{self.root}/{COMMITS}") if name.endswith(".json")]
        return json.loads(storage.read_marker(self.spark, f"{self.root}/{COMMITS}/{max(names)}")) if names else {}

    def publish(self, state: dict[str, dict]) -> None:
        """Make ``state`` the current one: the file appears under its name only when complete."""
        storage.write_whole(self.spark, f"{self.root}/{COMMITS}/{new_version_id()}.json", json.dumps(state, indent=1))
        for follow in self.after_commit:
            follow()

    def current_version(self, layer: str) -> str | None:
        return self.state().get(layer, {}).get("version")

    def commit_note(self, layer: str) -> str | None:
        """The note stored when ``layer`` was last committed as a whole."""
        return self.state().get(layer, {}).get("note")

    def tables(self, layer: str, names: list[str] | None = None) -> dict[str, DataFrame]:
        """The current tables of a layer, all from one commit."""
        folders = self.state().get(layer, {}).get("tables", {})
        missing = [name for name in names or [] if name not in folders]
        if missing or not folders:
            raise LayerFailed(f"no committed {layer} layer with {missing or 'tables'} under {self.root}")
        return {name: self.spark.read.parquet(folders[name]) for name in names or folders}

    def table(self, layer: str, name: str) -> DataFrame:
        return self.tables(layer, [name])[name]

    def silver(self) -> dict[str, DataFrame]:
        return self.tables("silver", SILVER_TABLES)

    def star(self) -> dict[str, DataFrame]:
        return self.tables("platinum", PLATINUM_TABLES)

    def begin(self, layer: str) -> "LayerWrite":
        return LayerWrite(self, layer)

    def branch(self, root: str) -> "Warehouse":
        """Another warehouse that starts with this one's current tables, without copying them."""
        other = Warehouse(self.spark, root)
        other.publish(self.state())
        return other


class LayerWrite:
    """Writes tables of one new layer version; a commit publishes them."""

    def __init__(self, warehouse: Warehouse, layer: str):
        self.wh = warehouse
        self.layer = layer
        self.version = f"v={new_version_id()}"
        self.path = f"{warehouse.root}/{layer}/{self.version}"
        self.written: dict[str, DataFrame] = {}
        warehouse.written.add(self.path)

    def write(self, name: str, df: DataFrame, sort_within: list[str] | None = None) -> DataFrame:
        """Write one table and return it read back from storage (lineage cut)."""
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        out.write.mode("overwrite").parquet(f"{self.path}/{name}")
        stored = self.wh.spark.read.parquet(f"{self.path}/{name}")
        self.written[name] = stored
        return stored

    def counts(self) -> dict[str, int]:
        return run_concurrently({name: df.count for name, df in self.written.items()})

    def commit(self, note: str = "") -> None:
        """Publish this version as the whole layer; ``note`` is kept with it (e.g. the input fingerprint)."""
        tables = {name: f"{self.path}/{name}" for name in self.written}
        self.wh.publish(self.wh.state() | {self.layer: {"version": self.version, "note": note, "tables": tables}})


def replace_tables(*writes: LayerWrite) -> None:
    """Publish the written tables of one or more layers at the same moment; all other tables stay."""
    state = writes[0].wh.state()
    for write in writes:
        layer = state.get(write.layer, {"note": "", "tables": {}})
        tables = layer["tables"] | {name: f"{write.path}/{name}" for name in write.written}
        state[write.layer] = layer | {"version": write.version, "tables": tables}
    writes[0].wh.publish(state)


RawReader = Callable[[str], DataFrame]


def load_silver(wh: Warehouse, raw: RawReader, load_time: str | None = None,
                note: str = "") -> dict[str, int]:
    """Build the four silver tables from the raw tables as one unit.

    All four share one load time.  Aircraft is written before incidents, which
    take operator and type from the stored aircraft table of the same run.
    """
    load_time = load_time or now_seconds()
    w = wh.begin("silver")
    masters = run_concurrently({
        spec.name: (lambda spec=spec: w.write(spec.name, sv.build_master(raw(spec.raw), spec,
                                                                         load_time)))
        for spec in (sv.OPERATOR, sv.AIRPORT, sv.AIRCRAFT)})
    aircraft = masters["RefAircraft"]
    w.write("IncidentReports", sv.build_incidents(raw("incident_reports"), aircraft, load_time),
            sort_within=["IncidentId"])
    counts = w.counts()
    w.commit(note)
    return counts


def load_platinum(wh: Warehouse, silver: dict[str, DataFrame],
                  check: Callable[[dict[str, DataFrame], dict[str, DataFrame]], list] | None = None,
                  note: str = "") -> dict[str, int]:
    """Build the eleven dimensions and the fact; publish only if ``check`` finds nothing.

    ``check(silver, star)`` returns a list of violations (empty when healthy).
    """
    w = wh.begin("platinum")
    dims = st.build_dimensions(silver, parallel=run_concurrently)
    stored = run_concurrently({name: (lambda name=name: w.write(name, dims[name]))
                               for name in st.DIM_NAMES})
    stored["FactIncidents"] = w.write("FactIncidents",
                                      st.fact_incidents(silver["IncidentReports"], stored),
                                      sort_within=["DateKey"])
    if check is not None:
        problems = check(silver, stored)
        if problems:
            raise LayerFailed(f"platinum constraint violations: {problems[:10]}")
    counts = w.counts()
    w.commit(note)
    return counts
