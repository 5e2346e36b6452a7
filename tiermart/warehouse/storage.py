"""Versioned, layered table storage on any Hadoop-compatible file system.

Every write goes to a fresh version folder ``<root>/<layer>/<table>/<version>``
through Spark's file commit protocol, so a failed or interrupted write never
touches the version readers use. A table only becomes current when a row
naming its folder is appended to the catalog log ``<root>/_catalog``, itself a
Parquet table. Objects that must change together (the three star tables) are
published by one append of one file, so readers see all of them or none.

SQL users query the same versions as ``gold.fact_sales`` or
``gold.report_customers``. These names are views that look up the current
version in the catalog log whenever they are read, so a publication switches
all of them at once, in every session.

A table can also grow: ``append`` writes just the new rows, and the table's
current version is then made of several folders.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tiermart.sources.descriptions import GOLD_DESCRIPTIONS

CATALOG_SCHEMA = StructType([
    StructField("layer", StringType()),
    StructField("table_name", StringType()),
    StructField("kind", StringType()),
    StructField("location", StringType()),
    StructField("definition", StringType()),
    StructField("row_count", LongType()),
    StructField("published_at", TimestampType()),
    StructField("sequence", LongType()),
    StructField("load_id", StringType()),
])

REPLACED = "replaced whole "  # begins the load ids of publications that leave nothing of the versions before
MOST_FOLDERS = 64  # of one table version, before they are merged
COMPRESSION = "zstd"  # of stored tables: a quarter smaller than by Spark's default
VERSION = "version"  # names the folders of a table's versions; Spark reads it as a partition column


@dataclass(frozen=True)
class Entry:
    """One published object: a stored table or a view (``definition``).

    ``location`` holds the table's folders, one a line.
    """

    layer: str
    table_name: str
    kind: str
    location: str | None
    definition: str | None
    row_count: int


@dataclass(frozen=True)
class Written:
    """A table version written but not yet published."""

    layer: str
    table_name: str
    location: str
    row_count: int
    seconds: float

    def entry(self) -> Entry:
        return Entry(self.layer, self.table_name, "table", self.location, None, self.row_count)


class Warehouse:
    """Layered tables under ``root`` with atomic publication and a catalog mirror."""

    def __init__(self, spark: SparkSession, root: str, namespace_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = namespace_prefix
        self._current: dict[tuple[str, str], Entry] = {}
        self._frames: dict[str, DataFrame] = {}
        self._restore()

    # ------------------------------------------------------------ catalog log

    @property
    def catalog_path(self) -> str:
        return f"{self.root}/_catalog"

    def _restore(self) -> None:
        """Reload the current versions from the catalog log (one row per object)."""
        try:
            log = self.spark.read.schema(CATALOG_SCHEMA).parquet(self.catalog_path)
        except AnalysisException:
            return
        latest = log.groupBy("layer", "table_name").agg(
            F.max_by(F.struct(*[c for c in CATALOG_SCHEMA.names]), "sequence").alias("e")
        ).select("e.*")
        for row in latest.collect():
            self._current[(row.layer, row.table_name)] = Entry(
                row.layer, row.table_name, row.kind, row.location, row.definition, row.row_count
            )
        for entry in self._current.values():
            self._register(entry)

    def publish(self, entries: list[Entry], load_id: str | None = None) -> None:
        """Make ``entries`` current together: one append of one file to the catalog log."""
        if not entries:
            return
        now = dt.datetime.now()
        seq = time.time_ns()
        load_id = load_id or f"{REPLACED}{uuid.uuid4().hex}"
        rows = [
            (e.layer, e.table_name, e.kind, e.location, e.definition, e.row_count, now, seq, load_id)
            for e in entries
        ]
        self.spark.createDataFrame(rows, CATALOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.catalog_path
        )
        for e in entries:
            self._current[(e.layer, e.table_name)] = e
        for e in entries:
            self._register(e)

    def entries(self, layers: tuple[str, ...] | None = None) -> list[Entry]:
        """Current objects, optionally of the given layers only."""
        return [e for (layer, _), e in sorted(self._current.items()) if layers is None or layer in layers]

    def has_load(self, load_id: str, layer: str, table_name: str) -> bool:
        """Whether a table still holds the rows of ``load_id``: it was published since the table was last replaced whole."""
        try:
            log = self.spark.read.schema(CATALOG_SCHEMA).parquet(self.catalog_path)
        except AnalysisException:
            return False
        last = lambda these: F.coalesce(F.max(F.when(these, F.col("sequence"))), F.lit(0))
        mine = log.filter((F.col("layer") == layer) & (F.col("table_name") == table_name))
        return mine.agg(last(F.col("load_id") == load_id) > last(F.startswith("load_id", F.lit(REPLACED)))).first()[0]

    def has(self, layer: str, table_name: str) -> bool:
        return (layer, table_name) in self._current

    def row_count(self, layer: str, table_name: str) -> int:
        """Rows of the current version, as counted when it was written."""
        return self._current[(layer, table_name)].row_count

    def location(self, layer: str, table_name: str) -> str:
        """The folders of the current version, one a line."""
        return self._current[(layer, table_name)].location

    # ------------------------------------------------------------- reading

    def table(self, layer: str, table_name: str) -> DataFrame:
        """The current version of a stored table or view."""
        try:
            entry = self._current[(layer, table_name)]
        except KeyError:
            raise KeyError(f"{layer}.{table_name} has not been published under {self.root}") from None
        if entry.kind == "view":
            return self.spark.table(self.qualified(layer, table_name))
        return self.read(entry.location)

    def read(self, location: str) -> DataFrame:
        """The rows of a table version, published or not.

        Its folders never change once written, so their file listing and
        schema are resolved once and the frame is reused.
        """
        if location not in self._frames:
            self._frames[location] = self.spark.read.parquet(*location.split("\n"))
        return self._frames[location]

    # ------------------------------------------------------------- writing

    def new_location(self, layer: str, table_name: str) -> str:
        version = f"v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        return f"{self.root}/{layer}/{table_name}/{VERSION}={version}"

    def write(self, layer: str, table_name: str, df: DataFrame, part: str = "") -> Written:
        """Write ``df`` as a new, unpublished version; rows are counted during the write.

        ``part`` names the partition folder that holds the rows, where a table's versions have them.
        """
        started = time.perf_counter()
        location = self.new_location(layer, table_name) + part
        counted = Observation(f"rows_{layer}_{table_name}_{uuid.uuid4().hex[:6]}")
        df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(location, compression=COMPRESSION)
        rows = int(counted.get["rows"])
        return Written(layer, table_name, location, rows, time.perf_counter() - started)

    def extended(self, added: Written) -> Written:
        """``added`` together with the rows of the table's current version.

        Nothing is rewritten until the version has many folders; they are then merged into one.
        """
        now = self._current[(added.layer, added.table_name)]
        whole = replace(added, location=f"{now.location}\n{added.location}", row_count=now.row_count + added.row_count)
        if whole.location.count("\n") < MOST_FOLDERS:
            return whole
        _, slash, part = added.location.partition(f"/{VERSION}=")[2].partition("/")
        return self.write(added.layer, added.table_name, self.read(whole.location), slash + part)

    # ----------------------------------------------------- session catalog

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, table_name: str) -> str:
        return f"{self.namespace(layer)}.{table_name}"

    def create_namespaces(self, layers: tuple[str, ...]) -> None:
        """Create each layer's database when missing."""
        for layer in layers:
            db = self.namespace(layer)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/_namespaces/{db}.db'"
            )

    def _register(self, entry: Entry) -> None:
        self.create_namespaces((entry.layer,))
        if entry.kind == "view":
            self.create_view(entry.layer, entry.table_name, entry.definition)
            return
        # All versions lie in one folder; a part of a version may have a partition column of its own.
        home, _, rest = entry.location.split("\n")[0].partition(f"/{VERSION}=")
        part = "".join(f" AND {k} = '{v}'" for k, _, v in (x.partition("=") for x in rest.split("/")[1:]))
        columns = ", ".join(f"`{c}`" for c in self.read(entry.location).columns)
        current = (
            f"SELECT max_by(location, sequence) FROM parquet.`{self.catalog_path}` "
            f"WHERE layer = '{entry.layer}' AND table_name = '{entry.table_name}'"
        )
        rows = f"SELECT {columns} FROM parquet.`{home}` WHERE instr(({current}), {VERSION}) > 0{part}"
        self.create_view(entry.layer, entry.table_name, rows)

    def create_view(self, layer: str, table_name: str, definition: str) -> None:
        """Create or replace a view; those of the gold layer carry descriptions of themselves and their columns."""
        described = ""
        if layer == "gold" and table_name in GOLD_DESCRIPTIONS:
            whole, columns = GOLD_DESCRIPTIONS[table_name]
            text = lambda value: "'" + value.replace("'", "\\'") + "'"
            described = f"({', '.join(f'`{c}` COMMENT {text(d)}' for c, d in columns.items())}) COMMENT {text(whole)} "
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, table_name)} {described}AS {definition}")


def full_refresh(wh: Warehouse, layer: str, table_name: str, df: DataFrame) -> Written:
    """Replace a table's contents with ``df``: write a new version, then publish it.

    Repeatable: running it again with the same input leaves the same contents,
    and a failed write leaves the previous version current.
    """
    written = wh.write(layer, table_name, df)
    wh.publish([written.entry()])
    return written
