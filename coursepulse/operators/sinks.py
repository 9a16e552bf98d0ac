"""Where job output goes: a folder of Parquet tables with append, insert-if-absent,
truncate and snapshot-publish semantics, plus CSV export.

Layout under the store root::

    <root>/tables/<table>/<part>/          the rows one write added
    <root>/_commits/                       log: which parts make up which table
    <root>/snapshots/<group>/<id>/<table>  a full replacement of a table group
    <root>/_published/<group>/             publish log: one row per published id

Readers follow the logs. A part is written first and becomes visible with its row in
the log; one log file takes the rows of several tables, so a run that changes many
tables shows all of its changes or none, and what a broken-off run wrote is never
read. Each log row also keeps the latest time and largest id of its part, so a load
finds its mark without reading the table. A store has one writer at a time.

A snapshot likewise becomes visible only when its publish-log row is appended, after
every table of the group was written and checked; a run that fails midway
leaves the previous snapshot as the one readers see. Reading a published
snapshot never reads a folder that is being written, so a job may read the
previous course table and publish the next one.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from coursepulse.operators.checks import conform
from coursepulse.operators.key_filter import key_bits, possible, slot
from coursepulse.operators.scalars import to_instant


def run_concurrently(actions: Sequence[Callable[[], object]]) -> list:
    """Run independent Spark actions as concurrent jobs from driver threads.

    Each action is its own job; the scheduler shares executors among them, so
    a group of small writes does not wait on each other. Errors propagate.
    """
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(len(actions), 8)) as pool:
        return [f.result() for f in [pool.submit(a) for a in actions]]


class SnapshotRejected(RuntimeError):
    """Raised when a table group fails its checks; nothing is published."""


@dataclass(frozen=True)
class Part:
    """Rows written for a table. ``order`` puts parts in the order of their commits."""

    table_name: str
    part: str
    replaces: bool
    rows: int
    latest: int | None = None
    last_id: int | None = None
    order: int = 0


PART = "table_name string, part string, replaces boolean, rows long, latest long, last_id long, `order` long"

#: Per table, the columns whose largest value the log keeps: a time and an id.
Tracked = Mapping[str, tuple[str | None, str | None]]


class Store:
    def __init__(self, spark: SparkSession, root: str, tracked: Tracked | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tracked = tracked or {}
        self._parts: list[Part] | None = None

    # ----------------------------------------------------------- tables
    def _log(self) -> list[Part]:
        """All commits, read once; this object adds its own."""
        if self._parts is None:
            try:
                rows = self.spark.read.schema(PART).parquet(f"{self.root}/_commits").collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise  # an unreadable log is no first run
                rows = []
            self._parts = sorted((Part(**row.asDict()) for row in rows), key=lambda p: p.order)
        return self._parts

    def parts(self, name: str) -> list[Part]:
        """The parts that make up the table now."""
        own = [p for p in self._log() if p.table_name == name]
        start = max((i for i, p in enumerate(own) if p.replaces), default=0)
        return own[start:]

    def _part_path(self, part: Part) -> str:
        return f"{self.root}/tables/{part.table_name}/{part.part}"

    def stage(self, name: str, df: DataFrame, replaces: bool = False) -> Part:
        """Write rows for a table without showing them; ``commit`` does that. The first
        part of a table creates it."""
        time, key = self.tracked.get(name, (None, None))
        none = F.lit(None).cast("long")
        seen = Observation(f"{name}_{uuid.uuid4().hex}")
        observed = df.observe(
            seen,
            F.count(F.lit(1)).alias("rows"),
            F.max(F.unix_micros(time) if time else none).alias("latest"),
            F.max(F.col(key).cast("long") if key else none).alias("last_id"),
        )
        part = Part(name, f"part-{uuid.uuid4().hex}", replaces or not self.exists(name), 0)
        observed.write.mode("errorifexists").parquet(self._part_path(part))
        return dataclasses.replace(part, **seen.get)

    def read_part(self, part: Part, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self._part_path(part))

    def commit(self, *parts: Part) -> None:
        """Show all ``parts`` at once. Those without rows change nothing and are left
        out, unless they create or replace a table."""
        place = len(self._log())
        shown = [dataclasses.replace(p, order=place + i) for i, p in enumerate(q for q in parts if q.rows or q.replaces)]
        if shown:
            rows = self.spark.createDataFrame([dataclasses.astuple(p) for p in shown], PART)
            rows.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
            self._log().extend(shown)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        if not self.exists(name):
            raise FileNotFoundError(f"table {name} is not in the store")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*map(self._part_path, self.parts(name)))

    def exists(self, name: str) -> bool:
        return bool(self.parts(name))

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        if self.exists(name):
            return self.read(name, schema)
        return self.spark.createDataFrame([], schema)

    def latest(self, name: str, default: dt.datetime | None = None) -> dt.datetime | None:
        """The latest time in the table's tracked column, from the log."""
        times = [p.latest for p in self.parts(name) if p.latest is not None]
        return to_instant(max(times)) if times else default

    def next_id(self, name: str) -> int:
        """The number after the largest tracked id, from the log; 1 for an empty table."""
        return 1 + max((p.last_id for p in self.parts(name) if p.last_id is not None), default=0)

    def write(self, name: str, df: DataFrame) -> None:
        """Create or replace a table."""
        self.commit(self.stage(name, df, replaces=True))

    def append(self, name: str, df: DataFrame) -> bool:
        """Append rows; returns whether there were any."""
        part = self.stage(name, df)
        self.commit(part)
        return part.rows > 0

    def stage_absent(self, name: str, rows: DataFrame, key: Sequence[str], schema: StructType) -> Part:
        """Stage the ``rows`` whose key is not in the table; existing rows win (not an
        upsert). Only rows of the table that may have one of these keys are moved."""
        new = conform(rows, schema)
        if self.exists(name):
            new = new.checkpoint(eager=True)
            known = self.read(name, schema).select(*key)
            own = possible(known, key, key_bits(new.select(slot(*key).alias("slot"))))
            new = new.join(own, list(key), "left_anti").select(*schema.fieldNames())
        return self.stage(name, new)

    def insert_if_absent(self, name: str, rows: DataFrame, key: Sequence[str], schema: StructType) -> DataFrame:
        """Insert what ``stage_absent`` finds; returns the inserted rows."""
        part = self.stage_absent(name, rows, key, schema)
        self.commit(part)
        return self.read_part(part, schema)

    def truncate(self, name: str, schema: StructType) -> None:
        """Leave the table empty with its schema; nothing cascades."""
        self.write(name, self.spark.createDataFrame([], schema))

    # -------------------------------------------------------- snapshots
    def _log_path(self, group: str) -> str:
        return f"{self.root}/_published/{group}"

    def _snapshot_path(self, group: str, snapshot_id: str, table: str) -> str:
        return f"{self.root}/snapshots/{group}/{snapshot_id}/{table}"

    def published_id(self, group: str) -> str | None:
        """Id of the latest published snapshot of a group, or None."""
        try:
            log = self.spark.read.parquet(self._log_path(group))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise  # an unreadable log is no first run
            return None
        row = log.agg(F.max_by("snapshot_id", F.struct("published_at", "snapshot_id")).alias("s")).first()
        return None if row is None else row["s"]

    def read_published(self, group: str, table: str, schema: StructType | None = None) -> DataFrame | None:
        sid = self.published_id(group)
        if sid is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self._snapshot_path(group, sid, table))

    def publish(
        self,
        group: str,
        tables: dict[str, DataFrame],
        check: Callable[[dict[str, DataFrame]], DataFrame] | None = None,
        blocking: Callable[[], Column] | None = None,
    ) -> str:
        """Write every table of a group as a new snapshot, check it, then publish.

        The snapshot also holds ``_row_counts`` (rows per table). ``check`` receives the written tables and returns violation rows, which
        are stored with the snapshot as ``_violations``. Rows matching
        ``blocking`` (all rows when it is None) reject the snapshot: it stays
        unpublished and readers keep the previous one.
        """
        sid = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        paths = {name: self._snapshot_path(group, sid, name) for name in tables}
        # Row counts are observed while each table is written: no extra pass.
        observed = {name: Observation(f"{name}_rows") for name in tables}
        run_concurrently(
            [
                lambda df=df.observe(observed[name], F.count(F.lit(1)).alias("rows")), p=paths[name]: df.write.mode(
                    "errorifexists"
                ).parquet(p)
                for name, df in tables.items()
            ]
        )
        counts = [(name, int(observed[name].get["rows"])) for name in tables]
        self.spark.createDataFrame(counts, "table_name string, rows bigint").write.mode("errorifexists").parquet(
            self._snapshot_path(group, sid, "_row_counts")
        )
        written = {name: self.spark.read.schema(df.schema).parquet(paths[name]) for name, df in tables.items()}
        if check is not None:
            vpath = self._snapshot_path(group, sid, "_violations")
            check(written).write.mode("errorifexists").parquet(vpath)
            found = self.spark.read.parquet(vpath)
            bad = found if blocking is None else found.where(blocking())
            broken = bad.count()
            if broken:
                raise SnapshotRejected(
                    f"{group} snapshot {sid} not published: {broken} blocking rule breaks, stored at {vpath}"
                )
        entry = self.spark.createDataFrame(
            [(group, sid, dt.datetime.now(dt.timezone.utc))],
            "group string, snapshot_id string, published_at timestamp",
        )
        entry.write.mode("append").parquet(self._log_path(group))
        return sid

    def published_row_counts(self, group: str) -> DataFrame | None:
        """Row count of each table of the published snapshot."""
        return self.read_published(group, "_row_counts")

    def published_violations(self, group: str) -> DataFrame | None:
        sid = self.published_id(group)
        if sid is None:
            return None
        try:
            return self.spark.read.parquet(self._snapshot_path(group, sid, "_violations"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise  # an unreadable log is no first run
            return None


def write_csv(df: DataFrame, path: str) -> None:
    """CSV folder with a header line in each file; nulls become empty fields, and
    texts read back unchanged (quotes doubled, outer spaces kept). The folder must
    not exist yet."""
    options = {"header": True, "nullValue": "", "emptyValue": '""', "escape": '"'}
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("errorifexists").options(**options, **spaces).csv(path)
