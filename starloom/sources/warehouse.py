"""A warehouse folder of versioned Parquet tables.

Parquet has no transactions, ``MERGE`` or safe in-place overwrite: replacing a
folder while reading it destroys the data. So every write goes to a new,
uniquely named version folder and becomes visible only when a commit record
is appended to ``<root>/_commits``. A commit record is one small Parquet file
written by a single task, so it is either complete or absent, and a version
whose commit never landed is simply ignored on the next run.

Tables are either whole (one part, ``""``) or split into named parts, such as
the fact's date buckets or bronze's batches. A commit may publish or retire
several parts of several tables at once, which is how an upsert of the fact
replaces exactly the partitions it touched in one step.

Existing Parquet data can be adopted as a table's first version without
copying it; the warehouse never writes into or removes an adopted path. Where
``PART_EXPRESSIONS`` says which part a row belongs to, parts may be rewritten
one by one later: a newer version of a part hides its rows in the older whole.
Superseded versions are left in place (they allow time travel and a retry
never has to delete anything).
"""

from __future__ import annotations

import threading
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.schema import PART_EXPRESSIONS

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("part", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

WHOLE = ""
PART_COLUMN = "_part"


@dataclass(frozen=True)
class PartVersion:
    version: int
    path: str | None


def folder_name(value: str | None) -> str:
    """A folder-safe, reversible name for a part value."""
    return "__none__" if value is None else quote(value, safe="")


class Warehouse:
    """Versioned tables under one root folder, with an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_dir = f"{self.root}/_commits"
        self.run_id = uuid.uuid4().hex[:12]
        self._state: dict[str, dict[str, PartVersion]] | None = None
        # Jobs for different tables may stage from several threads at once;
        # the state and the commit log are changed by one thread at a time.
        self._lock = threading.RLock()

    # -- state -------------------------------------------------------------
    def _load_state(self) -> dict[str, dict[str, PartVersion]]:
        with self._lock:
            return self._read_state()

    def _read_state(self) -> dict[str, dict[str, PartVersion]]:
        if self._state is not None:
            return self._state
        state: dict[str, dict[str, PartVersion]] = {}
        try:
            state = self._latest(self._log())
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
        self._state = state
        return state

    def _log(self) -> DataFrame:
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_dir)

    @staticmethod
    def _latest(log: DataFrame) -> dict[str, dict[str, PartVersion]]:
        """The latest version of every part in commit records. There are a few
        records per load, so this summary is small enough for the driver."""
        state: dict[str, dict[str, PartVersion]] = {}
        latest = log.groupBy("table_name", "part").agg(F.max_by(F.struct("version", "path"), "version").alias("v"))
        for row in latest.collect():
            state.setdefault(row.table_name, {})[row.part] = PartVersion(row.v.version, row.v.path)
        return state

    def refresh(self) -> None:
        """Forget cached state, so the next call reads the commit log again."""
        self._state = None

    def parts(self, table: str) -> dict[str, str]:
        """Live parts of a table and their folders."""
        return {p: v.path for p, v in self._load_state().get(table, {}).items() if v.path is not None}

    def exists(self, table: str) -> bool:
        return bool(self.parts(table))

    def next_version(self, table: str) -> int:
        versions = [v.version for v in self._load_state().get(table, {}).values()]
        return max(versions, default=0) + 1

    def last_change(self) -> int | None:
        """When the latest commit was made, in microseconds since 1970."""
        if not self._load_state():
            return None
        return self._log().agg(F.max(F.unix_micros("committed_at"))).first()[0]

    # -- reads -------------------------------------------------------------
    def read(self, table: str, schema: T.StructType, parts: list[str] | None = None) -> DataFrame:
        """The table's current rows, or an empty table of that schema."""
        live = self.parts(table)
        wanted = [p for p in (live if parts is None else parts) if p in live]
        frames = []
        if WHOLE in wanted and (hidden := self._parts_replaced_in_whole(table)):
            wanted.remove(WHOLE)
            whole = self.spark.read.schema(schema).parquet(live[WHOLE])
            part = F.expr(PART_EXPRESSIONS[table]).cast("string")
            frames.append(whole.where(part.isNull() | ~part.isin(hidden)))
        if wanted:
            frames.append(self.spark.read.schema(schema).parquet(*sorted(live[p] for p in wanted)))
        if not frames:
            return self.spark.createDataFrame([], schema)
        return reduce(DataFrame.unionByName, frames)

    def read_parts(self, table: str, schema: T.StructType, parts: list[str]) -> DataFrame:
        """Rows that belong to some parts, whether these are stored by
        themselves or within the table's whole."""
        rows = self.read(table, schema, parts=parts)
        if table in PART_EXPRESSIONS and WHOLE in self.parts(table):
            whole = self.read(table, schema, parts=[WHOLE])
            rows = rows.unionByName(whole.where(F.expr(PART_EXPRESSIONS[table]).cast("string").isin(parts)))
        return rows

    def _parts_replaced_in_whole(self, table: str) -> list[str]:
        """Parts written or retired since the table was last stored whole."""
        return self.changed_since(table, self._load_state()[table][WHOLE].version) if table in PART_EXPRESSIONS else []

    def version(self, table: str) -> int:
        """The version of the table's latest change; -1 if it has none."""
        return max((v.version for v in self._load_state().get(table, {}).values()), default=-1)

    def changed_since(self, table: str, version: int) -> list[str]:
        """Parts written or retired after a version of the table."""
        return sorted(p for p, v in self._load_state().get(table, {}).items() if v.version > version)

    def register(self, table: str, schema: T.StructType) -> DataFrame:
        """Make the table's current rows queryable by name in Spark SQL (a
        temporary view over its live parts; republish after each load)."""
        df = self.read(table, schema)
        df.createOrReplaceTempView(table)
        return df

    # -- writes ------------------------------------------------------------
    def _version_dir(self, table: str, version: int, sub: str | None = None) -> str:
        base = f"{self.root}/{table}"
        if sub is not None:
            base = f"{base}/{sub}"
        # A folder of its own for every write, so a failed one can be retried.
        return f"{base}/v{version:06d}-{self.run_id}-{uuid.uuid4().hex[:8]}"

    def commit(self, records: list[tuple[str, str, int, str | None]]) -> None:
        """Publish parts in one step: one single-file append to the log."""
        if not records:
            return
        now = datetime.now(timezone.utc)
        rows = [(t, p, v, path, now) for t, p, v, path in records]
        with self._lock:
            self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_dir)
            state = self._load_state()
            for t, p, v, path in records:
                state.setdefault(t, {})[p] = PartVersion(v, path)

    def adopt(self, table: str, path: str) -> bool:
        """Register existing Parquet data as a table's first version.

        Does nothing when the table already has a version, so rerunning a job
        keeps what earlier runs published.
        """
        return bool(self.adopt_all({table: path}))

    def adopt_all(self, paths: dict[str, str]) -> list[str]:
        """Adopt several tables in one commit; returns those adopted."""
        state = self._load_state()
        new = {t: p for t, p in paths.items() if not state.get(t)}
        self.commit([(t, WHOLE, 0, p) for t, p in new.items()])
        return sorted(new)

    def stage(self, table: str, df: DataFrame, sub: str | None = None) -> tuple[int, str]:
        """Write ``df`` to a new version folder without publishing it."""
        version = self.next_version(table)
        path = self._version_dir(table, version, sub)
        df.write.mode("errorifexists").parquet(path)
        return version, path

    def replace(self, table: str, df: DataFrame) -> str:
        """Replace a whole table; earlier parts are retired in the same commit."""
        return self.replace_all({table: df})[table]

    def replace_all(self, tables: dict[str, DataFrame]) -> dict[str, str]:
        """Replace several whole tables in one commit; returns their folders."""
        records, paths = [], {}
        for table, df in tables.items():
            version, paths[table] = self.stage(table, df)
            records.append((table, WHOLE, version, paths[table]))
            records += [(table, p, version, None) for p in self.parts(table) if p != WHOLE]
        self.commit(records)
        return paths

    def replace_part(self, table: str, part: str, df: DataFrame) -> str:
        """Replace one named part of a table, leaving the others untouched."""
        version, path = self.stage(table, df, sub=f"part={folder_name(part)}")
        self.commit([(table, part, version, path)])
        return path

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        part_column: str,
        retire: list[str] = (),
    ) -> list[str]:
        """Write ``df`` split by ``part_column`` and publish every part it holds.

        Parts of the table not present in ``df`` stay as they are, except those
        listed in ``retire``, which are removed in the same commit. The part
        column is not stored in the files.
        """
        records = self.stage_parts(table, df, part_column, retire)
        self.commit(records)
        return sorted(r[1] for r in records if r[3] is not None)

    def stage_parts(
        self,
        table: str,
        df: DataFrame,
        part_column: str,
        retire: list[str] = (),
    ) -> list[tuple[str, str, int, str | None]]:
        """Write ``df`` split by ``part_column`` without publishing it; returns
        the commit records, so several tables can be published together."""
        version = self.next_version(table)
        path = self._version_dir(table, version)
        (
            df.withColumn(PART_COLUMN, F.col(part_column).cast("string"))
            .drop(part_column)
            .write.mode("errorifexists")
            .partitionBy(PART_COLUMN)
            .parquet(path)
        )
        written = self._written_parts(path)
        records = [(table, p, version, f"{path}/{PART_COLUMN}={segment}") for p, segment in written.items()]
        records += [(table, p, version, None) for p in retire if p not in written]
        return records

    def _written_parts(self, path: str) -> dict[str, str]:
        """Part values written under ``path`` and their folder names.

        The file listing Spark makes for planning names every part folder, so
        no data is read to learn which parts were written. Spark escapes
        special characters of a value in its folder name as %XX, and the
        listing gives URIs, which escape that folder name once more.
        """
        try:
            files = self.spark.read.parquet(path).inputFiles()
        except AnalysisException as error:
            # A write of no rows leaves no part to infer a schema from.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return {}
        marker = f"/{PART_COLUMN}="
        parts = {}
        for f in files:
            folder = unquote(f[f.index(marker) + len(marker):].split("/", 1)[0])
            parts[unquote(folder)] = folder
        return parts

    def restore(self, tables: list[str], moment: int) -> list[str]:
        """Return tables together to their state at a moment, in microseconds
        since 1970, by one commit that publishes their earlier folders again.

        Nothing is copied or removed, so a restore can itself be undone. Returns
        the tables that had changed since. Commits are told apart by the time
        they carry, so the machines that load a warehouse need clocks that agree.
        """
        with self._lock:
            now = self._load_state()
            then = self._latest(self._log().where(F.unix_micros("committed_at") <= moment)) if now else {}
            changed = [t for t in tables if now.get(t, {}) != then.get(t, {})]
            records = []
            for table in changed:
                version, earlier = self.next_version(table), then.get(table, {})
                # Only parts newer than the whole hide their rows in it.
                whole = earlier.get(WHOLE, PartVersion(-1, None)).version
                for part in now[table]:
                    held = earlier.get(part, PartVersion(-1, None))
                    records.append((table, part, version + (held.version > whole), held.path))
            self.commit(records)
        return changed
