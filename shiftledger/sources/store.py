"""Versioned Parquet tables with atomic, multi-table publishes.

Plain Parquet has no transactions, and overwriting a folder that a plan is
reading destroys it.  The store therefore never overwrites: every publish
writes new, uniquely named data folders, then appends one small commit record
(a text file written by Spark) that names, for each table it touches, the data
folders ("parts") that make up the new version, the schema and an optional
model cursor.  Readers see only what the latest commit per table names, so a
run that stops before its commit leaves nothing visible, and a publish that
touches several tables (raw rows and their ledger rows) becomes visible all at
once.

Month-partitioned tables keep one part per month; a publish may replace only
the months it touches and keep the others' folders as they are.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = "all"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


class TableStore:
    """The tables of one warehouse, under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cached: list[dict] | None = None

    # -------------------------------------------------------------- commit log

    def _log_dir(self) -> str:
        return f"{self.root}/_commits"

    def _records(self) -> list[dict]:
        """All commit records, oldest first (one small text file each).

        Read once per store object and then kept up to date by its own
        commits (one writer per warehouse); a new store object reads afresh.
        """
        if self._cached is None:
            self._cached = self._read_records()
        return self._cached

    def refresh(self) -> None:
        """Forget the cached commit log (after another writer has committed)."""
        self._cached = None

    def _read_records(self) -> list[dict]:
        fs, path = self._fs(self._log_dir())
        if not fs.exists(path):
            return []
        try:
            rows = self.spark.read.text(f"{self._log_dir()}/*").collect()
        except AnalysisException:
            return []
        records = [json.loads(r.value) for r in rows if r.value]
        return sorted(records, key=lambda r: r["version"])

    def state(self) -> dict[str, dict]:
        """The current entry of every table: parts, schema and cursor."""
        current: dict[str, dict] = {}
        for record in self._records():
            if record.get("reset"):
                current = {}
            current.update(record["tables"])
        return current

    def entry(self, name: str) -> dict | None:
        return self.state().get(name)

    def cursor(self, name: str) -> dict:
        e = self.entry(name)
        return dict(e.get("cursor") or {}) if e else {}

    def _commit(self, tables: dict[str, dict], reset: bool = False) -> int:
        version = max([r["version"] for r in self._records()], default=0) + 1
        record = {"version": version, "committed_at": _now().isoformat(), "reset": reset, "tables": tables}
        path = f"{self._log_dir()}/{version:012d}-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame(pa.table({"value": [json.dumps(record)]})).coalesce(1).write.text(path)
        self._records().append(record)
        return version

    # -------------------------------------------------------------- reads

    def exists(self, name: str) -> bool:
        return self.entry(name) is not None

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """The current version of a table, optionally only some of its parts."""
        e = self.entry(name)
        if e is None:
            raise KeyError(f"table {name} has not been published")
        schema = T.StructType.fromJson(json.loads(e["schema"]))
        chosen = [p for k, p in sorted(e["parts"].items()) if parts is None or k in parts]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*chosen)

    def parts(self, name: str) -> list[str]:
        e = self.entry(name)
        return sorted(e["parts"]) if e else []

    def parts_of_files(self, name: str, files: DataFrame) -> list[str]:
        """Parts of ``name`` with rows from these source files."""
        rows = self.read(name).select("source_file", F.col("_metadata.file_path").alias("place"))
        places = [unquote(urlparse(r.place).path) for r in rows.join(files, "source_file", "left_semi").select("place").distinct().collect()]
        folders = {k: urlparse(v).path.rstrip("/") for k, v in self.entry(name)["parts"].items()}
        return sorted(k for k, folder in folders.items() if any(p == folder or p.startswith(f"{folder}/") for p in places))

    # -------------------------------------------------------------- writes

    def write_parts(self, name: str, df: DataFrame, part_col: str | None = None,
                    append: bool = False) -> dict[str, str]:
        """Write ``df`` to a fresh folder; return {part: folder} for what was written.

        With ``part_col`` (a string column), each distinct value becomes one
        part; the column itself is not stored.  Nothing becomes visible until
        a commit names the parts.
        """
        base = f"{self.root}/{name}/{_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        if part_col is None:
            df.write.parquet(base)
            return {base.rsplit("/", 1)[1] if append else WHOLE: base}
        df.withColumnRenamed(part_col, "_part").write.partitionBy("_part").parquet(base)
        fs, path = self._fs(base)
        written = {}
        if fs.exists(path):
            for status in fs.listStatus(path):
                leaf = status.getPath().getName()
                if status.isDirectory() and leaf.startswith("_part="):
                    written[leaf[len("_part="):]] = f"{base}/{leaf}"
        return written

    def publish(self, changes: dict[str, dict], before_commit=None) -> int:
        """Atomically publish several tables.

        ``changes`` maps a table name to a dict with ``df`` (the rows to
        write, or None to move only the cursor), and optionally ``part_col`` (partitioned table), ``replace``
        (the parts that ``df`` fully replaces; default: all parts), ``written`` (what
        :meth:`write_parts` returned for ``df``, if its rows are written already),
        ``keep_parts`` (True to add parts rather than replace), ``append``
        (add ``df`` as a new part of an unpartitioned table, in place of those
        that ``replace`` names) and ``cursor``.
        ``before_commit`` is called after all data is written and before the
        commit record (for progress reporting).
        """
        current = self.state()
        tables = {}
        for name, change in changes.items():
            df = change.get("df")
            old = current.get(name, {}).get("parts", {})
            if df is None:
                # Only the cursor moves; the table's data stays as it is.
                tables[name] = {**current[name], "cursor": change.get("cursor")}
                continue
            written = change.get("written")
            if written is None:
                written = self.write_parts(name, df, change.get("part_col"), append=bool(change.get("append")))
            if change.get("keep_parts") or change.get("append"):
                parts = {k: v for k, v in old.items() if k not in change.get("replace", ())} | written
            elif change.get("replace") is not None:
                dropped = set(change["replace"])
                parts = {k: v for k, v in old.items() if k not in dropped}
                parts.update(written)
            else:
                parts = written
            stored_schema = T.StructType([f for f in df.schema.fields if f.name != change.get("part_col")])
            cursor = change.get("cursor", current.get(name, {}).get("cursor"))
            tables[name] = {"parts": parts, "schema": stored_schema.json(), "cursor": cursor}
        if before_commit is not None:
            before_commit()
        return self._commit(tables)

    def appended(self, name: str, df: DataFrame, most_parts: int = 16) -> dict:
        """The change that appends ``df`` to a table of small metadata, in one file.

        Once the table has ``most_parts`` parts they become one, so that reading it stays as quick after many appends.
        """
        old = self.parts(name)
        if len(old) < most_parts:
            return {"df": df.coalesce(1), "append": True}
        return {"df": self.read(name).unionByName(df).coalesce(1), "append": True, "replace": old}

    def register(self, tables: dict[str, tuple[str, T.StructType]]) -> int:
        """Publish existing Parquet data as the first version of tables, without copying.

        ``tables`` maps a name to (path, schema); the path becomes the part
        ``initial``.
        """
        return self._commit({name: {"parts": {"initial": path}, "schema": schema.json(), "cursor": None}
                             for name, (path, schema) in tables.items()})

    def added_parts(self, name: str, before: dict[str, str]) -> list[str]:
        """Parts of ``name`` that are not in an earlier ``parts`` mapping."""
        e = self.entry(name)
        return sorted(k for k in (e["parts"] if e else {}) if k not in before)

    def ensure(self, name: str, schema: T.StructType) -> bool:
        """Create an empty table with ``schema`` if absent; True if created."""
        if self.exists(name):
            return False
        self._commit({name: {"parts": {}, "schema": schema.json(), "cursor": None}})
        return True

    def reset(self, tables: dict[str, T.StructType]) -> int:
        """Start anew with these tables, empty: no table, cursor or record from before can be read any more.

        One commit does it, so a run that stops leaves the old state or the new one.  No data is deleted.
        """
        return self._commit({name: {"parts": {}, "schema": schema.json(), "cursor": None}
                             for name, schema in tables.items()}, reset=True)

    # -------------------------------------------------------------- file system

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath
