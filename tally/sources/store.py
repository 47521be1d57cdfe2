"""A writable store layered over a read-only folder of stored tables.

Plain Parquet has no transactions, so every write goes to a new folder, and a
small state file lists the folders that make up each table. A change becomes
visible when the next state file appears, for all the tables it concerns at once:
readers see all of a load or correction or nothing of it, and a reader that has
begun goes on with the folders it knows. Folders of failed writes are never
listed. One job at a time may write to a store.

A table consists of its stored file in the base folder, until something replaces
it, and of *parts*. A part is a load's appended rows (with the load's label) or
one bucket of places, so that a change to some places rewrites only their
buckets. The state keeps how many buckets a table was written with. A folder that
no table lists any more is deleted a day later by the process that wrote it, so
readers that began before can finish.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from tally.session import LONG_ROWS, configure
from tally.sources.tables import SCHEMAS, table_path

STATES = "_states"
# Labels of this many past loads are remembered, so that a repeated one adds nothing.
KEPT_LABELS = 200
# Seconds for which replaced rows stay for readers that began before.
RETIRE_AFTER = 24 * 3600
# Session setting: a lasting folder for what loads write. It belongs to one folder of stored tables.
CONF_STORE = "tally.store.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, taken from ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder that every "
                           "executor and the driver can reach")
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared work folder."""
    return f"{shared_dir(spark)}/tally/{label}-{uuid.uuid4().hex[:12]}"


class _FS:
    """Minimal Hadoop FileSystem access, so the store works on any cluster
    file system (HDFS, object stores, local)."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._at(path)
        return bool(fs.exists(p))

    def names(self, path: str) -> list[str]:
        fs, p = self._at(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []

    def read(self, path: str) -> str:
        fs, p = self._at(path)
        stream = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, path: str, text: str) -> None:
        """Writes a new file that appears whole or not at all."""
        fs, draft = self._at(f"{path}.{uuid.uuid4().hex[:8]}.draft")
        stream = fs.create(draft, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        if self.exists(path) or not fs.rename(draft, self._at(path)[1]):
            raise RuntimeError(f"{path} exists: another job writes to this store")

    def delete(self, path: str) -> None:
        fs, p = self._at(path)
        fs.delete(p, True)


class TableStore:
    """Tables under ``root``, layered over the stored tables in ``base_dir``."""

    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None, retire_after: float = RETIRE_AFTER):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_dir = base_dir
        self._fs = _FS(spark)
        self._staged: list[str] = []
        self._made: set[str] = set()
        self._replaced: dict[str, float] = {}
        self._retire_after = retire_after

    # -- state -----------------------------------------------------------
    def _state(self) -> tuple[int, dict]:
        """Number and content of the newest state: an entry for each table that was written."""
        states = [n for n in self._fs.names(f"{self.root}/{STATES}") if n.endswith(".json")]
        if not states:
            return 0, {}
        return int(states[-1].split(".")[0]), json.loads(self._fs.read(f"{self.root}/{STATES}/{states[-1]}"))

    def entry(self, name: str) -> dict:
        """What the state says of a table: ``base`` (whether the stored file counts), ``parts``, ``labels`` and
        ``loads`` (of appended loads), ``buckets``, and ``note``, what the last writer of it noted."""
        return {"base": True, "parts": [], "labels": [], "loads": 0, "buckets": None, "note": None} | \
            self._state()[1].get(name, {})

    def publish(self, changes: dict[str, Callable[[dict], dict]]) -> None:
        """Makes changes to several tables visible at once. Each function gets a table's entry and returns the new one."""
        number, state = self._state()
        before = _folders(state)
        for name, change in changes.items():
            state[name] = change(self.entry(name))
        file = f"{STATES}/{number + 1:012d}.json"
        self._fs.create(f"{self.root}/{file}", json.dumps(state))
        self._made.add(file)
        self._retire((before - _folders(state)) | {f"{STATES}/{number:012d}.json"})

    def _retire(self, replaced: set[str]) -> None:
        """Deletes what this object wrote and what has been out of use for long enough."""
        now = time.monotonic()
        self._replaced |= {path: now for path in replaced & self._made}
        for path in [p for p, since in self._replaced.items() if now - since >= self._retire_after]:
            self._fs.delete(f"{self.root}/{path}")
            self._made.remove(path)
            del self._replaced[path]

    # -- reads -----------------------------------------------------------
    def _base(self, name: str) -> str | None:
        path = table_path(self.base_dir, name) if self.base_dir else None
        return path if path and self._fs.exists(path) else None

    def has_base(self, name: str) -> bool:
        return self.entry(name)["base"] and self._base(name) is not None

    def read_parts(self, name: str, parts: Iterable[dict], base: bool = False) -> DataFrame:
        """The rows of some parts of a table, and of its stored file with ``base``."""
        paths = [p for p in [self._base(name) if base else None] if p] + [f"{self.root}/{p['path']}" for p in parts]
        if not paths:
            return self.spark.createDataFrame([], SCHEMAS[name])
        return read_files(self.spark, name, *paths)

    def read_base(self, name: str) -> DataFrame:
        return self.read_parts(name, [], base=True)

    def read(self, name: str) -> DataFrame:
        entry = self.entry(name)
        return self.read_parts(name, entry["parts"], entry["base"])

    def read_buckets(self, name: str) -> DataFrame:
        """A table written by buckets, with the number of each row's ``bucket``."""
        folders: dict[str, list[str]] = {}
        for part in self.entry(name)["parts"]:
            folders.setdefault(part["path"].rsplit("/", 1)[0], []).append(f"{self.root}/{part['path']}")
        out = self.spark.createDataFrame([], SCHEMAS[name] + ", bucket int")
        for folder, paths in folders.items():
            out = out.unionByName(self.spark.read.schema(SCHEMAS[name] + ", bucket int")
                                  .option("basePath", f"{self.root}/{folder}").parquet(*paths))
        return out

    def batches(self, name: str) -> list[str]:
        """Folders of the loads that were appended and not merged since."""
        return [f"{self.root}/{p['path']}" for p in self.entry(name)["parts"] if "label" in p]

    def has_batch(self, name: str, label: str) -> bool:
        return label in self.entry(name)["labels"]

    def read_batch(self, name: str, label: str) -> DataFrame:
        """The rows of one appended load."""
        return self.read_parts(name, [p for p in self.entry(name)["parts"] if p.get("label") == label])

    # -- writes ----------------------------------------------------------
    def write(self, df: DataFrame, name: str, bucket: Column | None = None) -> list[dict]:
        """Writes rows as parts that no reader sees until they are published.

        With ``bucket``, an expression over the rows, there is a part for each bucket."""
        path = f"{name}/{uuid.uuid4().hex[:16]}"
        self._made.add(path)
        columns = [c.split(" ")[0] for c in SCHEMAS[name].split(", ")]
        if bucket is None:
            df.select(*columns).write.mode("errorifexists").parquet(f"{self.root}/{path}")
            return [{"path": path}]
        # Few files per bucket, while several tasks share a large one.
        (df.select(*columns, bucket.alias("bucket")).hint("rebalance", "bucket").write.mode("errorifexists")
         .partitionBy("bucket").parquet(f"{self.root}/{path}"))
        return [{"path": f"{path}/{b}", "bucket": int(b.removeprefix("bucket="))}
                for b in self._fs.names(f"{self.root}/{path}") if b.startswith("bucket=")]

    def append(self, df: DataFrame, name: str, label: str) -> bool:
        """Adds ``df`` as load ``label``. Returns False, writing nothing, when
        that load is there already."""
        if self.has_batch(name, label):
            return False
        self.publish({name: appended(self.write(df, name), label)})
        return True

    def replace(self, df: DataFrame, name: str) -> None:
        """Makes ``df`` the whole content of ``name``."""
        self.publish({name: rewritten(self.write(df, name))})

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Rows written for the steps of one job, which no table keeps."""
        path = f"{self.root}/_staged/{name}-{uuid.uuid4().hex[:16]}"
        df.write.mode("errorifexists").parquet(path)
        self._staged.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_staged(self) -> None:
        """Deletes what :meth:`stage` has written through this object."""
        while self._staged:
            self._fs.delete(self._staged.pop())


def _folders(state: dict) -> set[str]:
    """The written folders that a state lists."""
    return {"/".join(part["path"].split("/")[:2]) for entry in state.values() for part in entry["parts"]}


def appended(parts: list[dict], label: str) -> Callable[[dict], dict]:
    """A table with the parts of one more load."""
    def change(entry: dict) -> dict:
        number = entry["loads"] + 1
        return entry | {"parts": entry["parts"] + [p | {"label": label, "load": number} for p in parts],
                        "labels": (entry["labels"] + [label])[-KEPT_LABELS:], "loads": number}
    return change


def rewritten(parts: list[dict], replaced: list[dict] | None = None, **changes) -> Callable[[dict], dict]:
    """A table with ``parts`` in place of those ``replaced``, or of all its rows; ``changes`` sets other items."""
    def change(entry: dict) -> dict:
        gone = None if replaced is None else {p["path"] for p in replaced}
        kept = [] if gone is None else [p for p in entry["parts"] if p["path"] not in gone]
        return entry | {"base": entry["base"] and gone is not None, "parts": kept + parts} | changes
    return change


def read_files(spark: SparkSession, name: str, *paths: str) -> DataFrame:
    """The rows of a table's Parquet files."""
    if name == "series_payloads":
        configure(spark, LONG_ROWS)
    return spark.read.schema(SCHEMAS[name]).parquet(*paths)


def lasting_store(spark: SparkSession, tables_dir: str) -> TableStore | None:
    """The store over ``tables_dir`` that the session names, if it names one."""
    root = spark.conf.get(CONF_STORE, None)
    return TableStore(spark, root, base_dir=tables_dir) if root else None


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet``, together with what loads have
    added to it in the session's lasting store."""
    store = lasting_store(spark, tables_dir)
    if store is not None:
        return store.read(name)
    return read_files(spark, name, table_path(tables_dir, name))


def stored_daily(spark: SparkSession, tables_dir: str) -> DataFrame | None:
    """``daily`` as the last load left it in the lasting store; None without one."""
    store = lasting_store(spark, tables_dir)
    return store.read("daily") if store is not None and store.entry("daily")["buckets"] else None
