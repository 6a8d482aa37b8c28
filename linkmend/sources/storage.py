"""Shared-storage layout: versioned datasets, step results of a run, and published tables.

Nothing is ever overwritten or deleted. Every write goes to a fresh version folder; a commit log
next to the data (one small marker file per finished version, created through the Hadoop
FileSystem API so it works on any shared store) names the versions that finished. Readers only
follow committed versions, so a half-written folder is never visible, and a restarted run finds
the results of the steps it already finished.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder of its own, which also becomes the
    checkpoint folder; a cluster session without it is an error, since machine-local folders are
    not shared between executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder in shared storage")
    root = tempfile.mkdtemp(prefix="linkmend-")
    sc.setCheckpointDir(root)
    return root


def new_version() -> str:
    """Sortable, unique version id: nanosecond clock plus a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Versioned:
    """A folder of immutable versions of one dataset; the newest committed version is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def new_path(self) -> str:
        return f"{self.root}/version-{new_version()}"

    def commit(self, path: str) -> None:
        """Mark ``path`` (a version folder of this dataset or of another store) as finished."""
        version = path.rstrip("/").rsplit("version-", 1)[-1]
        FileStore(self.spark).write_text(f"{self._log}/{version}", path)

    def current(self) -> str | None:
        store = FileStore(self.spark)
        names = store.list_names(self._log)
        if not names:
            return None
        return store.read_text(f"{self._log}/{max(names)}")


class FileStore:
    """Small-file operations on the shared store through the session's Hadoop FileSystem."""

    def __init__(self, spark: SparkSession):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._conf = sc._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def write_text(self, path: str, text: str) -> None:
        p, fs = self._fs(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        p, fs = self._fs(path)
        stream = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def is_dir(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())

    def signature(self, path: str) -> str:
        """Size and modification time of a file or folder, or ``missing``."""
        p, fs = self._fs(path)
        if not fs.exists(p):
            return "missing"
        status = fs.getFileStatus(p)
        size = fs.getContentSummary(p).getLength() if status.isDirectory() else status.getLen()
        return f"{size}:{status.getModificationTime()}"

    def list_names(self, folder: str) -> list[str]:
        p, fs = self._fs(folder)
        if not fs.exists(p):
            return []
        return [st.getPath().getName() for st in fs.listStatus(p) if not st.getPath().getName().startswith(".")]


class Workspace:
    """Folders of one job over one source of tables, under the session's shared storage root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, source: object) -> Workspace:
        digest = hashlib.sha1(str(source).encode()).hexdigest()[:12]
        return cls(spark, f"{storage_root(spark)}/linkmend/{job}/{digest}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def versioned(self, name: str) -> Versioned:
        return Versioned(self.spark, self.path(name))

    def run(self, run_id: str | None = None) -> RunSteps:
        return RunSteps(self.spark, self.path("runs", run_id or new_version()))


class RunSteps:
    """Persisted results of the steps of one run, reused when the run is started again."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.hooks: list[Callable[[str], None]] = []

    def step(
        self,
        name: str,
        build: Callable[[], DataFrame],
        writer: Callable[[DataFrame, str], None] | None = None,
        reader: Callable[[SparkSession, str], DataFrame] | None = None,
        store: Versioned | None = None,
    ) -> DataFrame:
        """Result of step ``name``: the committed one if any, else ``build()`` written and committed.

        Reading the written copy back cuts the lineage, so later actions never repeat the step's
        work (or its fetches), and nothing downstream branches on an unpersisted result. With
        ``store`` the data goes to a new version folder of that dataset instead of the run's own.
        """
        path = self.location(name)
        if path is None:
            path = (store or Versioned(self.spark, f"{self.root}/{name}")).new_path()
            (writer or _write_parquet)(build(), path)
            Versioned(self.spark, f"{self.root}/{name}").commit(path)
            for hook in self.hooks:
                hook(name)
        return (reader or _read_parquet)(self.spark, path)

    def location(self, name: str) -> str | None:
        return Versioned(self.spark, f"{self.root}/{name}").current()

    def done(self, name: str) -> bool:
        return self.location(name) is not None


def _write_parquet(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_partitioned(df: DataFrame, path: str, columns: tuple[str, ...], mode: str = "errorifexists",
                      file_format: str = "parquet", **options: str) -> None:
    """Write ``df`` into one folder for each value of ``columns``, in files that follow the size of the data.

    Rows of one value meet before the write, so a value has one file rather than one for each task. A
    value with more data than Spark's advisory partition size is split over several tasks and files.
    """
    df.hint("rebalance", *columns).write.mode(mode).format(file_format).options(**options).partitionBy(*columns).save(path)


_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def publish_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema_ddl: str,
    partition_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Expose the data at ``path`` under ``name``, replacing what the name showed before as a whole.

    The data is declared as its own external table (string partition columns stay strings), its
    partition folders are registered, and only then is the view ``name`` repointed to it with one
    catalog operation, so readers see either the old or the new table, never a mix.
    """
    if not _NAME.match(name):
        raise ValueError(f"not a table name: {name!r}")
    physical = f"{name}__{hashlib.sha1(path.encode()).hexdigest()[:16]}"
    parts = f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {physical} ({schema_ddl}) USING parquet {parts} LOCATION '{path}'")
    if partition_cols:
        spark.catalog.recoverPartitions(physical)
    spark.catalog.refreshTable(physical)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {physical}")
    return spark.table(name)
