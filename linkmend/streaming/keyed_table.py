"""A table kept up to date by micro-batches: each batch writes the new rows of the keys it touched.

Every batch writes to a fresh attempt folder of its epoch and then creates a commit marker, so a
replayed batch never duplicates rows and never deletes anything. A key's current rows are those of
the latest epoch that wrote it. Every ``compact_every`` epochs the batch writes the whole current
state instead (a base), and reads start from the latest base, so reading stays bounded however long
the stream runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linkmend.sources.storage import FileStore


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: StructType, compact_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.compact_every = compact_every
        self.stored_schema = StructType(list(schema.fields) + [StructField("_epoch", LongType(), False)])
        self.files = FileStore(spark)

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def _path(self, epoch: int, attempt: str) -> str:
        return f"{self.root}/epoch={epoch:020d}/attempt-{attempt}"

    def _commits(self) -> dict[int, tuple[str, str]]:
        """Epoch -> (kind, path) of one committed attempt per epoch, from the marker names alone."""
        chosen: dict[int, tuple[str, str]] = {}
        for name in sorted(self.files.list_names(self._log)):
            epoch, kind, attempt = name.split("-", 2)
            chosen.setdefault(int(epoch), (kind, self._path(int(epoch), attempt)))
        return chosen

    def has_commits(self) -> bool:
        return bool(self.files.list_names(self._log))

    def write(self, rows: DataFrame, epoch: int) -> None:
        """Write the batch's rows for epoch ``epoch`` (idempotent per epoch: one attempt is read)."""
        kind = "delta"
        if epoch > 0 and epoch % self.compact_every == 0:
            earlier = self.current(before=epoch)
            cond = [earlier[k].eqNullSafe(F.col(f"_new.{k}")) for k in self.keys]
            kept = earlier.join(rows.select(*self.keys).distinct().alias("_new"), cond, "left_anti")
            rows = kept.unionByName(rows.select(*self.schema.fieldNames()))
            kind = "base"
        attempt = uuid.uuid4().hex
        path = self._path(epoch, attempt)
        rows.select(*self.schema.fieldNames()).withColumn("_epoch", F.lit(epoch).cast("long")).write.parquet(path)
        self.files.write_text(f"{self._log}/{epoch:020d}-{kind}-{attempt}", path)

    def _paths(self, before: int | None) -> list[str]:
        commits = {e: c for e, c in self._commits().items() if before is None or e < before}
        bases = [e for e, (kind, _) in commits.items() if kind == "base"]
        start = max(bases) if bases else min(commits, default=0)
        return [path for e, (_, path) in sorted(commits.items()) if e >= start]

    def all_rows(self, before: int | None = None) -> DataFrame:
        paths = self._paths(before)
        if not paths:
            return self.spark.createDataFrame([], self.stored_schema)
        return self.spark.read.schema(self.stored_schema).parquet(*paths)

    def current(self, before: int | None = None, only_keys: DataFrame | None = None) -> DataFrame:
        """Rows of each key's latest epoch (optionally only for ``only_keys``, epochs < ``before``)."""
        rows = self.all_rows(before)
        if only_keys is not None:
            wanted = only_keys.select(*self.keys).distinct().alias("_k")
            cond = [rows[k].eqNullSafe(F.col(f"_k.{k}")) for k in self.keys]
            rows = rows.join(wanted, cond, "left_semi")
        latest = F.max("_epoch").over(Window.partitionBy(*self.keys))
        return rows.withColumn("_latest", latest).where(F.col("_epoch") == F.col("_latest")).select(
            *self.schema.fieldNames()
        )
