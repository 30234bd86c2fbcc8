"""Durable outputs of streaming jobs on plain Parquet.

Plain Parquet has no MERGE, so streaming jobs write in two shapes:

* ``UpdateLog``: each micro-batch appends the rows it changed under
  ``<root>/batch_id=<id>``, overwriting only that folder, so a replayed batch
  rewrites the same rows. Readers keep, per key, the row of the greatest batch
  id (a hash aggregate): a compacted log.
* ``VersionedTable``: small tables (one row per pair) are rewritten whole as
  ``<root>/batch=<id>``; readers take the newest complete version (one holding
  Spark's ``_SUCCESS`` marker), so a reader never sees a half-written table.

Ingest jobs publish into an ``InputTable``, which keeps such versions per input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX = "batch="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def remove_folders(spark: SparkSession, root: str, folders: list[str]) -> None:
    """Remove folders under ``root``; callers name only those they made in this run."""
    fs, _, jvm = _fs(spark, root)
    for folder in folders:
        fs.delete(jvm.org.apache.hadoop.fs.Path(f"{root}/{folder}"), True)


def folder_names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """What follows ``prefix`` in the names of the folders under ``path`` that begin with it."""
    fs, folder, _ = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(folder) if status.isDirectory()]
    return [name[len(prefix):] for name in names if name.startswith(prefix)]


class VersionedTable:
    """A small table whose versions are numbered by the micro-batch that wrote them."""

    def __init__(self, root: str, retain: int = 2):
        self.root = root.rstrip("/")
        self.retain = retain
        self._written: list[int] = []

    def path(self, version: int) -> str:
        return f"{self.root}/{PREFIX}{version}"

    def is_complete(self, spark: SparkSession, version: int) -> bool:
        fs, _, jvm = _fs(spark, self.root)
        return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path(version)}/_SUCCESS"))

    def versions(self, spark: SparkSession) -> list[int]:
        """Complete versions, oldest first."""
        fs, root, jvm = _fs(spark, self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(PREFIX):
                version = int(name[len(PREFIX):])
                if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path(version)}/_SUCCESS")):
                    found.append(version)
        return sorted(found)

    def next_version(self, spark: SparkSession) -> int:
        """A number above every version that was ever begun."""
        fs, root, _ = _fs(spark, self.root)
        names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
        return max((int(name[len(PREFIX):]) + 1 for name in names if name.startswith(PREFIX)), default=0)

    def latest(self, spark: SparkSession, before: int | None = None) -> int | None:
        candidates = [v for v in self.versions(spark) if before is None or v < before]
        return candidates[-1] if candidates else None

    def read(self, spark: SparkSession, version: int | None = None, schema=None) -> DataFrame | None:
        version = self.latest(spark) if version is None else version
        if version is None:
            return None
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(self.path(version))

    def write(self, df: DataFrame, version: int, partition_by: tuple[str, ...] = ()) -> None:
        """Write a version, then remove older versions that this object wrote earlier in this run.

        The newest ``retain`` versions stay, so a reader that picked a version
        just before this write can finish. Versions from other runs are never
        touched.
        """
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(version))
        if version not in self._written:
            self._written.append(version)
        stale, self._written = self._written[:-self.retain], self._written[-self.retain:]
        remove_folders(df.sparkSession, self.root, [f"{PREFIX}{old}" for old in stale])


class InputTable:
    """Rows of several inputs, each under a name of its own.

    Writing an input again replaces its rows and no others: readers take the
    newest complete version of every input. Nothing written earlier is deleted.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, rows: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
        table = VersionedTable(f"{self.root}/input={name}")
        table.write(rows, table.next_version(rows.sparkSession), partition_by)

    def read(self, spark: SparkSession, name: str | None = None) -> DataFrame:
        """The rows of one input, or of all."""
        fs, root, _ = _fs(spark, self.root)
        folders = [f"input={name}"] if name else [status.getPath().getName() for status in fs.listStatus(root)]
        tables = [VersionedTable(f"{self.root}/{folder}") for folder in folders]
        newest = [table.path(version) for table in tables if (version := table.latest(spark)) is not None]
        return spark.read.option("basePath", self.root).parquet(*newest)


class UpdateLog:
    """An append-only log of changed rows, compacted on read to the newest row per key."""

    def __init__(self, root: str, key: list[str]):
        self.root = root.rstrip("/")
        self.key = key

    def append(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def exists(self, spark: SparkSession) -> bool:
        fs, root, _ = _fs(spark, self.root)
        return fs.exists(root)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """The newest row of every key across all complete batches."""
        log = spark.read.schema(f"{schema}, batch_id bigint").parquet(self.root)
        values = [c for c in log.columns if c not in (*self.key, "batch_id")]
        newest = log.groupBy(*self.key).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])
        return newest
