"""Batch readers for the landed Parquet tables, always with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticksmith.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A file-source path for table ``name``: its folder, or its single file as a glob.

    Spark's streaming file source lists a folder or a glob pattern; the
    bracketed dot turns a single landed file into such a pattern.
    """
    return f"{root.rstrip('/')}/{name}[.]parquet"


def read_table(spark: SparkSession, root: str, name: str, spread: bool = False) -> DataFrame:
    """Read one landed table with its declared schema (no inference).

    With ``spread=True`` a scan that yields fewer splits than the cluster has
    cores (a few large row groups) is redistributed round-robin, so CPU-heavy
    per-record work such as JSON decoding uses every core. Large tables
    already arrive in many splits and are left untouched.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    return balanced(df) if spread else df


def balanced(df: DataFrame) -> DataFrame:
    """Round-robin the rows over all cores when the input has fewer partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
