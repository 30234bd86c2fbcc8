"""Topic scans as Structured Streaming queries with file sinks and checkpoints.

The landed topic log stands in for the topic source: the same six columns as
Spark's Kafka source, read with a fixed schema. A Kafka deployment swaps the
reader for ``readStream.format("kafka")`` with ``subscribe`` or
``subscribePattern`` and ``startingOffsets="earliest"``; the rest is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.schemas import MESSAGES

DEFAULT_TOPICS = ("Kestrel_Spread", "Corvid_Spread")


def topic_source(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_topic_scan(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     topics=DEFAULT_TOPICS, trigger: dict | None = None):
    """Stream every record of the listed topics (exact names, a set) into ``out_dir``.

    The file sink with its checkpoint makes each record land once per
    delivery, across stops and restarts.
    """
    wanted = sorted(set(topics))
    stream = topic_source(spark, source).where(F.col("topic").isin(*wanted))
    return (stream.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def run_topic_replay(spark: SparkSession, source: str, out_dir: str, checkpoint_root: str,
                     group: str = "archive") -> None:
    """Replay every topic from the oldest record until caught up, resuming the group's progress.

    Each consumer group keeps its own checkpoint; a second run after a
    completed one adds nothing, and topics that appear later are picked up by
    the next run.
    """
    q = (topic_source(spark, source).writeStream.format("parquet").option("path", out_dir)
         .option("checkpointLocation", f"{checkpoint_root}/{group}").trigger(availableNow=True).start())
    q.awaitTermination()
