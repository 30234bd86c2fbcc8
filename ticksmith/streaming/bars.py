"""One-minute OHLCV bars from the trade stream, exact however late a trade arrives.

A streaming aggregation keyed by (exchange, pair, bar start) keeps each bar's
partial aggregates in Spark's checkpointed state store: counts and volumes add,
extremes take max and min, open and close take the first and last trade by
(ts, seq, trade_id). In update mode each micro-batch emits only the bars it changed,
which are appended to an update log (idempotent per batch id); the final bars
are the log compacted to the newest row per bar. A trade received hours late
still lands in its own bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.functions.time import floor_time
from ticksmith.operators.history import trade_order
from ticksmith.schemas import TRADES
from ticksmith.streaming.common import drop_redeliveries, state_partitions
from ticksmith.streaming.state import UpdateLog

KEY = ["exchange", "pair", "ts"]
BAR_SCHEMA = ("exchange string, pair string, ts timestamp, open decimal(20,8), high decimal(20,8), "
              "low decimal(20,8), close decimal(20,8), volume decimal(30,8), n_trades bigint")


def trade_stream(spark: SparkSession, source: str) -> DataFrame:
    """Distinct trades in file order; exact copies are dropped however late they arrive."""
    return drop_redeliveries(spark.readStream.schema(TRADES).parquet(source), ["trade_id"])


def bar_aggregates(trades: DataFrame, period_us: int) -> DataFrame:
    staged = trades.withColumn("_k", trade_order()).withColumn("_bar", floor_time(F.col("ts"), period_us))
    return staged.groupBy("exchange", "pair", F.col("_bar").alias("ts")).agg(
        F.min_by("price", "_k").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "_k").alias("close"), F.sum("size").cast("decimal(30,8)").alias("volume"),
        F.count(F.lit(1)).alias("n_trades"))


class BarJob:
    """The foreachBatch body: append the bars changed by the batch to the log."""

    def __init__(self, out_root: str):
        self.log = UpdateLog(f"{out_root}/bar_log", KEY)

    def __call__(self, updated: DataFrame, batch_id: int) -> None:
        self.log.append(updated.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        bars = self.log.read(spark, BAR_SCHEMA)
        return bars.select("exchange", "pair", "ts", "open", "high", "low", "close", "volume", "n_trades")


def start_bar_job(spark: SparkSession, source: str, out_root: str, trigger: dict | None = None,
                  period_minutes: int = 1, partitions: int | None = None):
    job = BarJob(out_root)
    bars = bar_aggregates(trade_stream(spark, source), period_minutes * 60_000_000)
    with state_partitions(spark, partitions):
        query = (bars.writeStream.outputMode("update").foreachBatch(job)
                 .option("checkpointLocation", f"{out_root}/_checkpoints/bars")
                 .trigger(**(trigger or {"processingTime": "5 seconds"})).start())
    return query, job


def run_bar_job(spark: SparkSession, source: str, out_root: str) -> BarJob:
    query, job = start_bar_job(spark, source, out_root, {"availableNow": True})
    query.awaitTermination()
    return job
