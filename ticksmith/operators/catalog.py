"""Catalogs of exchanges, assets, symbols and bar periods, and OHLCV bars from trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.time import floor_time, parse_duration_us
from ticksmith.operators.history import trade_order

KEY = ["exchange", "pair"]


def list_exchanges(observations: DataFrame) -> DataFrame:
    """Per exchange: distinct pairs and time coverage, pre-aggregated per pair first."""
    per_pair = observations.groupBy(*KEY).agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    return per_pair.groupBy("exchange").agg(
        F.count("pair").alias("n_pairs"), F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"))


def list_assets(instruments: DataFrame) -> DataFrame:
    roles = instruments.select("exchange", F.explode(F.array(
        F.struct(F.col("base_asset").alias("asset"), F.lit(1).alias("b"), F.lit(0).alias("q")),
        F.struct(F.col("quote_asset").alias("asset"), F.lit(0).alias("b"), F.lit(1).alias("q")))).alias("r"))
    flat = roles.select("exchange", "r.asset", "r.b", "r.q")
    return flat.groupBy("asset").agg(
        F.sum("b").cast("bigint").alias("n_as_base"), F.sum("q").cast("bigint").alias("n_as_quote"),
        F.countDistinct("exchange").alias("n_exchanges"))


def list_symbols(instruments: DataFrame, quotes: DataFrame, trades: DataFrame) -> DataFrame:
    q = quotes.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_quotes"), F.min("ts").alias("_qf"),
                                 F.max("ts").alias("_ql"))
    t = trades.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_trades"), F.min("ts").alias("_tf"),
                                 F.max("ts").alias("_tl"))
    inst = instruments.select(*KEY, "base_asset", "quote_asset", "status").dropDuplicates(KEY)
    merged = inst.join(q, KEY, "full_outer").join(t, KEY, "full_outer")
    symbol_id = F.when(F.col("base_asset").isNotNull(), F.concat(
        F.upper("exchange"), F.lit("_SPOT_"), F.col("base_asset"), F.lit("_"), F.col("quote_asset")))
    return merged.select(
        *KEY, symbol_id.alias("symbol_id"), "base_asset", "quote_asset", "status",
        F.coalesce("n_quotes", F.lit(0)).cast("bigint").alias("n_quotes"),
        F.coalesce("n_trades", F.lit(0)).cast("bigint").alias("n_trades"),
        F.least("_qf", "_tf").alias("first_ts"), F.greatest("_ql", "_tl").alias("last_ts"))


def list_periods(bars: DataFrame) -> DataFrame:
    per_symbol = bars.groupBy("interval_min", *KEY).agg(F.count(F.lit(1)).alias("_n"))
    return per_symbol.groupBy("interval_min").agg(F.count(F.lit(1)).alias("n_symbols"),
                                                  F.sum("_n").cast("bigint").alias("n_bars"))


def ohlcv_bars(trades: DataFrame, period_minutes: int = 1) -> DataFrame:
    """Epoch-aligned OHLCV bars: first/last price by (ts, seq, trade_id), extremes, exact volume, count.

    One aggregate with map-side partial aggregation per (exchange, pair, bar).
    """
    step = parse_duration_us(f"{period_minutes} minutes")
    keyed = trades.withColumn("_bar", floor_time(F.col("ts"), step)).withColumn("_k", trade_order())
    bars = keyed.groupBy(*KEY, "_bar").agg(
        F.min_by("price", "_k").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "_k").alias("close"), F.sum("size").alias("volume"),
        F.count(F.lit(1)).alias("n_trades"))
    return bars.select(*KEY, F.col("_bar").alias("ts"), "open", "high", "low", "close",
                       F.col("volume").cast("decimal(30,8)").alias("volume"), "n_trades")
