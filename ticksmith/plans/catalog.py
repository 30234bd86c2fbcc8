"""Catalog jobs and bars built from trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticksmith.operators import catalog as C
from ticksmith.operators import decode as D
from ticksmith.operators.history import distinct_trades, final_bars
from ticksmith.plans.quotes import messages
from ticksmith.sources import read_table

OBS = ["exchange", "pair", "ts"]


def list_exchanges(spark: SparkSession, root: str) -> DataFrame:
    """Exchanges seen in quotes, trades, books and candles, with pair counts and coverage."""
    obs = D.quote_spread(messages(spark, root), distinct=False).select(*OBS) \
        .unionByName(read_table(spark, root, "trades").select(*OBS)) \
        .unionByName(read_table(spark, root, "orderbooks").select(*OBS)) \
        .unionByName(read_table(spark, root, "candles").select(*OBS))
    return C.list_exchanges(obs)


def list_assets(spark: SparkSession, root: str) -> DataFrame:
    """Assets named by the instruments, with role and exchange counts."""
    return C.list_assets(read_table(spark, root, "instruments"))


def list_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Every listed or observed pair with vendor symbol and data coverage."""
    return C.list_symbols(read_table(spark, root, "instruments"), D.quote_spread(messages(spark, root)),
                          distinct_trades(read_table(spark, root, "trades")))


def list_periods(spark: SparkSession, root: str) -> DataFrame:
    """Bar periods with how many symbols and final bars each has."""
    return C.list_periods(final_bars(read_table(spark, root, "candles")))


def ohlcv_bars(spark: SparkSession, root: str, period_minutes: int = 1) -> DataFrame:
    """OHLCV bars of ``period_minutes`` built from distinct trades."""
    return C.ohlcv_bars(distinct_trades(read_table(spark, root, "trades")), period_minutes)
