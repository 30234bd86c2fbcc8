"""Indicator jobs over final candle revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticksmith.operators import indicators as I
from ticksmith.operators.history import final_bars
from ticksmith.sources import read_table


def bars(spark: SparkSession, root: str) -> DataFrame:
    """Final revision of every bar (exact copies collapse)."""
    return final_bars(read_table(spark, root, "candles"))


def moving_average(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Mean of the last ``n`` closes per bar."""
    return I.moving_average(bars(spark, root), n)


def bollinger_bands(spark: SparkSession, root: str, n: int = 20, k: float = 2.0) -> DataFrame:
    """20-bar mean close plus and minus two population standard deviations."""
    return I.bollinger_bands(bars(spark, root), n, k)


def atr(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    """Average true range over ``n`` bars as a simple mean."""
    return I.atr(bars(spark, root), n)


def rsi(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    """Relative strength index from simple sums of gains and losses."""
    return I.rsi(bars(spark, root), n)


def wilder_atr(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    """Average true range with Wilder's recursive smoothing."""
    return I.wilder_atr(bars(spark, root), n)


def wilder_rsi(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    """Relative strength index with Wilder's recursive smoothing."""
    return I.wilder_rsi(bars(spark, root), n)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Per-bar features and a next-bar direction label."""
    return I.feature_table(bars(spark, root))


def next_return_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Logistic model of next-bar direction, scored on the latest held-out bars."""
    from ticksmith.operators.model import next_return_classifier as fit_and_score
    return fit_and_score(I.feature_table(bars(spark, root)))
