"""Technical indicators over final candle revisions.

Bars are ordered by ts within each series (exchange, pair, interval_min);
missing bars are not filled, so "previous" means the previous existing bar.
A series holds one row per bar, bounded by its time span over the bar period
(not by trading volume), so per-series windows stay small even for the busiest
pair. Simple indicators are frame aggregates; Wilder's recursive smoothing runs
per series in ``applyInPandas`` on Arrow batches.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["exchange", "pair", "interval_min"]


def _ordered() -> Window:
    return Window.partitionBy(*SERIES).orderBy("ts")


def _frame(n: int) -> Window:
    return _ordered().rowsBetween(-(n - 1), 0)


def moving_average(bars: DataFrame, n: int = 20) -> DataFrame:
    w = _frame(n)
    ma = F.when(F.count("close").over(w) == n, F.avg("close").over(w).cast("double"))
    return bars.select(*SERIES, "ts", "close", ma.alias("ma"))


def bollinger_bands(bars: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    w = _frame(n)
    full = F.count("close").over(w) == n
    middle = F.when(full, F.avg("close").over(w).cast("double"))
    sd = F.when(full, F.stddev_pop(F.col("close").cast("double")).over(w))
    staged = bars.select(*SERIES, "ts", middle.alias("middle"), sd.alias("stddev"))
    return staged.select(*SERIES, "ts", "middle", "stddev",
                         (F.col("middle") + F.lit(k) * F.col("stddev")).alias("upper"),
                         (F.col("middle") - F.lit(k) * F.col("stddev")).alias("lower"))


def with_true_range(bars: DataFrame) -> DataFrame:
    """Add ``true_range``: the greatest of high - low and the gaps to the previous close."""
    prev = F.lag("close").over(_ordered())
    staged = bars.withColumn("_prev_close", prev)
    hl = F.col("high") - F.col("low")
    tr = F.when(F.col("_prev_close").isNull(), hl).otherwise(F.greatest(
        hl, F.abs(F.col("high") - F.col("_prev_close")), F.abs(F.col("low") - F.col("_prev_close"))))
    return staged.withColumn("true_range", tr.cast("decimal(21,8)")).drop("_prev_close")


def atr(bars: DataFrame, n: int = 14) -> DataFrame:
    w = _frame(n)
    staged = with_true_range(bars)
    value = F.when(F.count("true_range").over(w) == n, F.avg("true_range").over(w).cast("double"))
    return staged.select(*SERIES, "ts", "true_range", value.alias("atr"))


def with_changes(bars: DataFrame) -> DataFrame:
    """Add ``change`` (close - previous close), ``gain_part`` and ``loss_part``."""
    change = F.col("close") - F.lag("close").over(_ordered())
    staged = bars.withColumn("change", change)
    return staged.withColumn("gain_part", F.when(F.col("change") > 0, F.col("change")).otherwise(
        F.when(F.col("change").isNotNull(), F.lit(0)))) \
        .withColumn("loss_part", F.when(F.col("change") < 0, -F.col("change")).otherwise(
            F.when(F.col("change").isNotNull(), F.lit(0))))


def rsi(bars: DataFrame, n: int = 14) -> DataFrame:
    w = _frame(n)
    staged = with_changes(bars)
    gain, loss = F.sum("gain_part").over(w), F.sum("loss_part").over(w)
    full = F.count("change").over(w) == n
    value = F.when(full & ((gain + loss) != 0),
                   F.lit(100.0) * gain.cast("double") / (gain + loss).cast("double"))
    return staged.select(*SERIES, "ts", value.alias("rsi"))


def _wilder_smoother(n: int):
    """A pandas function for Wilder's smoothing, self-contained so it ships to workers by value.

    Mean of the first n values, then ((n - 1) * prev + x) / n; null before the
    n-th value. Evaluated as an exponential mean with alpha 1/n seeded by the
    first window's mean.
    """
    def smooth(values: pd.Series) -> pd.Series:
        out = pd.Series(float("nan"), index=values.index)
        if len(values) < n:
            return out
        seed = values.iloc[:n].mean()
        tail = pd.concat([pd.Series([seed]), values.iloc[n:].reset_index(drop=True)], ignore_index=True)
        out.iloc[n - 1:] = tail.ewm(alpha=1.0 / n, adjust=False).mean().to_numpy()
        return out
    return smooth


def wilder_atr(bars: DataFrame, n: int = 14) -> DataFrame:
    staged = with_true_range(bars).select(*SERIES, "ts", F.col("true_range").cast("double").alias("tr"))
    smooth = _wilder_smoother(n)
    cols = [*SERIES, "ts", "atr"]

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="stable").reset_index(drop=True)
        pdf["atr"] = smooth(pdf["tr"])
        return pdf[cols]

    return staged.groupBy(*SERIES).applyInPandas(
        per_series, "exchange string, pair string, interval_min int, ts timestamp, atr double")


def wilder_rsi(bars: DataFrame, n: int = 14) -> DataFrame:
    staged = with_changes(bars).select(*SERIES, "ts", F.col("gain_part").cast("double").alias("g"),
                                       F.col("loss_part").cast("double").alias("l"))
    smooth = _wilder_smoother(n)
    cols = [*SERIES, "ts", "avg_gain", "avg_loss", "rsi"]

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="stable").reset_index(drop=True)
        head = pd.Series([float("nan")])
        pdf["avg_gain"] = pd.concat([head, smooth(pdf["g"].iloc[1:])], ignore_index=True)
        pdf["avg_loss"] = pd.concat([head, smooth(pdf["l"].iloc[1:])], ignore_index=True)
        total = pdf["avg_gain"] + pdf["avg_loss"]
        pdf["rsi"] = (100.0 * pdf["avg_gain"] / total).where(total != 0)
        return pdf[cols]

    return staged.groupBy(*SERIES).applyInPandas(
        per_series, "exchange string, pair string, interval_min int, ts timestamp, "
                    "avg_gain double, avg_loss double, rsi double")


def feature_table(bars: DataFrame) -> DataFrame:
    """Per-bar features and the next-bar direction label; no row is dropped, and the return after a close of 0 is null.

    All features share one window partitioning and ordering, so the series are
    sorted once and no join is needed.
    """
    w, w20, w14 = _ordered(), _frame(20), _frame(14)
    staged = with_changes(with_true_range(bars))
    full20 = F.count("close").over(w20) == 20
    middle = F.when(full20, F.avg("close").over(w20).cast("double"))
    sd = F.when(full20, F.stddev_pop(F.col("close").cast("double")).over(w20))
    gain, loss = F.sum("gain_part").over(w14), F.sum("loss_part").over(w14)
    rsi14 = F.when((F.count("change").over(w14) == 14) & ((gain + loss) != 0),
                   F.lit(100.0) * gain.cast("double") / (gain + loss).cast("double"))
    atr14 = F.when(F.count("true_range").over(w14) == 14, F.avg("true_range").over(w14).cast("double"))
    nxt = F.lead("close").over(w)
    out = staged.select(
        *SERIES, "ts", "close",
        (F.try_divide("close", F.lag("close").over(w)) - F.lit(1)).cast("double").alias("ret_1"),
        middle.alias("ma_20"), sd.alias("_sd"), atr14.alias("atr_14"), rsi14.alias("rsi_14"),
        F.when(nxt.isNotNull(), (nxt > F.col("close")).cast("int")).alias("label"))
    return out.select(*SERIES, "ts", "close", "ret_1", "ma_20",
                      (F.col("ma_20") + F.lit(2.0) * F.col("_sd")).alias("bb_upper"),
                      (F.col("ma_20") - F.lit(2.0) * F.col("_sd")).alias("bb_lower"),
                      "atr_14", "rsi_14", "label")
