"""Sliding-window spread statistics and latest quotes.

Windows are epoch-aligned and half-open, ``[end - length, end)``, for every
``end`` that is a multiple of ``slide``; each quote falls in ``length / slide``
windows. Aggregates are hash aggregates with map-side partial aggregation, so a
hot pair never lands in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.time import floor_micros, micros, parse_duration_us
from ticksmith.session import staged

KEY = ["exchange", "pair"]


def exact_mean(total: Column, count: Column, scale: int = 12) -> Column:
    """``total / count`` rounded half-up to ``scale`` decimals, as ``decimal(25, scale)``.

    Whole units and remainder are divided separately, so a sum of any size
    keeps 22 decimals before the final rounding.
    """
    n = count.cast("decimal(16,0)")
    units = F.call_function("div", total, n)
    rest = (total - (units * n).cast("decimal(23,0)")).cast("decimal(24,8)")
    return (units + F.round(rest / n, scale)).cast(f"decimal(25,{scale})")


def quote_order_key(ts: Column, seq: Column, partition: Column) -> Column:
    """One ``decimal(38,0)`` that orders quotes by (ts, seq, partition).

    Packing the ordering into a single fixed-width value keeps ``max_by`` a hash
    aggregate. Valid for seq below 1e14 and partition below 1e5.
    """
    return (micros(ts).cast("decimal(38,0)") * F.lit("10000000000000000000").cast("decimal(20,0)")
            + seq.cast("decimal(38,0)") * F.lit(100_000) + partition.cast("decimal(38,0)")).cast("decimal(38,0)")


def window_params(length: str | int, slide: str | int) -> tuple[int, int]:
    length_us, slide_us = parse_duration_us(length), parse_duration_us(slide)
    if slide_us <= 0 or length_us % slide_us:
        raise ValueError("slide must be positive and divide the window length")
    return length_us, slide_us


def with_window_ends(df: DataFrame, length: str | int, slide: str | int, ts: str = "ts") -> DataFrame:
    """One row per (row, window holding it), with ``window_end``."""
    length_us, slide_us = window_params(length, slide)
    first_end = floor_micros(micros(F.col(ts)), slide_us) + F.lit(slide_us)
    ends = F.array(*[F.timestamp_micros(first_end + F.lit(k * slide_us)) for k in range(length_us // slide_us)])
    return df.withColumn("window_end", F.explode(ends))


def window_stats(quotes: DataFrame, length: str | int = "15 seconds", slide: str | int = "5 seconds",
                 with_latest: bool = False) -> DataFrame:
    """Per (exchange, pair, window_end): n_quotes, spread_sum and optionally the latest quote.

    Quotes are aggregated per slide interval first, so only one row per
    interval, not every quote, is repeated for the windows that hold it.
    """
    slide_us = window_params(length, slide)[1]
    timed = quotes.withColumn("_pane", F.timestamp_micros(floor_micros(micros(F.col("ts")), slide_us)))
    latest = ["bid", "ask", "spread"] if with_latest else []
    newest = []
    if with_latest:
        timed = timed.withColumn("_k", quote_order_key(F.col("ts"), F.col("seq"), F.col("partition")))
        newest = [F.max("_k").alias("_newest")]
    panes = timed.groupBy(*KEY, "_pane").agg(
        F.count(F.lit(1)).alias("n_quotes"), F.sum("spread").alias("spread_sum"), *newest,
        *[F.max_by(c, "_k").alias(c) for c in latest])
    total = panes.schema["spread_sum"].dataType
    return with_window_ends(panes, length, slide, "_pane").groupBy(*KEY, "window_end").agg(
        F.sum("n_quotes").alias("n_quotes"), F.sum("spread_sum").cast(total).alias("spread_sum"),
        *[F.max_by(c, "_newest").alias(c) for c in latest])


def spread_sum_count(quotes: DataFrame, length: str | int = "15 seconds",
                     slide: str | int = "5 seconds") -> DataFrame:
    stats = window_stats(quotes, length, slide)
    return stats.select(*KEY, "window_end", "spread_sum", "n_quotes")


def avg_spread(quotes: DataFrame, length: str | int = "15 seconds", slide: str | int = "5 seconds") -> DataFrame:
    stats = window_stats(quotes, length, slide)
    return stats.select(*KEY, "window_end", exact_mean(F.col("spread_sum"), F.col("n_quotes")).alias("avg_spread"),
                        "n_quotes")


def latest_quote(quotes: DataFrame) -> DataFrame:
    """Per (exchange, pair), the quote greatest by (ts, seq, partition), whatever the arrival order."""
    k = quote_order_key(F.col("ts"), F.col("seq"), F.col("partition"))
    keyed = quotes.withColumn("_k", k)
    return keyed.groupBy(*KEY).agg(
        F.max_by("ts", "_k").alias("ts"), F.max_by("seq", "_k").alias("seq"),
        F.max_by("bid", "_k").alias("bid"), F.max_by("ask", "_k").alias("ask"),
        F.max_by("spread", "_k").alias("spread"),
    )


def below_average(spread: Column, spread_sum: Column, n_quotes: Column) -> Column:
    """Spread strictly below the exact window mean, decided without rounding: spread * n < sum."""
    return F.coalesce(spread * n_quotes.cast("decimal(20,0)") < spread_sum, F.lit(False))


def newest_windows(quotes: DataFrame, bounds: DataFrame | None, length_us: int, slide_us: int,
                   distinct_on: list[str] | None = None, before_us: int | None = None) -> DataFrame:
    """Per key, the newest non-empty window ending at or before its bound (epoch micros).

    ``bounds`` holds one row per key (exchange, pair, ``_e``); with ``bounds``
    None the bound is global: ``before_us`` when given, else the first slide
    boundary after the newest quote, derived from the per-key maxima. The
    newest quote time below the bound fixes each key's window
    ``_end = min(floor(bound), last window end holding that quote)``. These
    times are staged, one row per key, so the join with the quotes is planned
    from their true size; only quotes inside the windows are then deduplicated
    and aggregated, and the whole history is never shuffled. Returns KEY, ``_end``, n_quotes,
    spread_sum and the latest bid, ask and spread by (ts, seq, partition).
    """
    timed = quotes.withColumn("_us", micros(F.col("ts")))
    if bounds is not None:
        bounds = bounds.withColumn("_e", floor_micros(F.col("_e"), slide_us))
        below = timed.join(bounds, KEY).where(F.col("_us") < F.col("_e"))
        newest = below.groupBy(*KEY).agg(F.max("_us").alias("_newest"), F.max("_e").alias("_e"))
        newest = staged(newest, "newest-quotes")
    else:
        scoped = timed if before_us is None else timed.where(F.col("_us") < F.lit(before_us))
        newest = staged(scoped.groupBy(*KEY).agg(F.max("_us").alias("_newest")), "newest-quotes")
        if before_us is None:
            edge = newest.agg((floor_micros(F.max("_newest"), slide_us) + F.lit(slide_us)).alias("_e"))
        else:
            edge = newest.sparkSession.range(1).select(F.lit(before_us).cast("bigint").alias("_e"))
        newest = newest.crossJoin(F.broadcast(edge))
    ends = newest.select(*KEY, F.least(F.col("_e"), floor_micros(F.col("_newest"), slide_us)
                                       + F.lit(length_us)).alias("_end"))
    tail = timed.join(ends, KEY).where(
        (F.col("_us") >= F.col("_end") - F.lit(length_us)) & (F.col("_us") < F.col("_end")))
    if distinct_on:
        cols = dict.fromkeys([*KEY, "_end", "_us", *distinct_on, "ts", "seq", "partition", "bid", "ask", "spread"])
        tail = tail.select(*cols).distinct()
    k = quote_order_key(F.col("ts"), F.col("seq"), F.col("partition"))
    return tail.withColumn("_k", k).groupBy(*KEY, "_end").agg(
        F.count(F.lit(1)).alias("n_quotes"), F.sum("spread").alias("spread_sum"),
        F.max_by("bid", "_k").alias("bid"), F.max_by("ask", "_k").alias("ask"),
        F.max_by("spread", "_k").alias("spread"),
    )


def board_bound_us(slide_us: int, as_of=None) -> int | None:
    """The board's bound in epoch micros: the last slide boundary at or before ``as_of``."""
    if as_of is None:
        return None
    t = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    us = int(round(t.timestamp() * 1_000_000))
    return us - us % slide_us


def board_columns(windows: DataFrame) -> DataFrame:
    return windows.select(
        *KEY, F.timestamp_micros(F.col("_end")).alias("window_end"), "bid", "ask", "spread",
        exact_mean(F.col("spread_sum"), F.col("n_quotes")).alias("avg_spread"), "n_quotes",
        below_average(F.col("spread"), F.col("spread_sum"), F.col("n_quotes")).alias("below_avg"),
    )


def spread_board(quotes: DataFrame, length: str | int = "15 seconds", slide: str | int = "5 seconds",
                 as_of=None, distinct_on: list[str] | None = None) -> DataFrame:
    """Per pair: latest bid, ask and spread of the newest non-empty window ending at or before
    ``as_of``, with the window's exact mean spread and the below-average signal.

    ``as_of`` defaults to the smallest multiple of ``slide`` after the newest
    quote. Pass ``distinct_on`` to drop exact record copies; the copies are
    then removed only inside the board windows.
    """
    length_us, slide_us = window_params(length, slide)
    windows = newest_windows(quotes, None, length_us, slide_us, distinct_on, board_bound_us(slide_us, as_of))
    return board_columns(windows)
