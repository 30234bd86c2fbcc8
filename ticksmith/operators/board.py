"""The live board: signal, display names, watchlist order, change flags and payload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions.numbers import fixed_scale_text
from ticksmith.operators.sequence import changed, with_previous
from ticksmith.operators.spreads import (
    KEY, board_bound_us, board_columns, exact_mean, newest_windows, window_params, window_stats,
)
from ticksmith.session import staged

BOARD_COLUMNS = ["exchange", "pair", "window_end", "bid", "ask", "spread", "avg_spread", "n_quotes", "below_avg"]


def spread_signal(board: DataFrame) -> DataFrame:
    """Green when the spread is strictly below the window mean, else red; compared numerically."""
    return board.select(*KEY, "spread", "avg_spread", "below_avg",
                        F.when(F.col("below_avg"), F.lit("green")).otherwise(F.lit("red")).alias("signal"))


def named_instruments(instruments: DataFrame) -> DataFrame:
    return instruments.where(F.col("display_name").isNotNull()).select(*KEY, "display_name", "display_rank")


def board_display_names(board: DataFrame, instruments: DataFrame) -> DataFrame:
    """Board rows of named instruments only (inner match on exchange and pair)."""
    named = board.join(named_instruments(instruments), KEY, "inner")
    return named.select(*KEY, "display_name", "display_rank", *BOARD_COLUMNS[2:])


def board_order(named_board: DataFrame) -> DataFrame:
    """Named board in watchlist order: display_rank, then exchange, then pair.

    The named board holds one row per display-named instrument, a small catalog
    bounded set, so the global ordering window is cheap.
    """
    w = Window.orderBy("display_rank", "exchange", "pair")
    return named_board.select(
        F.row_number().over(w).cast("int").alias("position"), "display_rank", "display_name", *KEY,
        "bid", "ask", "spread", "avg_spread", "below_avg",
    )


def window_boards(quotes: DataFrame, length="15 seconds", slide="5 seconds") -> DataFrame:
    """Every non-empty window of every key with its latest quote and mean spread."""
    stats = window_stats(quotes, length, slide, with_latest=True)
    return stats.select(*KEY, "window_end", "bid", "ask",
                        exact_mean(F.col("spread_sum"), F.col("n_quotes")).alias("avg_spread"))


def change_flags(boards: DataFrame) -> DataFrame:
    """Flag bid, ask and mean changes against the key's previous window row."""
    prev = with_previous(boards, KEY, "window_end", ["bid", "ask", "avg_spread"])
    return prev.select(*KEY, "window_end", "bid", "ask", "avg_spread",
                       changed("bid").alias("bid_changed"), changed("ask").alias("ask_changed"),
                       changed("avg_spread").alias("avg_changed"))


def board_with_flags(quotes: DataFrame, length="15 seconds", slide="5 seconds", as_of=None,
                     distinct_on: list[str] | None = None) -> DataFrame:
    """The board plus change flags against each key's previous non-empty window.

    The previous window is found like the board window itself, bounded per key
    by the board window's end minus one slide, so only two windows per key are
    ever aggregated.
    """
    length_us, slide_us = window_params(length, slide)
    current = staged(newest_windows(quotes, None, length_us, slide_us, distinct_on, board_bound_us(slide_us, as_of)),
                     "board-windows")
    bounds = current.select(*KEY, (F.col("_end") - F.lit(slide_us)).alias("_e"))
    previous = newest_windows(quotes, bounds, length_us, slide_us, distinct_on).select(
        *KEY, F.col("bid").alias("prev_bid"), F.col("ask").alias("prev_ask"),
        exact_mean(F.col("spread_sum"), F.col("n_quotes")).alias("prev_avg_spread"),
        F.lit(True).alias("has_prev"))
    board = board_columns(current).join(previous, KEY, "left")
    return board.select(*BOARD_COLUMNS, changed("bid").alias("bid_changed"), changed("ask").alias("ask_changed"),
                        changed("avg_spread").alias("avg_changed"))


def named_spread_board(board_flags: DataFrame, instruments: DataFrame) -> DataFrame:
    named = board_flags.join(named_instruments(instruments), KEY, "inner")
    return named.select(
        "display_rank", "display_name", *BOARD_COLUMNS, "bid_changed", "ask_changed", "avg_changed",
    ).orderBy("display_rank", "exchange", "pair")


def json_string(text: F.Column) -> F.Column:
    """A text as a JSON string literal, escaped by Spark's JSON writer."""
    return F.regexp_replace(F.to_json(F.array(text)), r"^\[|\]$", "")


def board_payload(board: DataFrame) -> DataFrame:
    """The board as one compact JSON document: exchange -> pair -> four decimal strings.

    Folding is two-level (pairs per exchange, then exchanges), and the board
    holds one row per pair, so the single output row is bounded by the catalog.
    """
    values = F.struct(
        fixed_scale_text(F.col("bid"), 8).alias("bid"), fixed_scale_text(F.col("ask"), 8).alias("ask"),
        fixed_scale_text(F.col("spread"), 8).alias("spread"),
        fixed_scale_text(F.col("avg_spread"), 12).alias("avg_spread"),
    )
    pair_json = F.concat(json_string(F.col("pair")), F.lit(":"),
                         F.to_json(values, {"ignoreNullFields": "false"}))
    per_exchange = board.groupBy("exchange").agg(
        F.array_sort(F.collect_list(F.struct(F.col("pair").alias("k"), pair_json.alias("v")))).alias("items"),
        F.count(F.lit(1)).alias("n"))
    exchange_json = F.concat(
        json_string(F.col("exchange")), F.lit(":{"),
        F.array_join(F.transform(F.col("items"), lambda x: x["v"]), ","), F.lit("}"))
    folded = per_exchange.select(F.struct(F.col("exchange").alias("k"), exchange_json.alias("v")).alias("e"), "n")
    whole = folded.agg(F.array_sort(F.collect_list("e")).alias("es"), F.sum("n").alias("n_pairs"))
    return whole.select(
        F.concat(F.lit("{"), F.coalesce(F.array_join(F.transform(F.col("es"), lambda x: x["v"]), ","), F.lit("")),
                 F.lit("}")).alias("payload"),
        F.coalesce(F.col("n_pairs"), F.lit(0)).cast("bigint").alias("n_pairs"),
    )


def market_filter(board: DataFrame, instruments: DataFrame, exchange: str | None = None,
                  quote_asset: str = "USD") -> DataFrame:
    """Board rows whose instrument has the given quote asset (and exchange, when given)."""
    inst = instruments.where(F.col("quote_asset") == F.lit(quote_asset))
    if exchange is not None:
        inst = inst.where(F.col("exchange") == F.lit(exchange))
    inst = inst.select(*KEY, "base_asset", "quote_asset").dropDuplicates(KEY)
    out = board.join(inst, KEY, "inner")
    return out.select(*KEY, "base_asset", "quote_asset", "bid", "ask", "spread", "avg_spread", "below_avg")


def limit_prices() -> tuple[Column, Column, Column]:
    """Mid price, and the prices to buy and to sell at if the spread reverts to its mean: mid -/+ avg_spread / 2, exact."""
    mid = ((F.col("bid") + F.col("ask")) / F.lit(2)).cast("decimal(22,9)")
    half = (F.col("avg_spread") / F.lit(2)).cast("decimal(26,13)")
    return mid, (mid - half).cast("decimal(27,13)"), (mid + half).cast("decimal(27,13)")


def limit_price_hint(board: DataFrame) -> DataFrame:
    mid, buy, sell = limit_prices()
    return board.select(*KEY, mid.alias("mid"), "avg_spread", buy.alias("buy_limit"), sell.alias("sell_limit"))
