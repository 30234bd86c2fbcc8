"""History, latest and current-state queries over quotes, trades, bars and order books."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.operators import decode as D
from ticksmith.operators import history as H
from ticksmith.operators.spreads import latest_quote
from ticksmith.plans.quotes import messages
from ticksmith.session import fresh_dir
from ticksmith.sources import read_table

WEEK_START, WEEK_END = "2026-03-02", "2026-03-09"


def symbol_quotes(spark: SparkSession, root: str, exchange: str | None, pair: str | None,
                  distinct: bool = True) -> DataFrame:
    """Decoded quotes of one symbol; the exchange reaches the scan as a topic predicate."""
    msgs = messages(spark, root)
    if exchange is not None:
        msgs = msgs.where(F.col("topic") == F.lit(f"{exchange}_Spread"))
    return H.symbol(D.quote_spread(msgs, distinct), exchange, pair)


def quotes_history(spark: SparkSession, root: str, exchange: str = "Kestrel", pair: str = "XQRXZUSD",
                   start=WEEK_START, end=WEEK_END, n: int = 100) -> DataFrame:
    """A symbol's quotes in ``[start, end)``, oldest first, at most ``n``."""
    quotes = H.in_range(symbol_quotes(spark, root, exchange, pair), "ts", start, end)
    top = H.first_n(quotes, [F.col("ts"), F.col("seq"), F.col("partition")], n)
    return top.select("position", "ts", "seq", "partition", "bid", "ask", "spread")


def quotes_latest(spark: SparkSession, root: str, exchange: str | None = None, pair: str | None = None,
                  n: int = 100) -> DataFrame:
    """The newest ``n`` quotes by quote time, overall or for one symbol."""
    quotes = symbol_quotes(spark, root, exchange, pair)
    order = [F.col("ts").desc(), F.col("seq").desc(), F.col("partition").desc(), F.col("topic").desc()]
    return H.first_n(quotes, order, n).select("position", "exchange", "pair", "ts", "seq", "bid", "ask", "spread")


def symbol_trades(spark: SparkSession, root: str, exchange: str | None, pair: str | None) -> DataFrame:
    return H.distinct_trades(H.symbol(read_table(spark, root, "trades"), exchange, pair))


def trades_history(spark: SparkSession, root: str, exchange: str = "Kestrel", pair: str = "XQRXZUSD",
                   start=WEEK_START, end=WEEK_END, n: int = 100) -> DataFrame:
    """A symbol's trades in ``[start, end)``, oldest first by (ts, seq, trade_id)."""
    trades = H.in_range(symbol_trades(spark, root, exchange, pair), "ts", start, end)
    top = H.first_n(trades, [F.col("ts"), F.col("seq"), F.col("trade_id")], n)
    return top.select("position", "trade_id", "ts", "seq", "price", "size", "taker_side")


def trades_latest(spark: SparkSession, root: str, exchange: str | None = None, pair: str | None = None,
                  n: int = 100) -> DataFrame:
    """The newest ``n`` trades, overall or for one symbol."""
    trades = symbol_trades(spark, root, exchange, pair)
    order = [F.col("ts").desc(), F.col("seq").desc(), F.col("trade_id").desc()]
    return H.first_n(trades, order, n).select("position", "trade_id", "exchange", "pair", "ts", "price", "size",
                                              "taker_side")


def symbol_bars(spark: SparkSession, root: str, exchange: str, pair: str, interval_min: int) -> DataFrame:
    candles = H.symbol(read_table(spark, root, "candles"), exchange, pair) \
        .where(F.col("interval_min") == F.lit(interval_min))
    return H.final_bars(candles)


BAR_COLUMNS = ["position", "ts", "open", "high", "low", "close", "volume", "n_trades"]


def ohlcv_history(spark: SparkSession, root: str, exchange: str = "Kestrel", pair: str = "XQRXZUSD",
                  interval_min: int = 5, start=WEEK_START, end=WEEK_END, n: int = 100) -> DataFrame:
    """A symbol's final bars of one period in ``[start, end)``, oldest first."""
    bars = H.in_range(symbol_bars(spark, root, exchange, pair, interval_min), "ts", start, end)
    return H.first_n(bars, [F.col("ts")], n).select(*BAR_COLUMNS)


def ohlcv_latest(spark: SparkSession, root: str, exchange: str = "Kestrel", pair: str = "XQRXZUSD",
                 interval_min: int = 5, n: int = 100) -> DataFrame:
    """A symbol's newest ``n`` final bars of one period."""
    bars = symbol_bars(spark, root, exchange, pair, interval_min)
    return H.first_n(bars, [F.col("ts").desc()], n).select(*BAR_COLUMNS)


def symbol_books(spark: SparkSession, root: str, exchange: str | None, pair: str | None) -> DataFrame:
    return H.distinct_books(H.symbol(read_table(spark, root, "orderbooks"), exchange, pair))


BOOK_COLUMNS = ["position", "book_id", "ts", "seq", "bids", "asks"]


def orderbooks_history(spark: SparkSession, root: str, exchange: str = "Corvid", pair: str = "QRX-USD",
                       start=None, end=None, n: int = 9000, levels: int | None = None) -> DataFrame:
    """A symbol's books in ``[start, end)``, oldest first, optionally cut to the best levels."""
    books = H.in_range(symbol_books(spark, root, exchange, pair), "ts", start, end)
    top = H.first_n(books, [F.col("ts"), F.col("seq"), F.col("book_id")], n)
    return H.cut_levels(top, levels).select(*BOOK_COLUMNS)


def orderbooks_latest(spark: SparkSession, root: str, exchange: str = "Corvid", pair: str = "QRX-USD",
                      n: int = 100, levels: int | None = None) -> DataFrame:
    """A symbol's newest ``n`` books."""
    books = symbol_books(spark, root, exchange, pair)
    top = H.first_n(books, [F.col("ts").desc(), F.col("seq").desc(), F.col("book_id").desc()], n)
    return H.cut_levels(top, levels).select(*BOOK_COLUMNS)


def orderbook_top_levels(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Every distinct book with each side cut to its best ``n`` levels."""
    books = H.distinct_books(read_table(spark, root, "orderbooks"))
    return books.select(
        "book_id", "exchange", "pair", "ts",
        H.top_levels(F.col("bids"), n, True).alias("bids"), H.top_levels(F.col("asks"), n, False).alias("asks"),
        H.side_size(F.col("bids")).alias("n_bids"), H.side_size(F.col("asks")).alias("n_asks"))


def quotes_current(spark: SparkSession, root: str, exchange: str | None = None,
                   pair: str | None = None) -> DataFrame:
    """The current quote of every symbol (or one), with its instrument's assets."""
    current = latest_quote(symbol_quotes(spark, root, exchange, pair, distinct=False))
    inst = read_table(spark, root, "instruments").select("exchange", "pair", "base_asset", "quote_asset") \
        .dropDuplicates(["exchange", "pair"])
    out = current.join(inst, ["exchange", "pair"], "left")
    return out.select("exchange", "pair", "base_asset", "quote_asset", "ts", "bid", "ask", "spread")


def orderbooks_current(spark: SparkSession, root: str, exchange: str | None = None,
                       pair: str | None = None) -> DataFrame:
    """The current book of every symbol (or one), sides exactly as stored."""
    books = H.symbol(read_table(spark, root, "orderbooks"), exchange, pair)
    current = H.latest_by(books, ["exchange", "pair"], "ts", ["seq", "book_id"])
    return current.select("exchange", "pair", "book_id", "ts", "bids", "asks")


def backfill_keys(instruments: DataFrame, start: str | dt.date = "2026-03-02") -> DataFrame:
    d = F.lit(str(start)).cast("date")
    usd = instruments.where(F.col("quote_asset") == "USD").select("exchange", "base_asset").distinct()
    key = F.concat_ws("/", F.col("base_asset"), F.upper("exchange"), F.year(d).cast("string"),
                      F.date_format(d, "MMMM"), F.dayofmonth(d).cast("string"))
    return usd.select(
        "exchange", "base_asset",
        F.concat(F.upper("exchange"), F.lit("_SPOT_"), F.col("base_asset"), F.lit("_USD")).alias("symbol_id"),
        F.date_format(d, "yyyy-MM-dd").alias("start_iso"), key.alias("backfill_key"))


def backfill_key(spark: SparkSession, root: str, start: str | dt.date = "2026-03-02") -> DataFrame:
    """Vendor symbol, ISO start date and dated archive key of each USD asset."""
    return backfill_keys(read_table(spark, root, "instruments"), start)


def orderbook_backfill(spark: SparkSession, root: str, assets=(("Corvid", "QRX"),),
                       start: str | dt.date = "2026-03-02", limit: int = 9000, levels: int = 5,
                       out_dir: str | None = None) -> DataFrame:
    """Copy up to ``limit`` books per asset from ``start`` into its dated archive key.

    Each asset is an independent top-n over its own symbol; the result is
    written partitioned by backfill key with dynamic partition overwrite, so a
    rerun replaces only the keys it produced and an asset without books
    writes nothing.
    """
    out_dir = out_dir or fresh_dir(spark, "backfill")
    instruments = read_table(spark, root, "instruments")
    keys = backfill_keys(instruments, start)
    usd = instruments.where(F.col("quote_asset") == "USD").select("exchange", "base_asset", "pair")
    parts = []
    for exchange, base in assets:
        target = usd.where((F.col("exchange") == exchange) & (F.col("base_asset") == base))
        books = H.distinct_books(read_table(spark, root, "orderbooks").where(F.col("exchange") == exchange))
        books = books.join(target.select("pair"), "pair", "left_semi")
        books = H.in_range(books, "ts", str(start), None)
        top = books.orderBy("ts", "seq", "book_id").limit(limit)
        key = keys.where((F.col("exchange") == exchange) & (F.col("base_asset") == base))
        top = top.join(key.select("exchange", "backfill_key"), "exchange")
        parts.append(H.cut_levels(top, levels))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    cols = ["backfill_key", "book_id", "exchange", "pair", "ts", "seq", "bids", "asks"]
    result.select(*cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("backfill_key").parquet(out_dir)
    try:
        back = spark.read.schema(result.select(*cols).schema).parquet(out_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], result.select(*cols).schema)
    return back.select(*cols)
