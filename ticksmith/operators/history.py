"""Historical and current-state queries over quotes, trades, bars and order books.

Range queries push the symbol and time predicates to the Parquet scan, remove
exact copies on the filtered rows only, and take the first ``n`` with a
distributed top-n (``orderBy().limit()`` plans a per-partition top-n plus a
merge), so only ``n`` rows ever reach one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions.time import utc_instant
from ticksmith.session import staged

LEVEL_TYPE = "array<struct<price:decimal(20,8),size:decimal(20,8)>>"


def in_range(df: DataFrame, ts: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= ts < end``; bounds are instants (naive values read as UTC)."""
    if start is not None:
        df = df.where(F.col(ts) >= utc_instant(start))
    if end is not None:
        df = df.where(F.col(ts) < utc_instant(end))
    return df


def symbol(df: DataFrame, exchange: str | None, pair: str | None) -> DataFrame:
    if exchange is not None:
        df = df.where(F.col("exchange") == F.lit(exchange))
    if pair is not None:
        df = df.where(F.col("pair") == F.lit(pair))
    return df


def first_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based ``position``."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def final_bars(candles: DataFrame) -> DataFrame:
    """The final revision (greatest seq) of every bar; exact copies collapse with it."""
    key = ["exchange", "pair", "interval_min", "ts"]
    cols = ["open", "high", "low", "close", "volume", "n_trades"]
    return candles.groupBy(*key).agg(F.max("seq").alias("seq"),
                                     *[F.max_by(c, "seq").alias(c) for c in cols])


def distinct_books(books: DataFrame) -> DataFrame:
    return books.distinct()


def distinct_trades(trades: DataFrame) -> DataFrame:
    return trades.distinct()


def top_levels(side: Column, n: int, descending: bool) -> Column:
    """Best ``n`` levels of a book side; equal prices keep their stored order; null stays null."""
    indexed = F.transform(side, lambda x, i: F.struct(
        x["price"].alias("p"), (-i if descending else i).alias("o"), x["size"].alias("s")))
    ordered = F.sort_array(indexed, asc=not descending)
    cut = F.slice(ordered, 1, n)
    return F.transform(cut, lambda x: F.struct(x["p"].alias("price"), x["s"].alias("size"))).cast(LEVEL_TYPE)


def cut_levels(books: DataFrame, levels: int | None) -> DataFrame:
    if levels is None:
        return books
    return books.withColumn("bids", top_levels(F.col("bids"), levels, True)) \
        .withColumn("asks", top_levels(F.col("asks"), levels, False))


def side_size(side: Column) -> Column:
    return F.when(side.isNotNull(), F.size(side)).cast("int")


def latest_by(df: DataFrame, key: list[str], first: str, rest: list[str]) -> DataFrame:
    """Per key, the row greatest by (``first``, *``rest``).

    A hash aggregate finds each key's greatest ``first``, staged with one row per
    key; only the rows tied at it are then shuffled and ranked. Of exact copies
    one is returned.
    """
    newest = staged(df.groupBy(*key).agg(F.max(first).alias("_max_first")), "newest")
    tied = df.join(newest, key).where(F.col(first) == F.col("_max_first")).drop("_max_first")
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in rest])
    return tied.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def trade_order() -> Column:
    """The order of a pair's trades: by time, sequence number, then trade id."""
    return F.struct("ts", "seq", "trade_id")
