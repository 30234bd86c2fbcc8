"""Ingest jobs: landed poll bodies and websocket frames into keyed topic records."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksmith.functions.topics import topic_name as topic_name_expr
from ticksmith.operators import cursor as C
from ticksmith.operators import feeds as FD
from ticksmith.session import fresh_dir
from ticksmith.sources import read_table
from ticksmith.streaming.state import InputTable, VersionedTable


def input_name(root: str) -> str:
    """The name under which records of a data folder are published unless the caller gives one."""
    return hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]


def polls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "poll_responses", spread=True)


def frames(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticker_frames", spread=True)


def poll_response_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Quote rows of landed Spread poll bodies, tagged with the polled pair."""
    return FD.spread_poll_quotes(polls(spark, root))


def ticker_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Websocket ticker frames in the common quote shape."""
    return FD.ticker_quotes(frames(spark, root))


def timed_message_filter(spark: SparkSession, root: str) -> DataFrame:
    """Frames that carry a time field, with their message type."""
    return FD.timed_frames(frames(spark, root))


def iso_to_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Ticker ISO-8601 times as epoch microseconds and seconds."""
    return FD.iso_to_epoch(frames(spark, root))


def error_response_split(spark: SparkSession, root: str) -> DataFrame:
    """One row per error reported by a poll response."""
    return FD.poll_errors(polls(spark, root))


def feed_union(spark: SparkSession, root: str) -> DataFrame:
    """Quotes of both feeds in one table, duplicates kept."""
    return FD.feed_union(FD.spread_poll_quotes(polls(spark, root)), FD.ticker_quotes(frames(spark, root)))


BAR = ["exchange", "pair", "interval_min", "ts"]


def newest_revisions(bars: DataFrame) -> DataFrame:
    """Each bar's revision from the latest poll."""
    w = Window.partitionBy(*BAR).orderBy(F.col("requested_at").desc(), F.col("poll_id").desc(), F.col("pos").desc())
    return bars.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def candle_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """OHLC poll bodies into one final bar per pair, interval and bar start.

    The bars are merged into the candles table in ``out_dir`` (a fresh folder
    under the shared root by default): a bar that is there already is replaced
    if this input has a later revision, all others stay. Every run writes a new
    version of the table, so readers never see half of one.
    """
    table = VersionedTable(out_dir or fresh_dir(spark, "candles"))
    bars = FD.candle_revisions(polls(spark, root)).select(
        *BAR, "open", "high", "low", "close", "vwap", "volume", "n_trades", "poll_id", "requested_at", "pos")
    version = table.latest(spark)
    if version is not None:
        bars = table.read(spark, version, bars.schema).unionByName(bars)
    table.write(newest_revisions(bars), table.next_version(spark))
    return table.read(spark).drop("requested_at", "pos")


def candle_feed_records(spark: SparkSession, root: str) -> DataFrame:
    revisions = FD.candle_revisions(polls(spark, root), keep_texts=True)
    pair_json = F.regexp_replace(F.to_json(F.array(F.col("pair"))), r"^\[|\]$", "")
    return revisions.select(
        "poll_id", "pos",
        topic_name_expr(F.col("exchange"), F.lit("OHLC"), F.col("interval_min")).alias("topic"),
        F.col("pair").alias("record_key"),
        F.concat(F.lit("["), F.col("values_json"), F.lit(","), pair_json, F.lit("]")).alias("value"),
    )


def candle_feed_ingest(spark: SparkSession, root: str, out_dir: str | None = None, name: str | None = None) -> DataFrame:
    """Every bar revision of OHLC polls as a keyed record on its interval topic.

    Records go to a folder partitioned by topic; polls that yield nothing go to
    a rejects table with their reason. Both keep the rows of earlier inputs;
    those published under the same ``name`` (by default the data folder's) are
    replaced. Returned are the records of all inputs.
    """
    out_dir, name = out_dir or fresh_dir(spark, "candle-feed"), name or input_name(root)
    records, rejects = InputTable(f"{out_dir}/records"), InputTable(f"{out_dir}/rejects")
    records.write(candle_feed_records(spark, root), name, ("topic",))
    rejects.write(FD.poll_rejects(polls(spark, root), "OHLC", records.read(spark, name)), name)
    return records.read(spark).select("poll_id", "pos", "topic", "record_key", "value")


def quote_feed_records(spark: SparkSession, root: str) -> DataFrame:
    union = FD.feed_union(FD.spread_poll_quotes(polls(spark, root), keep_texts=True),
                          FD.ticker_quotes(frames(spark, root), keep_texts=True))
    return FD.spread_record_value(union)


def quote_feed_rejects(spark: SparkSession, root: str, records: DataFrame) -> DataFrame:
    """Polls and frames that gave none of ``records``, with a reason."""
    accepted = records.where("source = 'poll'").select(F.col("source_id").alias("poll_id"))
    frame_rejects = FD.ticker_fields(frames(spark, root)).where(F.col("frame_reason").isNotNull()).select(
        F.lit("ticker").alias("source"), F.col("frame_id").alias("source_id"), F.col("frame_reason").alias("reason"))
    return FD.poll_rejects(polls(spark, root), "Spread", accepted).unionByName(frame_rejects)


def quote_feed_ingest(spark: SparkSession, root: str, out_dir: str | None = None, name: str | None = None) -> DataFrame:
    """Whole ingest job: poll bodies and ticker frames into keyed spread records.

    Writes the records partitioned by topic and a rejects table. Both keep the
    rows of earlier inputs; those published under the same ``name`` (by default
    the data folder's) are replaced, so a rerun adds nothing. Returned are the
    records of all inputs.
    """
    out_dir, name = out_dir or fresh_dir(spark, "quote-feed"), name or input_name(root)
    published, rejects = InputTable(f"{out_dir}/records"), InputTable(f"{out_dir}/rejects")
    order = ["topic", "record_key", "ts", "source_id", "source_pos"]
    records = quote_feed_records(spark, root)
    published.write(records.repartitionByRange(*order).sortWithinPartitions(*order), name, ("topic",))
    rejects.write(quote_feed_rejects(spark, root, published.read(spark, name)), name)
    return published.read(spark).select("source", "source_id", "source_pos", "topic", "record_key", "value", "exchange", "pair",
                                        "ts", "bid", "ask")


def keyed_topic_sink(spark: SparkSession, root: str, out_dir: str | None = None, name: str | None = None) -> DataFrame:
    """Publish quote records keyed by pair under their topic and read them back as bytes.

    Records are range-partitioned on (topic, key, ts, source_id, source_pos)
    and sorted within each file, so the files of a topic, in name order, hold
    every key's records in quote order; a busy key spans several consecutive
    files instead of one oversized task. Records of earlier inputs stay; those
    published under the same ``name`` (by default the data folder's) are replaced.
    """
    sink_table = InputTable(out_dir or fresh_dir(spark, "topic-sink"))
    records = quote_feed_records(spark, root)
    sink = records.select("topic", F.col("record_key").cast("binary").alias("key"),
                          F.col("value").cast("binary").alias("value"), "ts", "source_id", "source_pos")
    order = ["topic", "key", "ts", "source_id", "source_pos"]
    ordered = sink.repartitionByRange(*order).sortWithinPartitions(*order).drop("ts", "source_id", "source_pos")
    sink_table.write(ordered, name or input_name(root), ("topic",))
    return sink_table.read(spark).select("topic", "key", "value")


def topic_name(spark: SparkSession, root: str) -> DataFrame:
    """Topic name of each watchlist feed."""
    subs = read_table(spark, root, "subscriptions")
    return subs.select("sub_id", topic_name_expr(F.col("exchange"), F.col("method"), F.col("interval_min"))
                       .alias("topic"))


CURSOR_TOPIC = "Kestrel_Spread"


def incremental_cursor(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Poll rows newer than the feed cursor, advancing the cursor poll by poll.

    Writes the advanced cursor table (one row per topic and pair) as a new
    version in ``out_dir`` and returns the kept rows. A run starts from the
    newest version there, the first one from the ``feed_cursors`` table.
    """
    table = VersionedTable(out_dir or fresh_dir(spark, "cursors"))
    quotes = FD.spread_poll_quotes(polls(spark, root), keep_texts=True)
    cursors = read_table(spark, root, "feed_cursors")
    version = table.latest(spark)
    if version is not None:
        cursors = table.read(spark, version, cursors.schema)
    table.write(C.advanced_cursors(quotes, cursors, CURSOR_TOPIC), table.next_version(spark))
    return C.incremental_rows(quotes, cursors.where(F.col("topic") == CURSOR_TOPIC))
