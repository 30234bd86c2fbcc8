"""Landed feed payloads (REST poll bodies, websocket frames) into typed rows.

Bodies are parsed once into VARIANT values; rows of a poll are unnested with
``posexplode`` so each quote keeps its list position. Everything runs as column
expressions on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.functions import json as J
from ticksmith.functions.numbers import plain_decimal_text
from ticksmith.functions.time import MICROS_PER_SECOND, epoch_micros
from ticksmith.operators.common import once

OBJECT_TEXT = r"^\s*\{"
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

# Reject reasons of the ingest jobs.
HTTP_ERROR = "http_error"
UNPARSABLE_BODY = "unparsable_body"
ERROR_RESPONSE = "error_response"
MISSING_RESULT = "missing_result"
NO_USABLE_ROWS = "no_usable_rows"
NO_INTERVAL = "no_interval"
NOT_AN_OBJECT = "not_an_object"
NO_TIME = "no_time"
BAD_TIME = "bad_time"
NO_PRODUCT = "no_product"
BAD_PRICE = "bad_price"


def _object(text: Column) -> Column:
    """The JSON object held by ``text`` as a VARIANT; null for any other document."""
    return F.when(F.coalesce(text.rlike(OBJECT_TEXT), F.lit(False)), J.parse_variant(text))


def _pair_rows(doc: Column) -> Column:
    """The list under the poll's own pair in a parsed body."""
    result = F.try_variant_get(doc, "$.result", "map<string,variant>")
    return F.try_variant_get(F.element_at(result, F.col("pair")), "$", "array<variant>")


def parsed_polls(polls: DataFrame) -> DataFrame:
    """Add ``doc`` (the body object), ``errors`` (its error list) and ``rows`` (the list under
    the poll's own pair) plus ``poll_reason``: null when the poll may yield rows."""
    staged = polls.withColumn("doc", _object(F.col("body")))
    staged = staged.select(
        "*",
        F.try_variant_get(F.col("doc"), "$.error", "array<variant>").alias("errors"),
        J.kind(F.try_variant_get(F.col("doc"), "$.error", "variant")).alias("_error_kind"),
        _pair_rows(F.col("doc")).alias("rows"),
    )
    error_free = F.col("_error_kind").isNull() | (F.col("_error_kind") == "VOID") | \
        (F.coalesce(F.size("errors"), F.lit(-1)) == 0)
    reason = (F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit(HTTP_ERROR))
              .when(F.col("doc").isNull(), F.lit(UNPARSABLE_BODY))
              .when(~error_free, F.lit(ERROR_RESPONSE))
              .when(F.col("rows").isNull(), F.lit(MISSING_RESULT)))
    return once(staged.withColumn("poll_reason", reason).drop("_error_kind"))


def _poll_elements(polls: DataFrame, keep_texts: bool = False) -> DataFrame:
    """One row per element of each valid poll's list, with ``pos`` and the element array ``e``.

    With ``keep_texts``, ``written`` holds the element's values as texts, numbers as written.
    """
    valid = polls.where(F.col("poll_reason").isNull())
    kept = [c for c in polls.columns if c not in ("doc", "errors", "rows", "body")]
    if not keep_texts:
        exploded = valid.select(*kept, F.posexplode("rows").alias("pos", "element"))
        return exploded.withColumn("e", F.try_variant_get(F.col("element"), "$", "array<variant>"))
    written = _pair_rows(J.parse_variant(J.numbers_as_strings(F.col("body"))))
    exploded = valid.withColumn("written", written).select(
        *kept, F.posexplode(F.arrays_zip("rows", "written")).alias("pos", "element"))
    return exploded.select(*kept, "pos", F.try_variant_get(F.col("element.rows"), "$", "array<variant>").alias("e"),
                           F.try_variant_get(F.col("element.written"), "$", "array<string>").alias("written"))


def _typed_elements(df: DataFrame, n: int) -> DataFrame:
    """Add kinds ``_k{i}`` and string values ``_s{i}`` of the first ``n`` elements of ``e``."""
    with_e = df.select("*", *[F.get(F.col("e"), i).alias(f"_e{i}") for i in range(n)])
    with_k = with_e.select("*", *[J.kind(F.col(f"_e{i}")).alias(f"_k{i}") for i in range(n)])
    return with_k.select("*", *[F.when(F.col(f"_k{i}") == "STRING", F.try_variant_get(F.col(f"_e{i}"), "$", "string"))
                                .alias(f"_s{i}") for i in range(n)])


def _dec(i: int, dtype: str = "decimal(20,8)") -> Column:
    return J.kind_decimal(F.col(f"_k{i}"), F.col(f"_s{i}"), F.col(f"_e{i}"), dtype)


def _epoch_us(i: int) -> Column:
    seconds = F.when(J.kind_is_number(F.col(f"_k{i}")), F.try_variant_get(F.col(f"_e{i}"), "$", "decimal(38,6)"))
    return epoch_micros(seconds)


def spread_poll_quotes(polls: DataFrame, keep_texts: bool = False) -> DataFrame:
    """Quote rows of valid Spread polls: poll_id, pos, exchange, pair, ts, bid, ask.

    An element yields a row when it is an array of at least three elements:
    a JSON number of epoch seconds, then two decimal numbers (strings or numbers).
    """
    spread = parsed_polls(polls.where(F.col("method") == "Spread"))
    elements = _typed_elements(_poll_elements(spread, keep_texts), 3)
    texts = [F.get("written", i).alias(name) for i, name in ((1, "bid_text"), (2, "ask_text"))] if keep_texts else []
    rows = elements.select(
        "poll_id", F.col("pos").cast("int").alias("pos"), "exchange", "pair", "requested_at",
        (F.size("e") >= 3).alias("_long"), _epoch_us(0).alias("ts_us"),
        _dec(1).alias("bid"), _dec(2).alias("ask"), *texts,
    )
    rows = once(rows).where(F.coalesce(F.col("_long"), F.lit(False)) & F.col("ts_us").isNotNull()
                            & F.col("bid").isNotNull() & F.col("ask").isNotNull())
    cols = ["poll_id", "pos", "exchange", "pair", F.timestamp_micros("ts_us").alias("ts"), "bid", "ask"]
    if keep_texts:
        cols += ["ts_us", "bid_text", "ask_text", "requested_at"]
    return rows.select(*cols)


def poll_errors(polls: DataFrame) -> DataFrame:
    """One row per element of a non-empty error list: poll_id, error_pos, pair, method, error."""
    parsed = polls.select("poll_id", "pair", "method",
                          F.try_variant_get(_object(F.col("body")), "$.error", "array<variant>").alias("errors"))
    exploded = parsed.select("poll_id", "pair", "method", F.posexplode("errors").alias("error_pos", "x"))
    text = F.when(J.kind(F.col("x")) == "STRING", F.try_variant_get(F.col("x"), "$", "string")) \
        .when(J.kind(F.col("x")) != "VOID", F.to_json(F.col("x")))
    return exploded.select("poll_id", F.col("error_pos").cast("int").alias("error_pos"), "pair", "method",
                           text.alias("error"))


def poll_rejects(polls: DataFrame, method: str, accepted: DataFrame) -> DataFrame:
    """Polls of ``method`` that yield no row: source, source_id and reason.

    ``accepted`` has the ``poll_id`` of every row that polls of the method gave.
    """
    parsed = parsed_polls(polls.where(F.col("method") == method))
    no_interval = (F.col("method") == "OHLC") & F.col("interval_min").isNull()
    judged = parsed.select("poll_id", F.coalesce("poll_reason", F.when(no_interval, NO_INTERVAL)).alias("reason"))
    used = accepted.select(F.col("poll_id").alias("used_id"), F.lit(True).alias("used")).distinct()
    return judged.join(used, F.col("poll_id").eqNullSafe(F.col("used_id")), "left") \
        .where(F.col("reason").isNotNull() | F.col("used").isNull()) \
        .select(F.lit("poll").alias("source"), F.col("poll_id").alias("source_id"),
                F.coalesce("reason", F.lit(NO_USABLE_ROWS)).alias("reason"))


def _value_text(i: int) -> Column:
    """A number or a string of plain digits as it stands in the element."""
    text = F.get("written", i)
    return F.when(F.col(f"_k{i}") == "STRING", F.concat(F.lit('"'), text, F.lit('"'))).otherwise(text)


def candle_revisions(polls: DataFrame, keep_texts: bool = False) -> DataFrame:
    """Every well-formed bar element of valid OHLC polls with its poll and position.

    Elements are ``[bar_start, open, high, low, close, vwap, volume, count]`` with a
    numeric bar start, decimal prices and volume, and an integer count. With
    ``keep_texts``, ``values_json`` holds the eight values as received.
    """
    ohlc = parsed_polls(polls.where((F.col("method") == "OHLC") & F.col("interval_min").isNotNull()))
    elements = _typed_elements(_poll_elements(ohlc, keep_texts), 8)
    texts = [F.concat_ws(",", *map(_value_text, range(8))).alias("values_json")] if keep_texts else []
    count_ok = F.col("_k7").isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    rows = elements.select(
        "poll_id", F.col("pos").cast("int").alias("pos"), "exchange", "pair", "interval_min", "requested_at",
        (F.size("e") >= 8).alias("_long"), _epoch_us(0).alias("ts_us"),
        _dec(1).alias("open"), _dec(2).alias("high"), _dec(3).alias("low"), _dec(4).alias("close"),
        _dec(5).alias("vwap"), _dec(6, "decimal(30,8)").alias("volume"),
        F.when(count_ok, F.try_variant_get(F.col("_e7"), "$", "bigint")).alias("n_trades"),
        *texts,
    )
    required = ["ts_us", "open", "high", "low", "close", "vwap", "volume", "n_trades"]
    ok = F.coalesce(F.col("_long"), F.lit(False))
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return once(rows).where(ok).withColumn("ts", F.timestamp_micros("ts_us"))


def ticker_fields(frames: DataFrame) -> DataFrame:
    """Add the ticker fields of each frame and ``frame_reason`` (null for a usable quote)."""
    doc = _object(F.col("payload"))
    staged = frames.withColumn("doc", doc)
    staged = staged.select(
        "*",
        J.kind(F.try_variant_get("doc", "$.time", "variant")).alias("_time_kind"),
        J.kind(F.try_variant_get("doc", "$.product_id", "variant")).alias("_product_kind"),
        J.kind(F.try_variant_get("doc", "$.best_bid", "variant")).alias("_bid_kind"),
        J.kind(F.try_variant_get("doc", "$.best_ask", "variant")).alias("_ask_kind"),
        F.try_variant_get("doc", "$.time", "string").alias("_time_any"),
        F.try_variant_get("doc", "$.product_id", "string").alias("_product_any"),
        F.try_variant_get("doc", "$.best_bid", "string").alias("_bid_any"),
        F.try_variant_get("doc", "$.best_ask", "string").alias("_ask_any"),
        F.try_variant_get("doc", "$.type", "string").alias("msg_type_raw"),
    )
    time_text = F.when(F.col("_time_kind") == "STRING", F.col("_time_any"))
    product = F.when(F.col("_product_kind") == "STRING", F.col("_product_any"))
    bid_text = F.when(F.col("_bid_kind") == "STRING", F.col("_bid_any"))
    ask_text = F.when(F.col("_ask_kind") == "STRING", F.col("_ask_any"))
    plain = lambda t: F.when(F.coalesce(t.rlike(J.DECIMAL_TEXT), F.lit(False)), t.try_cast("decimal(20,8)"))
    out = staged.select(
        *frames.columns,
        F.col("doc").isNotNull().alias("is_object"),
        (F.col("_time_kind").isNotNull() & (F.col("_time_kind") != "VOID")).alias("has_time"),
        time_text.alias("time_text"),
        iso_epoch_micros(time_text).alias("ts_us"),
        product.alias("pair"), bid_text.alias("bid_text"), ask_text.alias("ask_text"),
        plain(bid_text).alias("bid"), plain(ask_text).alias("ask"),
        F.col("msg_type_raw").alias("msg_type"),
    )
    reason = (F.when(~F.col("is_object"), F.lit(NOT_AN_OBJECT))
              .when(F.col("time_text").isNull(), F.lit(NO_TIME))
              .when(F.col("ts_us").isNull(), F.lit(BAD_TIME))
              .when(F.coalesce(F.col("pair") == "", F.lit(True)), F.lit(NO_PRODUCT))
              .when(F.col("bid").isNull() | F.col("ask").isNull(), F.lit(BAD_PRICE)))
    return once(out.withColumn("frame_reason", reason))


def iso_epoch_micros(text: Column) -> Column:
    """Microseconds since the epoch named by an ISO-8601 date-time; no zone means UTC.

    Digits past the sixth fractional digit are dropped; invalid text gives null.
    """
    valid = F.coalesce(text.rlike(ISO_DATETIME), F.lit(False))
    trimmed = F.regexp_replace(text, r"(\.\d{6})\d+", "$1")
    zoned = F.when(trimmed.rlike(r"(Z|[+-]\d{2}(:?\d{2})?)$"), trimmed).otherwise(F.concat(trimmed, F.lit("Z")))
    return F.when(valid, F.unix_micros(zoned.try_cast("timestamp")))


def ticker_quotes(frames: DataFrame, keep_texts: bool = False) -> DataFrame:
    """Usable ticker frames as quotes: frame_id, exchange 'Corvid', pair, ts, bid, ask."""
    fields = ticker_fields(frames).where(F.col("frame_reason").isNull())
    cols = ["frame_id", F.lit("Corvid").alias("exchange"), "pair", F.timestamp_micros("ts_us").alias("ts"),
            "bid", "ask"]
    if keep_texts:
        cols += ["ts_us", "bid_text", "ask_text", "received_at"]
    return fields.select(*cols)


def timed_frames(frames: DataFrame) -> DataFrame:
    """Frames whose payload is a JSON object with a non-null ``time``: frame_id and msg_type."""
    fields = ticker_fields(frames)
    return fields.where(F.col("is_object") & F.col("has_time")).select("frame_id", "msg_type")


def iso_to_epoch(frames: DataFrame) -> DataFrame:
    """Ticker times as epoch microseconds and seconds (null when the text is not ISO-8601)."""
    fields = ticker_fields(frames).where(F.col("time_text").isNotNull())
    return fields.select("frame_id", "time_text", F.col("ts_us").alias("epoch_us"),
                         (F.col("ts_us").cast("decimal(22,0)") / F.lit(MICROS_PER_SECOND))
                         .cast("decimal(16,6)").alias("epoch_seconds"))


def feed_union(poll_quotes: DataFrame, ticker: DataFrame) -> DataFrame:
    """Both feeds in one quote table, duplicates kept."""
    a = poll_quotes.select(F.lit("poll").alias("source"), F.col("poll_id").alias("source_id"),
                           F.col("pos").alias("source_pos"), "exchange", "pair", "ts", "bid", "ask",
                           *[c for c in ("ts_us", "bid_text", "ask_text") if c in poll_quotes.columns])
    b = ticker.select(F.lit("ticker").alias("source"), F.col("frame_id").alias("source_id"),
                      F.lit(0).alias("source_pos"), "exchange", "pair", "ts", "bid", "ask",
                      *[c for c in ("ts_us", "bid_text", "ask_text") if c in ticker.columns])
    return a.unionByName(b)


def spread_record_value(union: DataFrame) -> DataFrame:
    """Add topic, record_key and the canonical JSON array text of each quote record.

    Poll (Kestrel) records are ``[time,"bid","ask","pair"]``; ticker (Corvid)
    records repeat the pair: ``[time,"bid","ask","pair","pair"]``.
    """
    seconds = plain_decimal_text((F.col("ts_us").cast("decimal(38,0)") / F.lit(MICROS_PER_SECOND))
                                 .cast("decimal(38,6)"))
    pair_json = F.regexp_replace(F.to_json(F.array(F.col("pair"))), r"^\[|\]$", "")
    tail = F.when(F.col("source") == "ticker", F.concat(pair_json, F.lit(","), pair_json)).otherwise(pair_json)
    value = F.concat(F.lit("["), seconds, F.lit(",\""), F.col("bid_text"), F.lit("\",\""), F.col("ask_text"),
                     F.lit("\","), tail, F.lit("]"))
    return union.select("source", "source_id", "source_pos",
                        F.concat(F.col("exchange"), F.lit("_Spread")).alias("topic"),
                        F.col("pair").alias("record_key"), value.alias("value"),
                        "exchange", "pair", "ts", "bid", "ask")
