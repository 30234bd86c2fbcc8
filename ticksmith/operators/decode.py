"""Decoding raw topic records into typed quotes, with a quarantine for bad ones.

Every record is parsed once into a VARIANT array; all checks are column
expressions, so decoding runs inside whole-stage code generation with no Python.
Exact copies of a record (same topic, partition and offset) count once. Copies
are identical rows, so ``distinct()`` on the narrow decoded columns removes them
with a hash aggregate and partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.functions import json as J
from ticksmith.functions import topics as TP
from ticksmith.functions.numbers import plain_decimal_text
from ticksmith.functions.time import epoch_micros, micros, utc_date_of_micros
from ticksmith.operators.common import once

RECORD_ID = ["topic", "partition", "offset"]
QUOTE_ID = ["topic", "partition", "seq"]
QUOTE_FIELDS = ["topic", "partition", "offset", "exchange", "pair_value", "ts", "bid", "ask"]

# Quarantine reasons, in the order the checks apply.
BAD_TOPIC = "bad_topic"
NOT_AN_ARRAY = "not_an_array"
BAD_TIME = "bad_time"
MISSING_PAIR = "missing_pair"
BAD_PRICE = "bad_price"


def distinct_records(messages: DataFrame) -> DataFrame:
    """Messages with exact copies (same topic, partition, offset) counted once."""
    return messages.distinct()


def not_depth(topic: Column) -> Column:
    """Depth feeds are never archived; the test is case-sensitive."""
    return ~F.coalesce(topic.contains("Depth"), F.lit(False))


_WS = r"[ \t\n\r]*"
_PLAIN_STRING = r'"([^"\\\x00-\x1f]*)"'
# A spread record in its plain shape: [number, "decimal", "decimal", "text"(, "text")].
# Such a value is valid JSON whose typed fields can be read off the text itself.
PLAIN_SPREAD = ("^" + _WS + r"\[" + _WS + r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?)" + _WS + "," + _WS
                + r'"(-?[0-9]+(?:\.[0-9]+)?)"' + _WS + "," + _WS + r'"(-?[0-9]+(?:\.[0-9]+)?)"' + _WS + ","
                + _WS + _PLAIN_STRING + "(?:" + _WS + "," + _WS + r'"[^"\\\x00-\x1f]*"' + ")?" + _WS + r"\]"
                + _WS + "$")


# Tokens of a value in the plain spread shape: its number, then its quoted strings.
PLAIN_TOKEN = r'"[^"]*"|-?[0-9]+(?:\.[0-9]+)?'


def _unquote(token: Column) -> Column:
    return token.substr(F.lit(2), F.length(token) - F.lit(2))


def parse_records(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add the parsed fields of each record.

    Adds ``n_parts``, ``topic_ok``, ``exchange``, ``method``, ``interval_min``,
    ``text`` (UTF-8), ``is_array``, ``ts_us``, ``ts``, ``t_seconds``,
    ``pair_value``, ``bid``, ``ask`` and ``reason`` (null when the record
    passes). Values in the plain spread shape are read with one regular
    expression; every other value is parsed as JSON into a VARIANT array.
    ``keep`` limits the output to those columns plus ``reason``.
    """
    fields = TP.topic_fields(F.col("topic"))
    text = J.utf8_text(F.col("value"))
    staged = messages.select(
        "*",
        fields["n_parts"].alias("n_parts"),
        fields["valid"].alias("topic_ok"),
        fields["exchange"].alias("exchange"),
        fields["method"].alias("method"),
        fields["interval_min"].alias("interval_min"),
        text.alias("text"),
    ).withColumn("plain", F.coalesce(J.is_valid_utf8(F.col("text")) & F.col("text").rlike(PLAIN_SPREAD),
                                     F.lit(False)))
    staged = staged.withColumn("arr", F.when(~F.col("plain"), J.json_array(F.col("text")))) \
        .withColumn("_tok", F.when(F.col("plain"), F.regexp_extract_all(F.col("text"), F.lit(PLAIN_TOKEN), 0)))

    elements = staged.select(
        "*", *[F.get(F.col("arr"), i).alias(f"_e{i}") for i in range(4)],
    ).select("*", *[J.kind(F.col(f"_e{i}")).alias(f"_k{i}") for i in range(4)])
    e0, e1, e2 = (F.col(f"_e{i}") for i in range(3))
    k0, k1, k2 = (F.col(f"_k{i}") for i in range(3))
    texts = elements.select(
        "*", *[F.when(F.col(f"_k{i}") == "STRING", F.try_variant_get(F.col(f"_e{i}"), "$", "string"))
               .alias(f"_s{i}") for i in (1, 2, 3)])
    plain = F.col("plain")

    def token(i: int) -> Column:
        t = F.get(F.col("_tok"), i)
        return t if i == 0 else _unquote(t)

    pair_raw = F.when(plain, token(3)).otherwise(F.col("_s3"))
    pair_text = F.regexp_replace(pair_raw, r"^\s+|\s+$", "")
    time_ok = plain | J.kind_is_number(k0)
    seconds = F.when(plain, token(0).try_cast("decimal(38,6)")).when(
        J.kind_is_number(k0), F.try_variant_get(e0, "$", "decimal(38,6)"))
    parsed = texts.select(
        *messages.columns, "n_parts", "topic_ok", "exchange", "method", "interval_min", "text",
        (plain | F.col("arr").isNotNull()).alias("is_array"),
        time_ok.alias("time_ok"),
        epoch_micros(seconds).alias("ts_us"),
        seconds.alias("t_seconds"),
        F.when(pair_text != "", pair_text).alias("pair_value"),
        F.when(plain, token(1).try_cast("decimal(20,8)"))
        .otherwise(J.kind_decimal(k1, F.col("_s1"), e1, "decimal(20,8)")).alias("bid"),
        F.when(plain, token(2).try_cast("decimal(20,8)"))
        .otherwise(J.kind_decimal(k2, F.col("_s2"), e2, "decimal(20,8)")).alias("ask"),
    )
    spread_method = F.coalesce(F.col("method") == "Spread", F.lit(False))
    reason = (
        F.when(~F.col("topic_ok"), F.lit(BAD_TOPIC))
        .when(~F.col("is_array"), F.lit(NOT_AN_ARRAY))
        .when(~F.col("time_ok") | F.col("ts_us").isNull(), F.lit(BAD_TIME))
        .when(spread_method & F.col("pair_value").isNull(), F.lit(MISSING_PAIR))
        .when(spread_method & (F.col("bid").isNull() | F.col("ask").isNull()), F.lit(BAD_PRICE))
    )
    out = parsed.withColumn("ts", F.timestamp_micros(F.col("ts_us"))).withColumn("reason", reason)
    if keep is not None:
        out = out.select(*dict.fromkeys([*keep, "reason"]))
    return once(out)


def spread_records(messages: DataFrame) -> DataFrame:
    """Records of spread topics only; the suffix test reaches the Parquet scan."""
    return messages.where(F.col("topic").endswith("_Spread") & TP.is_spread_topic(F.col("topic")))


def quote_decode(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Valid spread records as typed quotes, one row per distinct record.

    Columns: topic, partition, seq (the offset), exchange, pair (element 3,
    trimmed), ts (element 0, epoch seconds to the microsecond), bid, ask.
    With ``distinct=False`` exact copies are kept, for callers that remove them
    later on fewer rows (``QUOTE_ID`` names the record).
    """
    quotes = parsed_quotes(parse_records(spread_records(messages), keep=QUOTE_FIELDS))
    return quotes.distinct() if distinct else quotes


def parsed_quotes(parsed: DataFrame) -> DataFrame:
    """The quotes among parsed records of spread topics."""
    return parsed.where(F.col("reason").isNull()).select(
        "topic", "partition", F.col("offset").alias("seq"), "exchange",
        F.col("pair_value").alias("pair"), "ts", "bid", "ask",
    )


def with_spread(quotes: DataFrame) -> DataFrame:
    """Add the exact spread ``ask - bid``; zero and negative spreads stay."""
    return quotes.withColumn("spread", F.col("ask") - F.col("bid"))


def quote_spread(messages: DataFrame, distinct: bool = True) -> DataFrame:
    return with_spread(quote_decode(messages, distinct))


def malformed_quarantine(messages: DataFrame) -> DataFrame:
    """Distinct non-depth records failing a check, each with its first failing reason."""
    parsed = parse_records(messages.where(not_depth(F.col("topic"))), keep=[*RECORD_ID, "text"])
    bad = parsed.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", J.repaired_utf8(F.col("text")).alias("value"), "reason",
    )
    return bad.distinct()


def payload_parse(messages: DataFrame) -> DataFrame:
    """Each distinct record's value as an array of element texts (null unless a JSON array)."""
    text = J.utf8_text(F.col("value"))
    staged = messages.select("topic", "partition", "offset", text.alias("text")) \
        .withColumn("arr", J.json_array(F.col("text")))
    out = staged.select("topic", "partition", "offset",
                        J.element_texts(F.col("text"), F.col("arr")).alias("elements"))
    return out.distinct()


def topic_parts(messages: DataFrame) -> DataFrame:
    """One row per distinct topic with its pieces and validity."""
    topics = messages.select("topic").distinct()
    fields = TP.topic_fields(F.col("topic"))
    return topics.select("topic", *[fields[k].alias(k) for k in
                                     ("n_parts", "valid", "exchange", "method", "interval_min")])


def topic_exclusion(messages: DataFrame) -> DataFrame:
    """Distinct records whose topic does not contain ``Depth`` (case-sensitive)."""
    return messages.where(not_depth(F.col("topic"))).select(*RECORD_ID).distinct()


def epoch_date_parts(messages: DataFrame) -> DataFrame:
    """UTC year, month and day of each record whose element 0 is a JSON number."""
    parsed = parse_records(messages, keep=[*RECORD_ID, "is_array", "time_ok", "ts_us"])
    timed = parsed.where(F.col("is_array") & F.col("time_ok") & F.col("ts_us").isNotNull())
    day = utc_date_of_micros(F.col("ts_us"))
    out = timed.select(*RECORD_ID, F.timestamp_micros(F.col("ts_us")).alias("ts"),
                       F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day"))
    return out.distinct()


def payload_encode(quotes: DataFrame) -> DataFrame:
    """Each decoded quote back as canonical JSON ``[time,"bid","ask","pair"]``.

    Time is plain epoch seconds, prices plain decimals; trailing fractional
    zeros and a bare point are removed.
    """
    seconds = plain_decimal_text((micros(F.col("ts")).cast("decimal(38,0)") / F.lit(1_000_000)).cast("decimal(38,6)"))
    pair_json = F.regexp_replace(F.to_json(F.array(F.col("pair"))), r"^\[|\]$", "")
    value = F.concat(F.lit("["), seconds, F.lit(',"'), plain_decimal_text(F.col("bid")), F.lit('","'),
                     plain_decimal_text(F.col("ask")), F.lit('",'), pair_json, F.lit("]"))
    return quotes.select("topic", "partition", F.col("seq").alias("offset"), value.alias("value"))


def subscription_filter(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Distinct records of valid topics whose feed is on the active watchlist.

    The semi join matches exchange, method and pair (the record key) exactly
    and the interval null-safely, so a feed listed twice still keeps each
    record once. The watchlist is small; adaptive execution broadcasts it once
    its measured size is below the broadcast threshold.
    """
    fields = TP.topic_fields(F.col("topic"))
    records = messages.select(
        *RECORD_ID, fields["valid"].alias("_valid"), fields["exchange"].alias("_exchange"),
        fields["method"].alias("_method"), fields["interval_min"].alias("_interval"),
        F.col("key").cast("string").alias("pair"),
    ).where(F.col("_valid") & F.col("pair").isNotNull())
    watch = subscriptions.where(F.col("active")).select(
        F.col("exchange").alias("_s_exchange"), F.col("method").alias("_s_method"),
        F.col("pair").alias("_s_pair"), F.col("interval_min").alias("_s_interval")).distinct()
    cond = ((F.col("_exchange") == F.col("_s_exchange")) & (F.col("_method") == F.col("_s_method"))
            & (F.col("pair") == F.col("_s_pair")) & F.col("_interval").eqNullSafe(F.col("_s_interval")))
    kept = records.join(watch, cond, "left_semi")
    return kept.select(*RECORD_ID, "pair").distinct()


def replay_dedup(quotes: DataFrame) -> DataFrame:
    """Collapse quotes equal in (exchange, pair, ts, bid, ask): smallest seq and copy count."""
    return quotes.groupBy("exchange", "pair", "ts", "bid", "ask").agg(
        F.min("seq").alias("seq"), F.count(F.lit(1)).alias("n_copies"))
