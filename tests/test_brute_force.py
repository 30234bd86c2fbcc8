"""Jobs without reference SQL, checked against plain-Python computations over the same rows."""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from ticksmith.operators import history as H
from ticksmith.plans import feeds, history, indicators, quotes
from ticksmith.sources import read_table

DEC = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")


def _reject_constant(name):
    raise ValueError(name)


def _reason(topic: str, value: bytes | None) -> str | None:
    """The quarantine reason of one record, straight from the rules."""
    parts = topic.split("_")
    if not (len(parts) == 2 or (len(parts) == 3 and re.fullmatch(r"[0-9]+", parts[2]) and 0 < int(parts[2]) < 2**31)):
        return "bad_topic"
    try:
        arr = json.loads(value.decode("utf-8"), parse_constant=_reject_constant)
    except (ValueError, AttributeError, UnicodeDecodeError):
        return "not_an_array"
    if not isinstance(arr, list):
        return "not_an_array"
    if not arr or isinstance(arr[0], bool) or not isinstance(arr[0], (int, float)):
        return "bad_time"
    if parts[1] == "Spread":
        if len(arr) < 4 or not isinstance(arr[3], str) or not arr[3].strip():
            return "missing_pair"
        for x in arr[1:3]:
            if isinstance(x, str) and DEC.match(x):
                continue
            if isinstance(x, (int, float)) and not isinstance(x, bool):
                continue
            return "bad_price"
    return None


def test_quarantine_reasons_brute_force(spark, odd):
    msgs = read_table(spark, odd, "messages").distinct().toPandas()
    want = {}
    for r in msgs.itertuples():
        if "Depth" in r.topic:
            continue
        reason = _reason(r.topic, r.value)
        if reason:
            want[(r.topic, r.partition, r.offset)] = reason
    got = {(r.topic, r.partition, r.offset): r.reason for r in quotes.malformed_quarantine(spark, odd).collect()}
    assert got == want


def test_orderbooks_current_brute_force(spark, odd):
    books = H.distinct_books(read_table(spark, odd, "orderbooks")).toPandas()
    want = {}
    for (ex, pair), grp in books.groupby(["exchange", "pair"]):
        top = grp.sort_values(["ts", "seq", "book_id"]).iloc[-1]
        want[(ex, pair)] = top["book_id"]
    got = {(r.exchange, r.pair): r.book_id for r in history.orderbooks_current(spark, odd).collect()}
    assert got == want


def test_orderbooks_history_and_latest_brute_force(spark, odd):
    books = H.distinct_books(read_table(spark, odd, "orderbooks")).toPandas()
    sym = books[(books.exchange == "Corvid") & (books.pair == "QRX-USD")].sort_values(["ts", "seq", "book_id"])
    hist = history.orderbooks_history(spark, odd).orderBy("position").collect()
    assert [r.book_id for r in hist] == list(sym["book_id"][:9000])
    latest = history.orderbooks_latest(spark, odd, n=3, levels=2).orderBy("position").collect()
    assert [r.book_id for r in latest] == list(sym["book_id"][::-1][:3])
    assert all(r.bids is None or len(r.bids) <= 2 for r in latest)


def test_wilder_rsi_matches_recursion(spark, sf001):
    got = indicators.wilder_rsi(spark, sf001).toPandas()
    bars = H.final_bars(read_table(spark, sf001, "candles")).toPandas()
    for (ex, pair, iv), grp in bars.groupby(["exchange", "pair", "interval_min"]):
        closes = [float(c) for c in grp.sort_values("ts")["close"]]
        changes = [b - a for a, b in zip(closes, closes[1:])]
        mine = got[(got.exchange == ex) & (got.pair == pair) & (got.interval_min == iv)].sort_values("ts")
        ag = al = None
        for i, row in enumerate(mine.itertuples()):
            if i < 14:
                assert row.rsi is None or math.isnan(row.rsi)
                continue
            gains = [max(c, 0.0) for c in changes[:i]]
            losses = [max(-c, 0.0) for c in changes[:i]]
            if i == 14:
                ag, al = sum(gains[:14]) / 14, sum(losses[:14]) / 14
            else:
                ag, al = (13 * ag + gains[i - 1]) / 14, (13 * al + losses[i - 1]) / 14
            want = None if ag + al == 0 else 100 * ag / (ag + al)
            assert (want is None and (row.rsi is None or math.isnan(row.rsi))) or abs(row.rsi - want) < 1e-6


def test_quote_feed_records_round_trip(spark, odd, scratch):
    records = feeds.quote_feed_ingest(spark, odd, f"{scratch}/feed").collect()
    union = feeds.feed_union(spark, odd).count()
    assert len(records) == union
    for r in records[:2000]:
        arr = json.loads(r.value, parse_float=Decimal)
        assert r.value == json.dumps(json.loads(r.value), separators=(",", ":")) or " " not in r.value
        assert r.topic == f"{r.exchange}_Spread" and r.record_key == r.pair
        assert Decimal(str(arr[0])) * 1_000_000 == Decimal(int((r.ts - pd.Timestamp("1970-01-01").to_pydatetime())
                                                              .total_seconds() * 1_000_000 + 0.5))
        assert Decimal(arr[1]) == r.bid and Decimal(arr[2]) == r.ask
        assert arr[3:] == ([r.pair, r.pair] if r.exchange == "Corvid" else [r.pair])


def test_keyed_sink_reads_back_the_records(spark, odd, scratch):
    sink = feeds.keyed_topic_sink(spark, odd, f"{scratch}/sink")
    records = feeds.quote_feed_ingest(spark, odd, f"{scratch}/feed")
    as_bytes = records.select("topic", F.col("record_key").cast("binary").alias("key"),
                              F.col("value").cast("binary").alias("value"))
    assert sink.count() == as_bytes.count()
    assert sink.exceptAll(as_bytes).count() == 0


def test_candle_feed_records(spark, odd, scratch):
    rows = feeds.candle_feed_ingest(spark, odd, f"{scratch}/candles").collect()
    assert rows
    for r in rows:
        arr = json.loads(r.value)
        assert len(arr) == 9 and arr[8] == r.record_key and isinstance(arr[0], int) and isinstance(arr[7], int)
        assert r.topic.startswith("Kestrel_OHLC_") and " " not in r.value


def test_backfill_writes_only_books_after_start(spark, odd, scratch):
    rows = history.orderbook_backfill(spark, odd, out_dir=f"{scratch}/bf").collect()
    assert rows and all(r.backfill_key == "QRX/CORVID/2026/March/2" for r in rows)
    assert all(r.bids is None or len(r.bids) <= 5 for r in rows)
    none = history.orderbook_backfill(spark, odd, assets=(("Corvid", "NOPE"),), out_dir=f"{scratch}/bf2")
    assert none.count() == 0


def test_payload_parse_brute_force(spark, odd):
    msgs = read_table(spark, odd, "messages").distinct().toPandas()
    got = {(r.topic, r.partition, r.offset): r.elements for r in quotes.payload_parse(spark, odd).collect()}
    for r in msgs.itertuples():
        try:
            arr = json.loads(r.value.decode("utf-8"), parse_constant=_reject_constant, parse_float=str, parse_int=str)
        except (ValueError, AttributeError, UnicodeDecodeError):
            arr = None
        elements = got[(r.topic, r.partition, r.offset)]
        if not isinstance(arr, list):
            assert elements is None
            continue
        want = [None if x is None else ("true" if x is True else "false" if x is False else
                                        x if isinstance(x, str) else json.dumps(x, separators=(",", ":")))
                for x in arr]
        assert elements == want
