"""Laws that hold over whole tables, and checks against brute-force computations."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from ticksmith.operators import decode as D
from ticksmith.operators import history as H
from ticksmith.plans import feeds, history, indicators, quotes
from ticksmith.sources import read_table


def test_every_spread_record_is_decoded_or_quarantined(spark, odd):
    msgs = read_table(spark, odd, "messages")
    spread = D.distinct_records(D.spread_records(msgs)).count()
    decoded = D.quote_decode(msgs).count()
    rejected = D.malformed_quarantine(D.spread_records(msgs)).count()
    assert decoded + rejected == spread


def test_payload_encode_round_trips(spark, odd):
    msgs = read_table(spark, odd, "messages")
    encoded = quotes.payload_encode(spark, odd)
    again = D.quote_decode(encoded.select("topic", F.lit(None).cast("binary").alias("key"),
                                          F.col("value").cast("binary").alias("value"), "partition", "offset",
                                          F.lit(None).cast("timestamp").alias("timestamp")))
    original = D.quote_decode(msgs).select("topic", "partition", "seq", "ts", "bid", "ask", "pair")
    assert again.select("topic", "partition", "seq", "ts", "bid", "ask", "pair").exceptAll(original).count() == 0
    assert again.count() == original.count()


def test_feed_union_keeps_every_row(spark, odd):
    polls = feeds.poll_response_ingest(spark, odd).count()
    ticks = feeds.ticker_ingest(spark, odd).count()
    assert feeds.feed_union(spark, odd).count() == polls + ticks


def _wilder_reference(values, n):
    out, prev = [], None
    for i, x in enumerate(values):
        if i < n - 1:
            out.append(None)
        elif i == n - 1:
            prev = sum(values[:n]) / n
            out.append(prev)
        else:
            prev = ((n - 1) * prev + x) / n
            out.append(prev)
    return out


def test_wilder_atr_matches_recursion(spark, sf001):
    atr = indicators.atr(spark, sf001).toPandas()
    wilder = indicators.wilder_atr(spark, sf001).toPandas()
    merged = atr.merge(wilder, on=["exchange", "pair", "interval_min", "ts"], suffixes=("_simple", ""))
    for _, grp in merged.groupby(["exchange", "pair", "interval_min"]):
        grp = grp.sort_values("ts")
        want = _wilder_reference([float(x) for x in grp["true_range"]], 14)
        for got, exp in zip(grp["atr"], want):
            assert (exp is None and (got is None or math.isnan(got))) or abs(got - exp) < 1e-9 * max(1, abs(exp))


def test_top_levels_match_stable_sort(spark, odd):
    books = H.distinct_books(read_table(spark, odd, "orderbooks")).toPandas().set_index("book_id")
    cut = history.orderbook_top_levels(spark, odd, 5).toPandas().set_index("book_id")
    for book_id, row in books.iterrows():
        for side, desc in (("bids", True), ("asks", False)):
            levels = row[side]
            got = cut.loc[book_id, side]
            if levels is None:
                assert got is None
                continue
            ordered = sorted(levels, key=lambda lv: lv["price"], reverse=desc) if not desc else \
                [lv for _, lv in sorted(enumerate(levels), key=lambda p: (-p[1]["price"], p[0]))]
            want = [(lv["price"], lv["size"]) for lv in ordered[:5]]
            assert [(lv["price"], lv["size"]) for lv in got] == want


def test_classifier_scores_only_later_bars(spark, sf001):
    scored = indicators.next_return_classifier(spark, sf001)
    feats = indicators.feature_table(spark, sf001)
    first_scored = scored.agg(F.min("ts")).first()[0]
    assert scored.count() > 0
    assert feats.where(F.col("ts") < first_scored).count() > scored.count()
    assert scored.where(~F.col("prediction").isin(0, 1)).count() == 0
    from ticksmith.operators.model import classifier_accuracy
    quality = classifier_accuracy(scored).first()
    assert quality.n_test == scored.count() and 0.0 <= quality.accuracy <= 1.0


def test_ohlcv_bars_brute_force(spark, odd):
    bars = {(r.exchange, r.pair, r.ts): r for r in
            __import__("ticksmith.plans.catalog", fromlist=["x"]).ohlcv_bars(spark, odd).collect()}
    trades = H.distinct_trades(read_table(spark, odd, "trades")).toPandas()
    trades["bar"] = pd.to_datetime(trades["ts"]).dt.floor("1min")
    for (ex, pair, bar), grp in trades.groupby(["exchange", "pair", "bar"]):
        grp = grp.sort_values(["ts", "seq", "trade_id"])
        r = bars[(ex, pair, bar.to_pydatetime())]
        assert (r.open, r.close, r.n_trades) == (grp["price"].iloc[0], grp["price"].iloc[-1], len(grp))
        assert r.volume == sum(grp["size"])
