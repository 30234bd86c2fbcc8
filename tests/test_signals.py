"""The worth of the board's signal, against plain Python over made-up quotes."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from helpers import T, messages, spread_record
from ticksmith.operators import decode as D
from ticksmith.operators import indicators, market
from ticksmith.schemas import CANDLES, INSTRUMENTS

DAY = 86_400


@pytest.fixture(scope="module")
def rows():
    """Made-up quotes of two pairs around two midnights, with ties, gaps, zero and crossed prices."""
    rng = random.Random(6)
    midnight = T // DAY * DAY + DAY
    times = [midnight - 400 + rng.randrange(900) for _ in range(250)] + [midnight + 3 * DAY + k * 7 for k in range(40)]
    price = lambda: rng.choice(["0", "1.5", "2.00000001"]) if rng.random() < 0.03 else str(100 + rng.randrange(6))
    out = [spread_record("Kestrel_Spread", rng.choice("PPPQ"), t, price(), str(Decimal(price()) + rng.randrange(4)), k)
           for k, t in enumerate(times)]
    rng.shuffle(out)
    return out


def boards(quotes):
    """Per pair and window end (seconds): the quotes of the window, oldest first."""
    out = defaultdict(dict)
    for q in sorted(quotes, key=lambda q: (q.ts, q.seq)):
        start = seconds(q.ts) // 5 * 5
        for end in (start + 5, start + 10, start + 15):
            out[q.pair].setdefault(end, []).append(q)
    return out


def seconds(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp())


def below(window):
    return (window[-1].ask - window[-1].bid) * len(window) < sum(q.ask - q.bid for q in window)


def test_zero_prices_cost_no_rows(spark):
    bar = lambda k, close: ("Kestrel", "P", 5, dt.datetime(2026, 3, 2, 0, 5 * k), k, *[Decimal(close)] * 4, Decimal(1), 1)
    bars = spark.createDataFrame([bar(k, c) for k, c in enumerate([3, 0, 2, 4])], CANDLES)  # made-up bars
    assert [r.ret_1 for r in indicators.feature_table(bars).orderBy("ts").collect()] == [None, -1.0, None, 1.0]
    t = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp())
    quotes = D.quote_spread(messages(spark, [
        spread_record("Kestrel_Spread", "P", t + 300 * k, "0", "0", k) for k in range(4)]
        + [spread_record("Corvid_Spread", "P-USD", t + 1, "1", "3", 9)]))
    assert market.metric_correlation(quotes, bars).first().n_bars == 2
    named = [(k, exchange, pair, "P", "USD", 2, "online", None, None) for k, (exchange, pair) in enumerate(
        [("Kestrel", "P"), ("Corvid", "P-USD")])]
    gap = market.cross_exchange_gap(quotes, spark.createDataFrame(named, INSTRUMENTS)).first()
    assert (gap.n_matched, gap.avg_gap_bp) == (1, None)
