"""Property tests: random small quote sets against a plain-Python computation of the rules."""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import T, messages, ts
from ticksmith.operators import decode as D
from ticksmith.operators import spreads as S

PRICES = st.decimals(min_value=Decimal("1"), max_value=Decimal("200"), places=2)

QUOTES = st.lists(
    st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 45), st.integers(0, 999_999), PRICES, PRICES,
              st.integers(0, 3), st.booleans()),
    min_size=1, max_size=25)


def _rows(quotes):
    """Spread records (invented values) with offsets in arrival order; some are delivered twice."""
    rows = []
    for offset, (pair, sec, micro, bid, ask, partition, copy) in enumerate(quotes):
        t = f"{T + sec}.{micro:06d}"
        value = f'[{t}, "{bid}", "{ask}", {json.dumps(pair)}]'.encode()
        row = ("Kestrel_Spread", pair.encode(), value, partition, offset, ts(T + 60))
        rows.append(row)
        if copy:
            rows.append(row)
    return rows


def _expected(quotes, length=15, slide=5):
    seen, windows = set(), {}
    for offset, (pair, sec, micro, bid, ask, partition, _) in enumerate(quotes):
        if (partition, offset) in seen:
            continue
        seen.add((partition, offset))
        us = (T + sec) * 1_000_000 + micro
        first_end = us - us % (slide * 1_000_000) + slide * 1_000_000
        for k in range(length // slide):
            end = first_end + k * slide * 1_000_000
            w = windows.setdefault((pair, end), [])
            w.append(((us, offset, partition), ask - bid))
    return windows


def _mean(values):
    total = sum(values, Decimal(0))
    return (total / len(values)).quantize(Decimal("1e-12"), rounding=ROUND_HALF_UP)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(QUOTES)
def test_windows_and_board_match_rules(spark, quotes):
    df = messages(spark, _rows(quotes)).repartition(3)
    q = D.quote_spread(df)
    windows = _expected(quotes)
    got = {(r.pair, r.window_end): (r.n_quotes, r.avg_spread) for r in S.avg_spread(q).collect()}
    want = {(p, ts(e / 1_000_000)): (len(v), _mean([s for _, s in v])) for (p, e), v in windows.items()}
    assert got == want

    newest = max(k[0][0] for v in windows.values() for k in v)
    as_of = newest - newest % 5_000_000 + 5_000_000
    board = {r.pair: r for r in S.spread_board(q).collect()}
    for pair in {p for p, _ in windows}:
        end = max(e for p, e in windows if p == pair and e <= as_of)
        entries = windows[(pair, end)]
        latest = max(entries)[1]
        row = board[pair]
        assert row.window_end == ts(end / 1_000_000)
        assert row.n_quotes == len(entries) and row.spread == latest
        assert row.below_avg == (latest * len(entries) < sum(s for _, s in entries))
