"""Run a job and its reference SQL over the same tables and compare the rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

TABLES = ["messages", "poll_responses", "ticker_frames", "trades", "candles", "orderbooks",
          "news_items", "instruments", "subscriptions", "feed_cursors"]


def duckdb_over(root: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (Decimal, int, float)):
        f = float(v)
        return ("n", None if math.isnan(f) else f)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("l", tuple(norm(x) for x in v.values()))
    if isinstance(v, (bytes, bytearray)):
        return ("s", bytes(v).decode("utf-8", "replace"))
    return ("s", v)


def close(a, b) -> bool:
    if a == b:
        return True
    if a[0] != b[0]:
        return False
    if a[0] == "n" and a[1] is not None and b[1] is not None:
        return abs(a[1] - b[1]) <= 1e-9 * max(1.0, abs(a[1]), abs(b[1]))
    if a[0] == "l" and len(a[1]) == len(b[1]):
        return all(close(x, y) for x, y in zip(a[1], b[1]))
    return False


def sort_key(row):
    return tuple((x[0], str(x[1])) for x in row)


def assert_same_rows(df, con, sql: str) -> int:
    cols = df.columns
    got = sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=sort_key)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert [n.lower() for n in names] == [c.lower() for c in cols]
    want = sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=sort_key)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    bad = [(a, b) for a, b in zip(got, want) if not all(close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
    return len(got)
