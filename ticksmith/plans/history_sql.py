"""Reference SQL (DuckDB dialect) for the history, catalog and bar jobs."""

from ticksmith.plans.quotes_sql import RECORDS_CTE

# Final candle revision per bar (exact copies collapse).
FINAL_BARS_CTE = """
final_bars AS (
    SELECT exchange, pair, interval_min, timezone('UTC', ts) AS ts, seq, open, high, low, close, volume, n_trades
    FROM (SELECT *, row_number() OVER (PARTITION BY exchange, pair, interval_min, ts ORDER BY seq DESC) AS rn
          FROM candles) WHERE rn = 1
)
"""

DISTINCT_TRADES_CTE = """
dtrades AS (
    SELECT trade_id, exchange, pair, timezone('UTC', ts) AS ts, seq, price, size, taker_side
    FROM (SELECT DISTINCT ON (trade_id) * FROM trades)
)
"""

QUOTES_HISTORY = "WITH " + RECORDS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY ts, seq, "partition") AS INTEGER) AS position, ts, seq, "partition",
       bid, ask, spread
FROM quotes WHERE exchange = 'Kestrel' AND pair = 'XQRXZUSD'
  AND ts >= TIMESTAMP '2026-03-02' AND ts < TIMESTAMP '2026-03-09'
ORDER BY ts, seq, "partition" LIMIT 100
"""

QUOTES_LATEST = "WITH " + RECORDS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY ts DESC, seq DESC, "partition" DESC, topic DESC) AS INTEGER) AS position,
       exchange, pair, ts, seq, bid, ask, spread
FROM quotes ORDER BY ts DESC, seq DESC, "partition" DESC, topic DESC LIMIT 100
"""

TRADES_HISTORY = "WITH " + DISTINCT_TRADES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY ts, seq, trade_id) AS INTEGER) AS position, trade_id, ts, seq, price, size,
       taker_side
FROM dtrades WHERE exchange = 'Kestrel' AND pair = 'XQRXZUSD'
  AND ts >= TIMESTAMP '2026-03-02' AND ts < TIMESTAMP '2026-03-09'
ORDER BY ts, seq, trade_id LIMIT 100
"""

TRADES_LATEST = "WITH " + DISTINCT_TRADES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY ts DESC, seq DESC, trade_id DESC) AS INTEGER) AS position, trade_id,
       exchange, pair, ts, price, size, taker_side
FROM dtrades ORDER BY ts DESC, seq DESC, trade_id DESC LIMIT 100
"""

OHLCV_HISTORY = "WITH " + FINAL_BARS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY ts) AS INTEGER) AS position, ts, open, high, low, close, volume, n_trades
FROM final_bars WHERE exchange = 'Kestrel' AND pair = 'XQRXZUSD' AND interval_min = 5
  AND ts >= TIMESTAMP '2026-03-02' AND ts < TIMESTAMP '2026-03-09'
ORDER BY ts LIMIT 100
"""

OHLCV_LATEST = "WITH " + FINAL_BARS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY ts DESC) AS INTEGER) AS position, ts, open, high, low, close, volume,
       n_trades
FROM final_bars WHERE exchange = 'Kestrel' AND pair = 'XQRXZUSD' AND interval_min = 5
ORDER BY ts DESC LIMIT 100
"""

LIST_PERIODS = "WITH " + FINAL_BARS_CTE + """
SELECT interval_min, count(DISTINCT (exchange, pair)) AS n_symbols, count(*) AS n_bars
FROM final_bars GROUP BY interval_min
"""

LIST_ASSETS = """
WITH roles AS (
    SELECT exchange, base_asset AS asset, 1 AS b, 0 AS q FROM instruments
    UNION ALL SELECT exchange, quote_asset, 0, 1 FROM instruments
)
SELECT asset, sum(b) AS n_as_base, sum(q) AS n_as_quote, count(DISTINCT exchange) AS n_exchanges
FROM roles GROUP BY asset
"""

LIST_EXCHANGES = "WITH " + RECORDS_CTE + """,
obs AS (
    SELECT exchange, pair, ts FROM quotes
    UNION ALL SELECT exchange, pair, timezone('UTC', ts) FROM trades
    UNION ALL SELECT exchange, pair, timezone('UTC', ts) FROM orderbooks
    UNION ALL SELECT exchange, pair, timezone('UTC', ts) FROM candles
)
SELECT exchange, count(DISTINCT pair) AS n_pairs, min(ts) AS first_ts, max(ts) AS last_ts
FROM obs GROUP BY exchange
"""

LIST_SYMBOLS = "WITH " + RECORDS_CTE + "," + DISTINCT_TRADES_CTE + """,
q AS (SELECT exchange, pair, count(*) AS n, min(ts) AS f, max(ts) AS l FROM quotes GROUP BY ALL),
t AS (SELECT exchange, pair, count(*) AS n, min(ts) AS f, max(ts) AS l FROM dtrades GROUP BY ALL),
k AS (SELECT exchange, pair FROM instruments UNION SELECT exchange, pair FROM q UNION SELECT exchange, pair FROM t)
SELECT k.exchange, k.pair,
       CASE WHEN i.base_asset IS NOT NULL THEN upper(k.exchange) || '_SPOT_' || i.base_asset || '_' || i.quote_asset
       END AS symbol_id,
       i.base_asset, i.quote_asset, i.status, coalesce(q.n, 0) AS n_quotes, coalesce(t.n, 0) AS n_trades,
       least(q.f, t.f) AS first_ts, greatest(q.l, t.l) AS last_ts
FROM k LEFT JOIN instruments i USING (exchange, pair) LEFT JOIN q USING (exchange, pair)
LEFT JOIN t USING (exchange, pair)
"""

OHLCV_BARS = "WITH " + DISTINCT_TRADES_CTE + """
SELECT exchange, pair, time_bucket(INTERVAL 1 MINUTE, ts) AS ts,
       arg_min(price, (ts, seq, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, seq, trade_id)) AS close, CAST(sum(size) AS DECIMAL(30,8)) AS volume,
       count(*) AS n_trades
FROM dtrades GROUP BY exchange, pair, time_bucket(INTERVAL 1 MINUTE, ts)
"""

BACKFILL_KEY = """
SELECT DISTINCT exchange, base_asset, upper(exchange) || '_SPOT_' || base_asset || '_USD' AS symbol_id,
       '2026-03-02' AS start_iso, base_asset || '/' || upper(exchange) || '/2026/March/2' AS backfill_key
FROM instruments WHERE quote_asset = 'USD'
"""

TOPIC_NAME = """
SELECT sub_id, exchange || '_' || method || coalesce('_' || CAST(interval_min AS VARCHAR), '') AS topic
FROM subscriptions
"""

QUOTES_CURRENT = "WITH " + RECORDS_CTE + """
SELECT l.exchange, l.pair, i.base_asset, i.quote_asset, l.ts, l.bid, l.ask, l.spread
FROM (SELECT *, row_number() OVER (PARTITION BY exchange, pair ORDER BY ts DESC, seq DESC, "partition" DESC) AS rn
      FROM quotes) l
LEFT JOIN instruments i USING (exchange, pair) WHERE rn = 1
"""

ORDERBOOK_TOP_LEVELS_COUNTS = """
SELECT book_id, exchange, pair, timezone('UTC', ts) AS ts, len(bids) AS n_bids, len(asks) AS n_asks
FROM (SELECT DISTINCT ON (book_id) * FROM orderbooks)
"""
