"""Reference SQL (DuckDB dialect) for the board jobs, with 15 s windows sliding by 5 s."""

from ticksmith.plans.quotes_sql import RECORDS_CTE


def mean_expr(total: str, count: str) -> str:
    """Exact ``total / count`` rounded half-up (away from zero) to 12 decimals, in integer arithmetic."""
    s = f"CAST({total} * 100000000 AS HUGEINT)"
    return (f"CAST(CAST(sign({s}) * ((2 * abs({s}) * 10000 + {count}) // (2 * {count})) AS DECIMAL(25,0))"
            f" * CAST(0.000000000001 AS DECIMAL(13,12)) AS DECIMAL(25,12))")


WINDOWS_CTE = RECORDS_CTE + r""",
w AS (
    SELECT q.*, make_timestamp((epoch_us(ts) // 5000000) * 5000000 + 5000000 + k * 5000000) AS window_end
    FROM quotes q CROSS JOIN (VALUES (0), (1), (2)) AS kk(k)
),
stats AS (
    SELECT exchange, pair, window_end, count(*) AS n_quotes, sum(spread) AS spread_sum
    FROM w GROUP BY exchange, pair, window_end
),
latest_in_window AS (
    SELECT exchange, pair, window_end, bid, ask, spread FROM (
        SELECT *, row_number() OVER (PARTITION BY exchange, pair, window_end
                                     ORDER BY ts DESC, seq DESC, "partition" DESC) AS rn FROM w)
    WHERE rn = 1
),
boards AS (
    SELECT s.exchange, s.pair, s.window_end, l.bid, l.ask, l.spread, s.n_quotes, s.spread_sum,
           """ + mean_expr("s.spread_sum", "s.n_quotes") + r""" AS avg_spread
    FROM stats s JOIN latest_in_window l USING (exchange, pair, window_end)
),
as_of AS (SELECT make_timestamp((max(epoch_us(ts)) // 5000000) * 5000000 + 5000000) AS as_of FROM quotes),
board AS (
    SELECT exchange, pair, window_end, bid, ask, spread, avg_spread, n_quotes,
           coalesce(spread * n_quotes < spread_sum, false) AS below_avg
    FROM (SELECT b.*, row_number() OVER (PARTITION BY exchange, pair ORDER BY window_end DESC) AS r
          FROM boards b, as_of WHERE b.window_end <= as_of.as_of)
    WHERE r = 1
),
flags AS (
    SELECT exchange, pair, window_end, bid, ask, avg_spread,
           coalesce(bid <> lag(bid) OVER k, false) AS bid_changed,
           coalesce(ask <> lag(ask) OVER k, false) AS ask_changed,
           coalesce(avg_spread <> lag(avg_spread) OVER k, false) AS avg_changed
    FROM boards WINDOW k AS (PARTITION BY exchange, pair ORDER BY window_end)
),
named AS (
    SELECT b.exchange, b.pair, i.display_name, i.display_rank, b.window_end, b.bid, b.ask, b.spread,
           b.avg_spread, b.n_quotes, b.below_avg
    FROM board b JOIN instruments i ON i.exchange = b.exchange AND i.pair = b.pair
    WHERE i.display_name IS NOT NULL
)
"""

SPREAD_SUM_COUNT = "WITH " + WINDOWS_CTE + """
SELECT exchange, pair, window_end, spread_sum, n_quotes FROM stats
"""

AVG_SPREAD = "WITH " + WINDOWS_CTE + """
SELECT exchange, pair, window_end, """ + mean_expr("spread_sum", "n_quotes") + """ AS avg_spread, n_quotes FROM stats
"""

LATEST_QUOTE = "WITH " + RECORDS_CTE + """
SELECT exchange, pair, ts, seq, bid, ask, spread FROM (
    SELECT *, row_number() OVER (PARTITION BY exchange, pair ORDER BY ts DESC, seq DESC, "partition" DESC) AS rn
    FROM quotes)
WHERE rn = 1
"""

SPREAD_BOARD = "WITH " + WINDOWS_CTE + """
SELECT * FROM board
"""

SPREAD_SIGNAL = "WITH " + WINDOWS_CTE + """
SELECT exchange, pair, spread, avg_spread, below_avg, CASE WHEN below_avg THEN 'green' ELSE 'red' END AS signal
FROM board
"""

BOARD_DISPLAY_NAMES = "WITH " + WINDOWS_CTE + """
SELECT * FROM named
"""

BOARD_ORDER = "WITH " + WINDOWS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY display_rank, exchange, pair) AS INTEGER) AS position,
       display_rank, display_name, exchange, pair, bid, ask, spread, avg_spread, below_avg
FROM named
"""

CHANGE_FLAGS = "WITH " + WINDOWS_CTE + """
SELECT * FROM flags
"""

MARKET_FILTER = "WITH " + WINDOWS_CTE + """
SELECT b.exchange, b.pair, i.base_asset, i.quote_asset, b.bid, b.ask, b.spread, b.avg_spread, b.below_avg
FROM board b JOIN instruments i ON i.exchange = b.exchange AND i.pair = b.pair
WHERE i.quote_asset = 'USD'
"""

LIMIT_PRICE_HINT = "WITH " + WINDOWS_CTE + """
SELECT exchange, pair, CAST((bid + ask) / 2 AS DECIMAL(22,9)) AS mid, avg_spread,
       CAST(CAST((bid + ask) / 2 AS DECIMAL(22,9)) - CAST(avg_spread AS DECIMAL(26,13)) / 2 AS DECIMAL(27,13))
           AS buy_limit,
       CAST(CAST((bid + ask) / 2 AS DECIMAL(22,9)) + CAST(avg_spread AS DECIMAL(26,13)) / 2 AS DECIMAL(27,13))
           AS sell_limit
FROM board
"""

NAMED_SPREAD_BOARD = "WITH " + WINDOWS_CTE + """
SELECT n.display_rank, n.display_name, n.exchange, n.pair, n.window_end, n.bid, n.ask, n.spread, n.avg_spread,
       n.n_quotes, n.below_avg, f.bid_changed, f.ask_changed, f.avg_changed
FROM named n JOIN flags f USING (exchange, pair, window_end)
"""

SLIDING_AVG_SPREAD = "WITH " + WINDOWS_CTE + """
SELECT exchange, pair, window_end, n_quotes, spread_sum, """ + mean_expr("spread_sum", "n_quotes") + """ AS avg_spread
FROM stats
"""

# Each pair's newest window overall: the last window holding its newest quote.
AVG_SPREAD_UPSERT = "WITH " + WINDOWS_CTE + """
SELECT exchange, pair, window_end, n_quotes, avg_spread FROM (
    SELECT *, row_number() OVER (PARTITION BY exchange, pair ORDER BY window_end DESC) AS r FROM boards)
WHERE r = 1
"""

SNAPSHOT_SCAN = "WITH " + WINDOWS_CTE + """,
lq AS (SELECT exchange, pair, bid, ask, spread FROM (
    SELECT *, row_number() OVER (PARTITION BY exchange, pair ORDER BY ts DESC, seq DESC, "partition" DESC) AS rn
    FROM quotes) WHERE rn = 1),
la AS (SELECT exchange, pair, avg_spread, window_end FROM (
    SELECT *, row_number() OVER (PARTITION BY exchange, pair ORDER BY window_end DESC) AS r FROM boards)
    WHERE r = 1)
SELECT exchange, pair, lq.bid, lq.ask, lq.spread, la.avg_spread, la.window_end
FROM lq FULL OUTER JOIN la USING (exchange, pair)
"""
