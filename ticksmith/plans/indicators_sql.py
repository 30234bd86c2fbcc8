"""Reference SQL (DuckDB dialect) for the simple indicator jobs."""

from ticksmith.plans.history_sql import FINAL_BARS_CTE

SERIES = "PARTITION BY exchange, pair, interval_min ORDER BY ts"

MOVING_AVERAGE = "WITH " + FINAL_BARS_CTE + f"""
SELECT exchange, pair, interval_min, ts, close,
       CASE WHEN count(close) OVER w = 20 THEN CAST(avg(close) OVER w AS DOUBLE) END AS ma
FROM final_bars WINDOW w AS ({SERIES} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

BOLLINGER_BANDS = "WITH " + FINAL_BARS_CTE + f""",
b AS (
    SELECT exchange, pair, interval_min, ts,
           CASE WHEN count(close) OVER w = 20 THEN CAST(avg(close) OVER w AS DOUBLE) END AS middle,
           CASE WHEN count(close) OVER w = 20 THEN stddev_pop(CAST(close AS DOUBLE)) OVER w END AS stddev
    FROM final_bars WINDOW w AS ({SERIES} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT exchange, pair, interval_min, ts, middle, stddev, middle + 2 * stddev AS upper, middle - 2 * stddev AS lower
FROM b
"""

TRUE_RANGE_CTE = FINAL_BARS_CTE + f""",
tr AS (
    SELECT *, CAST(CASE WHEN lag(close) OVER s IS NULL THEN high - low
                   ELSE greatest(high - low, abs(high - lag(close) OVER s), abs(low - lag(close) OVER s)) END
               AS DECIMAL(21,8)) AS true_range,
           close - lag(close) OVER s AS change
    FROM final_bars WINDOW s AS ({SERIES})
)
"""

ATR = "WITH " + TRUE_RANGE_CTE + f"""
SELECT exchange, pair, interval_min, ts, true_range,
       CASE WHEN count(true_range) OVER w = 14 THEN CAST(avg(true_range) OVER w AS DOUBLE) END AS atr
FROM tr WINDOW w AS ({SERIES} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
"""

RSI = "WITH " + TRUE_RANGE_CTE + f""",
g AS (
    SELECT *, CASE WHEN change > 0 THEN change WHEN change IS NOT NULL THEN 0 END AS gp,
              CASE WHEN change < 0 THEN -change WHEN change IS NOT NULL THEN 0 END AS lp
    FROM tr
)
SELECT exchange, pair, interval_min, ts,
       CASE WHEN count(change) OVER w = 14 AND sum(gp) OVER w + sum(lp) OVER w <> 0
            THEN CAST(100 * sum(gp) OVER w / (sum(gp) OVER w + sum(lp) OVER w) AS DOUBLE) END AS rsi
FROM g WINDOW w AS ({SERIES} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
"""
