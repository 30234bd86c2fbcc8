"""Reference SQL (DuckDB dialect) for the cross-market jobs."""

from ticksmith.plans.history_sql import FINAL_BARS_CTE
from ticksmith.plans.indicators_sql import SERIES, TRUE_RANGE_CTE
from ticksmith.plans.quotes_sql import RECORDS_CTE

MIDS_CTE = RECORDS_CTE + """,
as_of AS (SELECT max(ts) AS as_of FROM quotes),
listed AS (
    SELECT q.*, i.base_asset, i.quote_asset FROM quotes q JOIN instruments i USING (exchange, pair), as_of
    WHERE q.ts <= as_of.as_of
),
mids AS (
    SELECT exchange, pair, base_asset, quote_asset, CAST((bid + ask) / 2 AS DOUBLE) AS mid FROM (
        SELECT *, row_number() OVER (PARTITION BY exchange, pair ORDER BY ts DESC, seq DESC, "partition" DESC) AS rn
        FROM listed) WHERE rn = 1
),
usd AS (
    SELECT base_asset AS asset, avg(mid) AS usd, count(*) AS n FROM mids
    WHERE quote_asset = 'USD' AND base_asset <> 'USD' GROUP BY base_asset
    UNION ALL SELECT 'USD', 1.0, 0
)
"""

EXCHANGE_RATE = "WITH " + MIDS_CTE + """,
direct AS (SELECT avg(mid) AS r, count(*) AS n FROM mids WHERE base_asset = 'QRX' AND quote_asset = 'EUR')
SELECT 'QRX' AS base_asset, 'EUR' AS quote_asset, as_of.as_of,
       CASE WHEN direct.n > 0 THEN direct.r
            ELSE (SELECT b.usd / q.usd FROM usd b, usd q WHERE b.asset = 'QRX' AND q.asset = 'EUR') END AS rate,
       CAST(CASE WHEN direct.n > 0 THEN direct.n
                 ELSE coalesce((SELECT n FROM usd WHERE asset = 'QRX'), 0)
                      + coalesce((SELECT n FROM usd WHERE asset = 'EUR'), 0) END AS INTEGER) AS n_sources
FROM direct, as_of
"""

EXCHANGE_RATES_ALL = "WITH " + MIDS_CTE + """
SELECT 'QRX' AS base_asset, o.asset AS quote_asset, b.usd / o.usd AS rate
FROM usd o, usd b WHERE b.asset = 'QRX' AND o.asset <> 'QRX'
"""

STALE_PAIRS = "WITH " + RECORDS_CTE + """,
as_of AS (SELECT max(ts) AS as_of FROM quotes),
seen AS (SELECT exchange, pair, max(ts) AS last_ts FROM quotes, as_of WHERE ts <= as_of.as_of GROUP BY ALL)
SELECT i.exchange, i.pair, s.last_ts, epoch_us(as_of.as_of) - epoch_us(s.last_ts) AS idle_us,
       s.last_ts IS NULL OR epoch_us(as_of.as_of) - epoch_us(s.last_ts) > 60000000 AS is_stale
FROM instruments i LEFT JOIN seen s USING (exchange, pair), as_of
WHERE i.status = 'online' AND i.exchange IN ('Kestrel', 'Corvid')
"""

CROSS_EXCHANGE_GAP = "WITH " + RECORDS_CTE + """,
usdq AS (
    SELECT q.*, i.base_asset, (bid + ask) / 2 AS mid FROM quotes q
    JOIN instruments i ON i.exchange = q.exchange AND i.pair = q.pair AND i.quote_asset = 'USD'
),
k AS (
    SELECT base_asset, ts, mid FROM (
        SELECT *, row_number() OVER (PARTITION BY base_asset, ts ORDER BY seq DESC, "partition" DESC) AS rn
        FROM usdq WHERE exchange = 'Kestrel') WHERE rn = 1
),
c AS (SELECT base_asset, ts, mid FROM usdq WHERE exchange = 'Corvid'),
m AS (
    SELECT c.base_asset, c.ts, CAST((c.mid - k.mid) / k.mid * 10000 AS DOUBLE) AS g
    FROM c ASOF JOIN k ON c.base_asset = k.base_asset AND c.ts >= k.ts
    WHERE epoch_us(k.ts) >= epoch_us(c.ts) - 60000000
)
SELECT base_asset, date_trunc('hour', ts) AS hour, count(*) AS n_matched, avg(g) AS avg_gap_bp,
       max(abs(g)) AS max_abs_gap_bp
FROM m GROUP BY ALL
"""

EVENT_QUOTE_ASOF = "WITH " + RECORDS_CTE + """,
a AS (
    SELECT DISTINCT news_id, timezone('UTC', published_at) AS published_at, upper(trim(x)) AS asset
    FROM (SELECT news_id, published_at, unnest(assets) AS x FROM news_items)
    WHERE upper(trim(x)) <> ''
),
l AS (
    SELECT a.*, i.exchange, i.pair FROM a JOIN instruments i ON i.base_asset = a.asset AND i.quote_asset = 'USD'
),
r AS (
    SELECT exchange, pair, ts, bid, ask FROM (
        SELECT *, row_number() OVER (PARTITION BY exchange, pair, ts ORDER BY seq DESC, "partition" DESC) AS rn
        FROM quotes) WHERE rn = 1
)
SELECT l.news_id, l.asset, l.exchange, l.pair, l.published_at, r.ts AS quote_ts, r.bid, r.ask
FROM l ASOF LEFT JOIN r ON l.exchange = r.exchange AND l.pair = r.pair AND l.published_at >= r.ts
"""

LATE_QUOTE_COUNT = "WITH " + RECORDS_CTE + """,
r AS (
    SELECT exchange, pair, epoch_us(ts) AS us,
           max(epoch_us(ts)) OVER (ORDER BY "timestamp", topic, "partition", seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
    FROM (SELECT q.*, c."timestamp" FROM quotes q
          JOIN checked c ON c.topic = q.topic AND c."partition" = q."partition" AND c."offset" = q.seq)
)
SELECT exchange, pair, count(*) AS n_quotes, count(*) FILTER (WHERE us < mb - 10000000) AS n_late,
       max(mb - us) FILTER (WHERE us < mb - 10000000) AS max_lateness_us
FROM r GROUP BY ALL
"""

METRIC_CORRELATION = "WITH " + RECORDS_CTE + "," + FINAL_BARS_CTE + """,
b AS (SELECT exchange, pair, ts, close FROM final_bars WHERE interval_min = 5),
s AS (SELECT exchange, pair, time_bucket(INTERVAL 5 MINUTE, ts) AS ts, CAST(avg(spread) AS DOUBLE) AS metric
      FROM quotes GROUP BY ALL),
x AS (
    SELECT b.exchange, b.pair, s.metric, CAST(n.close / b.close - 1 AS DOUBLE) AS ret
    FROM b LEFT JOIN s USING (exchange, pair, ts)
    LEFT JOIN b n ON n.exchange = b.exchange AND n.pair = b.pair AND n.ts = b.ts + INTERVAL 5 MINUTE
),
agg AS (
    SELECT exchange, pair, count(*) FILTER (WHERE metric IS NOT NULL AND ret IS NOT NULL) AS n_bars,
           corr(metric, ret) FILTER (WHERE metric IS NOT NULL AND ret IS NOT NULL) AS c,
           stddev_pop(metric) FILTER (WHERE metric IS NOT NULL AND ret IS NOT NULL) AS sm,
           stddev_pop(ret) FILTER (WHERE metric IS NOT NULL AND ret IS NOT NULL) AS sr
    FROM x GROUP BY ALL
)
SELECT exchange, pair, coalesce(n_bars, 0) AS n_bars, CASE WHEN n_bars >= 2 AND sm > 0 AND sr > 0 THEN c END AS corr
FROM (SELECT DISTINCT exchange, pair FROM final_bars) LEFT JOIN agg USING (exchange, pair)
"""

FEATURE_TABLE = "WITH " + TRUE_RANGE_CTE + f""",
g AS (
    SELECT *, CASE WHEN change > 0 THEN change WHEN change IS NOT NULL THEN 0 END AS gp,
              CASE WHEN change < 0 THEN -change WHEN change IS NOT NULL THEN 0 END AS lp
    FROM tr
),
f AS (
    SELECT exchange, pair, interval_min, ts, close,
           CAST(close / lag(close) OVER s - 1 AS DOUBLE) AS ret_1,
           CASE WHEN count(close) OVER w20 = 20 THEN CAST(avg(close) OVER w20 AS DOUBLE) END AS ma_20,
           CASE WHEN count(close) OVER w20 = 20 THEN stddev_pop(CAST(close AS DOUBLE)) OVER w20 END AS sd,
           CASE WHEN count(true_range) OVER w14 = 14 THEN CAST(avg(true_range) OVER w14 AS DOUBLE) END AS atr_14,
           CASE WHEN count(change) OVER w14 = 14 AND sum(gp) OVER w14 + sum(lp) OVER w14 <> 0
                THEN 100.0 * CAST(sum(gp) OVER w14 AS DOUBLE) / CAST(sum(gp) OVER w14 + sum(lp) OVER w14 AS DOUBLE)
           END AS rsi_14,
           CASE WHEN lead(close) OVER s IS NOT NULL THEN CAST(lead(close) OVER s > close AS INTEGER) END AS label
    FROM g WINDOW s AS ({SERIES}), w20 AS ({SERIES} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
                  w14 AS ({SERIES} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT exchange, pair, interval_min, ts, close, ret_1, ma_20, ma_20 + 2 * sd AS bb_upper, ma_20 - 2 * sd AS bb_lower,
       atr_14, rsi_14, label
FROM f
"""
