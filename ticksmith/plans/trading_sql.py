"""Reference SQL of the trading-cost jobs."""

from ticksmith.plans.quotes_sql import RECORDS_CTE

MARKET_ORDER_COST = """
WITH books AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM orderbooks)),
levels AS (
    SELECT id, exchange, pair, 'buy' AS side, unnest(asks) AS x FROM books
    UNION ALL SELECT id, exchange, pair, 'sell', unnest(bids) FROM books
),
usable AS (
    SELECT id, exchange, pair, side, CAST(x.price AS DOUBLE) AS p, CAST(x.price AS DOUBLE) * CAST(x.size AS DOUBLE) AS worth
    FROM levels WHERE x.price > 0 AND x.size > 0
),
mids AS (
    SELECT id, (max(p) FILTER (side = 'sell') + min(p) FILTER (side = 'buy')) / 2 AS mid FROM usable GROUP BY id
),
depth AS (
    SELECT *, sum(worth) OVER (PARTITION BY id, side ORDER BY CASE side WHEN 'buy' THEN p ELSE -p END, worth
                               ROWS UNBOUNDED PRECEDING) AS upto
    FROM usable
),
orders AS (
    SELECT id, exchange, pair, side, n, max(upto) >= n AS filled,
           n / sum(greatest(0, least(worth, n - upto + worth)) / p) AS paid
    FROM depth, (VALUES (100), (1000), (10000)) AS sizes(n) GROUP BY id, exchange, pair, side, n
),
costs AS (
    SELECT o.*, CASE WHEN filled THEN 10000 * CASE side WHEN 'buy' THEN paid / mid - 1 ELSE 1 - paid / mid END END AS cost_bp
    FROM orders o JOIN mids USING (id) WHERE mid IS NOT NULL
)
SELECT exchange, pair, side, CAST(n AS BIGINT) AS order_size, count(*) AS n_books, count(cost_bp) AS n_filled,
       avg(cost_bp) AS avg_cost_bp, max(cost_bp) AS max_cost_bp
FROM costs GROUP BY exchange, pair, side, n
"""

CHEAPEST_BUY_ROUTE = "WITH " + RECORDS_CTE + """,
latest AS (
    SELECT exchange, pair, ts, ask FROM quotes
    QUALIFY row_number() OVER (PARTITION BY exchange, pair ORDER BY ts DESC, seq DESC, "partition" DESC) = 1
),
asks AS (
    SELECT exchange, base_asset, quote_asset, ts, CAST(ask AS DECIMAL(19,8)) AS ask
    FROM latest JOIN instruments USING (exchange, pair) WHERE status = 'online' AND ask > 0
),
routes AS (
    SELECT base_asset, exchange, NULL AS via_asset, CAST(ask AS DECIMAL(38,16)) AS cost, ts
    FROM asks WHERE quote_asset = 'USD'
    UNION ALL
    SELECT a.base_asset, a.exchange, a.quote_asset, a.ask * u.ask, least(a.ts, u.ts)
    FROM asks a JOIN asks u ON a.exchange = u.exchange AND a.quote_asset = u.base_asset AND u.quote_asset = 'USD'
)
SELECT base_asset, exchange, via_asset, CAST(cost AS DOUBLE) AS cost_usd,
       CAST(min(cost) FILTER (via_asset IS NULL) OVER (PARTITION BY base_asset) AS DOUBLE) AS direct_cost_usd,
       ts AS oldest_quote_ts
FROM routes
QUALIFY row_number() OVER (PARTITION BY base_asset ORDER BY cost, via_asset IS NOT NULL, exchange, via_asset) = 1
"""
