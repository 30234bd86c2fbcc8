"""Reference SQL (DuckDB dialect) for the archive jobs and record-level views."""

from ticksmith.plans.board_sql import mean_expr
from ticksmith.plans.quotes_sql import RECORDS_CTE

# Archivable records with their key parts; t is the plain decimal of the record time.
ARCHIVABLE_CTE = RECORDS_CTE + r""",
archivable AS (
    SELECT *, TRY(decode(key)) AS pair_text,
           regexp_replace(regexp_replace(CAST(TRY_CAST(CAST(json_extract(arr, '$[0]') AS VARCHAR) AS DECIMAL(38,6))
                                              AS VARCHAR), '(\.[0-9]*[1-9])0+$', '\1'), '\.0*$', '') AS t_text
    FROM checked WHERE reason IS NULL AND NOT contains(topic, 'Depth')
),
keyed AS (
    SELECT *, CASE WHEN key IS NULL THEN NULL
                   WHEN n_parts = 2 THEN concat_ws('/', parts[1], pair_text, parts[2], year(ts), month(ts), day(ts), t_text)
                   ELSE concat_ws('/', parts[1], pair_text, parts[2], 'Interval-' || parts[3], year(ts), month(ts), t_text)
              END AS archive_key
    FROM archivable
)
"""

ARCHIVE_KEY = "WITH " + ARCHIVABLE_CTE + """
SELECT topic, "partition", "offset", archive_key FROM keyed
"""

ARCHIVE_BATCHES = "WITH " + ARCHIVABLE_CTE + """
SELECT archive_key, count(*) AS n_records, list(t ORDER BY "partition", "offset") AS records,
       '[' || string_agg(t, ',' ORDER BY "partition", "offset") || ']' AS body
FROM keyed WHERE archive_key IS NOT NULL GROUP BY archive_key
"""

TICK_ARCHIVE = "WITH " + ARCHIVABLE_CTE + """
SELECT topic, "partition", "offset", parts[1] AS exchange, pair_text AS pair, parts[2] AS method,
       year(ts) AS year, month(ts) AS month, day(ts) AS day, archive_key, t AS value
FROM keyed WHERE n_parts = 2
"""

CANDLE_ARCHIVE = "WITH " + ARCHIVABLE_CTE + """
SELECT topic, "partition", "offset", parts[1] AS exchange, pair_text AS pair, parts[2] AS method,
       CAST(parts[3] AS INTEGER) AS interval_min, year(ts) AS year, month(ts) AS month, archive_key, t AS value
FROM keyed WHERE n_parts = 3
"""

REJECT_SUMMARY = "WITH " + RECORDS_CTE + """
SELECT topic, reason, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS n_rejects
FROM checked WHERE reason IS NOT NULL AND NOT contains(topic, 'Depth') GROUP BY ALL
"""

HISTORICAL_SPREAD_STATS = "WITH " + RECORDS_CTE + """
SELECT exchange, pair, CAST(ts AS DATE) AS day, count(*) AS n_quotes, min(spread) AS min_spread,
       max(spread) AS max_spread, """ + mean_expr("sum(spread)", "count(*)") + """ AS avg_spread,
       count(*) FILTER (WHERE spread <= 0) AS n_nonpositive, min(ts) AS first_ts, max(ts) AS last_ts
FROM quotes GROUP BY exchange, pair, CAST(ts AS DATE)
"""

SUBSCRIPTION_FILTER = r"""
WITH r AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", TRY(decode(key)) AS pair,
           string_split(topic, '_') AS p
    FROM messages
),
v AS (
    SELECT *, CASE WHEN len(p) = 3 THEN TRY_CAST(p[3] AS INTEGER) END AS iv
    FROM r WHERE len(p) = 2 OR (len(p) = 3 AND regexp_full_match(p[3], '[0-9]+')
                                AND coalesce(TRY_CAST(p[3] AS INTEGER) > 0, false))
)
SELECT topic, "partition", "offset", pair FROM v
WHERE pair IS NOT NULL AND EXISTS (
    SELECT 1 FROM subscriptions s WHERE s.active AND s.exchange = v.p[1] AND s.method = v.p[2]
      AND s.pair = v.pair AND s.interval_min IS NOT DISTINCT FROM v.iv)
"""

REPLAY_DEDUP = "WITH " + RECORDS_CTE + """
SELECT exchange, pair, ts, bid, ask, min(seq) AS seq, count(*) AS n_copies FROM quotes GROUP BY ALL
"""

PAYLOAD_ENCODE = "WITH " + RECORDS_CTE + r""",
txt AS (
    SELECT topic, "partition", seq,
           regexp_replace(regexp_replace(CAST(CAST(epoch_us(ts) AS DECIMAL(38,0)) / 1000000 AS VARCHAR),
                                         '(\.[0-9]*[1-9])0+$', '\1'), '\.0*$', '') AS t,
           regexp_replace(regexp_replace(CAST(bid AS VARCHAR), '(\.[0-9]*[1-9])0+$', '\1'), '\.0*$', '') AS b,
           regexp_replace(regexp_replace(CAST(ask AS VARCHAR), '(\.[0-9]*[1-9])0+$', '\1'), '\.0*$', '') AS a,
           to_json(pair) AS pj
    FROM quotes
)
SELECT topic, "partition", seq AS "offset", '[' || t || ',"' || b || '","' || a || '",' || pj || ']' AS value FROM txt
"""
