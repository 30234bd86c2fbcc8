"""Reference SQL (DuckDB dialect) for the feed ingest jobs."""

DECIMAL_RE = r"-?[0-9]+(\.[0-9]+)?"
ISO_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?"


def _dec(el: str, i: int, dtype: str = "DECIMAL(20,8)") -> str:
    return (f"CASE WHEN json_type({el}, '$[{i}]') = 'VARCHAR' AND regexp_full_match(json_extract_string({el}, '$[{i}]'),"
            f" '{DECIMAL_RE}') THEN TRY_CAST(json_extract_string({el}, '$[{i}]') AS {dtype}) "
            f"WHEN json_type({el}, '$[{i}]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(CAST(json_extract({el}, '$[{i}]') AS VARCHAR) AS {dtype}) END")


# Valid polls and one row per element of the list under the poll's own pair.
POLL_ELEMENTS_CTE = r"""
docs AS (
    SELECT *, CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                   THEN body END AS doc
    FROM poll_responses
),
valid_polls AS (
    SELECT *, json_extract(json_extract(doc, '$.result'), '$."' || pair || '"') AS rows_json
    FROM docs
    WHERE doc IS NOT NULL
      AND (json_type(doc, '$.error') IS NULL OR json_type(doc, '$.error') = 'NULL'
           OR (json_type(doc, '$.error') = 'ARRAY' AND json_array_length(doc, '$.error') = 0))
),
elements AS (
    SELECT p.*, CAST(r.pos AS INTEGER) AS pos, json_extract(p.rows_json, '$[' || r.pos || ']') AS el
    FROM valid_polls p, range(CAST(json_array_length(p.rows_json) AS BIGINT)) AS r(pos)
    WHERE json_type(p.rows_json) = 'ARRAY'
)
"""

SPREAD_ROWS_CTE = POLL_ELEMENTS_CTE + """,
spread_rows AS (
    SELECT poll_id, pos, exchange, pair, timezone('UTC', requested_at) AS requested_at,
           CASE WHEN json_type(el, '$[0]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN make_timestamp(CAST(round(TRY_CAST(CAST(json_extract(el, '$[0]') AS VARCHAR) AS DECIMAL(38,6))
                                         * 1000000) AS BIGINT)) END AS ts,
           """ + _dec("el", 1) + """ AS bid, """ + _dec("el", 2) + """ AS ask
    FROM elements
    WHERE method = 'Spread' AND json_type(el) = 'ARRAY' AND json_array_length(el) >= 3
),
spread_quotes AS (SELECT * FROM spread_rows WHERE ts IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL)
"""

POLL_RESPONSE_INGEST = "WITH " + SPREAD_ROWS_CTE + """
SELECT poll_id, pos, exchange, pair, ts, bid, ask FROM spread_quotes
"""

TICKER_CTE = r"""
frames AS (
    SELECT frame_id, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS doc
    FROM ticker_frames
),
fields AS (
    SELECT frame_id, doc,
           CASE WHEN json_type(doc, '$.time') = 'VARCHAR' THEN json_extract_string(doc, '$.time') END AS time_text,
           CASE WHEN json_type(doc, '$.product_id') = 'VARCHAR' THEN json_extract_string(doc, '$.product_id') END AS pair,
           CASE WHEN json_type(doc, '$.best_bid') = 'VARCHAR' THEN json_extract_string(doc, '$.best_bid') END AS bid_text,
           CASE WHEN json_type(doc, '$.best_ask') = 'VARCHAR' THEN json_extract_string(doc, '$.best_ask') END AS ask_text,
           json_type(doc, '$.time') AS time_kind,
           CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN json_extract_string(doc, '$.type')
                WHEN json_type(doc, '$.type') NOT IN ('NULL') THEN CAST(json_extract(doc, '$.type') AS VARCHAR) END
               AS msg_type
    FROM frames
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(time_text, '""" + ISO_RE + r"""')
                THEN epoch_us(TRY_CAST(CASE WHEN regexp_matches(time_text, '(Z|[+-]\d{2}(:?\d{2})?)$')
                                            THEN regexp_replace(time_text, '(\.\d{6})\d+', '\1')
                                            ELSE regexp_replace(time_text, '(\.\d{6})\d+', '\1') || 'Z' END
                                       AS TIMESTAMPTZ)) END AS ts_us,
           CASE WHEN regexp_full_match(bid_text, '""" + DECIMAL_RE + """') THEN TRY_CAST(bid_text AS DECIMAL(20,8)) END AS bid,
           CASE WHEN regexp_full_match(ask_text, '""" + DECIMAL_RE + """') THEN TRY_CAST(ask_text AS DECIMAL(20,8)) END AS ask
    FROM fields
),
ticker_quotes AS (
    SELECT frame_id, 'Corvid' AS exchange, pair, make_timestamp(ts_us) AS ts, bid, ask
    FROM parsed WHERE doc IS NOT NULL AND ts_us IS NOT NULL AND pair <> '' AND bid IS NOT NULL AND ask IS NOT NULL
)
"""

TICKER_INGEST = "WITH " + TICKER_CTE + """
SELECT * FROM ticker_quotes
"""

TIMED_MESSAGE_FILTER = "WITH " + TICKER_CTE + """
SELECT frame_id, msg_type FROM parsed WHERE doc IS NOT NULL AND time_kind IS NOT NULL AND time_kind <> 'NULL'
"""

ISO_TO_EPOCH = "WITH " + TICKER_CTE + """
SELECT frame_id, time_text, ts_us AS epoch_us, CAST(CAST(ts_us AS DECIMAL(22,0)) / 1000000 AS DECIMAL(16,6)) AS epoch_seconds
FROM parsed WHERE doc IS NOT NULL AND time_text IS NOT NULL
"""

ERROR_RESPONSE_SPLIT = """
WITH d AS (
    SELECT poll_id, pair, method, body FROM poll_responses
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.error') = 'ARRAY'
)
SELECT poll_id, CAST(r.pos AS INTEGER) AS error_pos, pair, method,
       CASE WHEN json_type(body, '$.error[' || r.pos || ']') = 'VARCHAR'
            THEN json_extract_string(body, '$.error[' || r.pos || ']')
            ELSE CAST(json_extract(body, '$.error[' || r.pos || ']') AS VARCHAR) END AS error
FROM d, range(CAST(json_array_length(body, '$.error') AS BIGINT)) AS r(pos)
"""

FEED_UNION = "WITH " + SPREAD_ROWS_CTE + "," + TICKER_CTE + """
SELECT 'poll' AS source, poll_id AS source_id, pos AS source_pos, exchange, pair, ts, bid, ask FROM spread_quotes
UNION ALL
SELECT 'ticker', frame_id, 0, exchange, pair, ts, bid, ask FROM ticker_quotes
"""

CANDLE_INGEST = "WITH " + POLL_ELEMENTS_CTE + """,
bars AS (
    SELECT poll_id, pos, exchange, pair, interval_min, requested_at,
           CASE WHEN json_type(el, '$[0]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN make_timestamp(CAST(round(TRY_CAST(CAST(json_extract(el, '$[0]') AS VARCHAR) AS DECIMAL(38,6))
                                         * 1000000) AS BIGINT)) END AS ts,
           """ + _dec("el", 1) + " AS open, " + _dec("el", 2) + " AS high, " + _dec("el", 3) + " AS low, " \
    + _dec("el", 4) + " AS close, " + _dec("el", 5) + " AS vwap, " + _dec("el", 6, "DECIMAL(30,8)") + """ AS volume,
           CASE WHEN json_type(el, '$[7]') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(el, '$[7]') AS BIGINT) END
               AS n_trades
    FROM elements
    WHERE method = 'OHLC' AND interval_min IS NOT NULL AND json_type(el) = 'ARRAY' AND json_array_length(el) >= 8
),
ok AS (
    SELECT * FROM bars WHERE ts IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL AND vwap IS NOT NULL AND volume IS NOT NULL AND n_trades IS NOT NULL
)
SELECT exchange, pair, interval_min, ts, open, high, low, close, vwap, volume, n_trades, poll_id FROM (
    SELECT *, row_number() OVER (PARTITION BY exchange, pair, interval_min, ts
                                 ORDER BY requested_at DESC, poll_id DESC, pos DESC) AS rn FROM ok)
WHERE rn = 1
"""

INCREMENTAL_CURSOR = "WITH " + SPREAD_ROWS_CTE + """,
per_poll AS (SELECT pair, poll_id, requested_at, max(ts) AS m FROM spread_quotes GROUP BY ALL),
seen AS (
    SELECT pair, poll_id, max(m) OVER (PARTITION BY pair ORDER BY requested_at, poll_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM per_poll
),
cur AS (SELECT DISTINCT pair, timezone('UTC', "cursor") AS c FROM feed_cursors WHERE topic = 'Kestrel_Spread')
SELECT q.poll_id, q.pos, q.pair, q.ts, q.bid, q.ask
FROM spread_quotes q JOIN seen s USING (pair, poll_id) LEFT JOIN cur USING (pair)
WHERE (cur.c IS NULL OR q.ts > cur.c) AND (s.seen IS NULL OR q.ts > s.seen)
"""
