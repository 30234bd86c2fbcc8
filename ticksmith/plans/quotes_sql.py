"""Reference SQL (DuckDB dialect) for the record-decoding jobs.

Each constant states, over views named like the landed tables, what the job of
the same name returns; tests compare the Spark jobs against it.
"""

# Distinct records with their UTF-8 text (null when not valid UTF-8) and topic pieces.
RECORDS_CTE = r"""
records AS (
    SELECT topic, "partition", "offset", key, value, "timestamp",
           TRY(decode(value)) AS t,
           string_split(topic, '_') AS parts
    FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages)
),
typed AS (
    SELECT *,
           CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'ARRAY' THEN t END AS arr,
           len(parts) AS n_parts
    FROM records
),
fields AS (
    SELECT *,
           coalesce(json_type(arr, '$[0]') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false) AS time_ok,
           CASE WHEN json_type(arr, '$[0]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN make_timestamp(CAST(round(TRY_CAST(CAST(json_extract(arr, '$[0]') AS VARCHAR) AS DECIMAL(38,6))
                                                * 1000000) AS BIGINT)) END AS ts,
           CASE WHEN json_type(arr, '$[3]') = 'VARCHAR'
                THEN nullif(regexp_replace(json_extract_string(arr, '$[3]'), '^\s+|\s+$', '', 'g'), '') END AS pair_value,
           CASE WHEN json_type(arr, '$[1]') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(arr, '$[1]'), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(json_extract_string(arr, '$[1]') AS DECIMAL(20,8))
                WHEN json_type(arr, '$[1]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN TRY_CAST(CAST(json_extract(arr, '$[1]') AS VARCHAR) AS DECIMAL(20,8)) END AS bid,
           CASE WHEN json_type(arr, '$[2]') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(arr, '$[2]'), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(json_extract_string(arr, '$[2]') AS DECIMAL(20,8))
                WHEN json_type(arr, '$[2]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN TRY_CAST(CAST(json_extract(arr, '$[2]') AS VARCHAR) AS DECIMAL(20,8)) END AS ask
    FROM typed
),
checked AS (
    SELECT *,
           CASE WHEN NOT (n_parts = 2 OR (n_parts = 3 AND regexp_full_match(parts[3], '[0-9]+')
                                          AND coalesce(TRY_CAST(parts[3] AS INTEGER) > 0, false)))
                THEN 'bad_topic'
                WHEN arr IS NULL THEN 'not_an_array'
                WHEN NOT time_ok OR ts IS NULL THEN 'bad_time'
                WHEN parts[2] = 'Spread' AND pair_value IS NULL THEN 'missing_pair'
                WHEN parts[2] = 'Spread' AND (bid IS NULL OR ask IS NULL) THEN 'bad_price'
           END AS reason
    FROM fields
),
quotes AS (
    SELECT topic, "partition", "offset" AS seq, parts[1] AS exchange, pair_value AS pair, ts, bid, ask,
           CAST(ask - bid AS DECIMAL(21,8)) AS spread
    FROM checked
    WHERE n_parts = 2 AND parts[2] = 'Spread' AND reason IS NULL
)
"""

QUOTE_DECODE = "WITH " + RECORDS_CTE + """
SELECT topic, "partition", seq, exchange, pair, ts, bid, ask FROM quotes
"""

QUOTE_SPREAD = "WITH " + RECORDS_CTE + """
SELECT topic, "partition", seq, exchange, pair, ts, bid, ask, spread FROM quotes
"""

TOPIC_EXCLUSION = """
SELECT DISTINCT topic, "partition", "offset" FROM messages WHERE NOT contains(topic, 'Depth')
"""

TOPIC_PARTS = r"""
WITH t AS (SELECT DISTINCT topic, string_split(topic, '_') AS p FROM messages),
v AS (SELECT topic, p, CAST(len(p) AS INTEGER) AS n_parts,
             (len(p) = 2 OR (len(p) = 3 AND regexp_full_match(p[3], '[0-9]+')
                             AND coalesce(TRY_CAST(p[3] AS INTEGER) > 0, false))) AS valid
      FROM t)
SELECT topic, n_parts, valid,
       CASE WHEN valid THEN p[1] END AS exchange,
       CASE WHEN valid THEN p[2] END AS method,
       CASE WHEN valid AND n_parts = 3 THEN TRY_CAST(p[3] AS INTEGER) END AS interval_min
FROM v
"""

EPOCH_DATE_PARTS = "WITH " + RECORDS_CTE + """
SELECT topic, "partition", "offset", ts, year(ts) AS year, month(ts) AS month, day(ts) AS day
FROM fields WHERE time_ok AND ts IS NOT NULL
"""

TOPIC_STREAM_SCAN = """
SELECT topic, key, value, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp"
FROM messages WHERE topic IN ('Kestrel_Spread', 'Corvid_Spread')
"""

TOPIC_REPLAY_SCAN = """
SELECT topic, key, value, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp" FROM messages
"""
