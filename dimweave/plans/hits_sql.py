"""Expected-result SQL (DuckDB dialect) for the topic-hit jobs, used to test them."""

_DECODED = r"""
msgs AS (SELECT DISTINCT kafka_partition, kafka_offset, value FROM raw_hits),
valid AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM msgs),
dec AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_obj,
         CASE WHEN json_type(j) = 'OBJECT' THEN j END AS jo
  FROM valid
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(jo ->> '$.event_time', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
         THEN TRY_CAST(replace(replace(jo ->> '$.event_time', 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM dec
)"""

PARSE_HITS = f"""
WITH {_DECODED}
SELECT kafka_partition, kafka_offset, jo ->> '$.ip' AS ip, jo ->> '$.event_time' AS event_time,
       jo ->> '$.referrer' AS referrer, jo ->> '$.host' AS host, jo ->> '$.url' AS url,
       jo ->> '$.geodata' AS geodata, ts AS event_timestamp
FROM typed WHERE ts IS NOT NULL"""

HIT_REJECTS = f"""
WITH {_DECODED}
SELECT kafka_partition, kafka_offset, value, CASE WHEN NOT is_obj THEN 'bad_json' ELSE 'bad_time' END AS reason
FROM typed WHERE ts IS NULL"""

HIT_HOST_DAILY_METRICS = f"""
SELECT host, CAST(event_timestamp AS DATE) AS event_date, count(*) AS hits, count(DISTINCT ip) AS unique_ips
FROM ({PARSE_HITS}) WHERE host IS NOT NULL GROUP BY ALL"""

SESSIONIZE_HITS_BATCH = f"""
WITH h AS ({PARSE_HITS}),
flagged AS (
  SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                   OR event_timestamp - lag(event_timestamp) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS new
  FROM h WINDOW w AS (PARTITION BY ip, host ORDER BY event_timestamp)
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY ip, host ORDER BY event_timestamp
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged
)
SELECT ip, host, min(event_timestamp) AS session_start, max(event_timestamp) + INTERVAL 5 MINUTE AS session_end,
       count(url) AS num_events
FROM numbered GROUP BY ip, host, sid"""

# Mean of non-negative counts rounded half up to 2 places, in exact integer arithmetic.
_ROUNDED = """CAST(CAST((200 * sum(num_events) + count(*)) // (2 * count(*)) AS DECIMAL(20, 0))
       * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(20, 2))"""

AVG_EVENTS_PER_SESSION = f"""
SELECT {_ROUNDED} AS avg_events_per_session
FROM ({SESSIONIZE_HITS_BATCH}) WHERE host LIKE '%.brightlane.test'"""

HOST_SESSION_STATS = f"""
SELECT host, count(*) AS total_sessions,
       {_ROUNDED} AS avg_events_per_session,
       max(num_events) AS max_events_in_session, min(num_events) AS min_events_in_session
FROM ({SESSIONIZE_HITS_BATCH})
WHERE host IN ('alma.brightlane.test', 'alma.test', 'kofi.brightlane.test')
GROUP BY host ORDER BY avg_events_per_session DESC, host ASC"""

DAILY_SESSION_STATS = f"""
SELECT host, CAST(session_start AS DATE) AS session_date, count(*) AS sessions,
       CAST(sum(num_events) AS BIGINT) AS events,
       avg(epoch_us(session_end) - epoch_us(session_start) - 300000000) / 1000000 AS avg_duration_seconds
FROM ({SESSIONIZE_HITS_BATCH}) GROUP BY ALL"""

SESSION_PAGE_FLOW = f"""
WITH h AS ({PARSE_HITS}),
flagged AS (
  SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                   OR event_timestamp - lag(event_timestamp) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS new
  FROM h WINDOW w AS (PARTITION BY ip, host ORDER BY event_timestamp)
), numbered AS (
  SELECT *, split_part(url, '?', 1) AS page,
         sum(new) OVER (PARTITION BY ip, host ORDER BY event_timestamp, new DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged
), steps AS (
  SELECT host, page, lag(page) OVER w AS before, lead(page) OVER w AS after FROM numbered WHERE url IS NOT NULL
  WINDOW w AS (PARTITION BY ip, host, sid ORDER BY event_timestamp, kafka_partition, kafka_offset)
)
SELECT host, from_page, to_page, count(*) AS transitions FROM (
  SELECT host, before AS from_page, page AS to_page FROM steps
  UNION ALL SELECT host, page, NULL FROM steps WHERE after IS NULL) GROUP BY ALL"""
