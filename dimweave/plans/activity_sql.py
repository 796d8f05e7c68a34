"""Expected-result SQL (DuckDB dialect) for the web activity jobs, used to test them."""

_VALID = r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?|T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z)"

_DATED = f"""
ev AS (
  SELECT *, CASE WHEN regexp_full_match(event_time, '{_VALID}')
                 THEN TRY_CAST(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM web_events
), dated AS (SELECT *, CAST(ts AS DATE) AS d FROM ev WHERE ts IS NOT NULL)"""

_DAILY = f"""
WITH {_DATED}, daily AS (
  SELECT host, d, count(*) AS hits, count(DISTINCT user_id) AS uv FROM dated
  WHERE host IS NOT NULL AND d >= DATE '2023-01-01' AND d < DATE '2023-03-01' GROUP BY host, d
)"""

_INTS = "CAST(list_transform({0}, lambda x: year(x) * 10000 + month(x) * 100 + day(x)) AS INTEGER[])"

HOST_DAILY_METRICS = f"""
{_DAILY}
SELECT host, d AS event_date, hits, uv AS unique_visitors FROM daily"""

WEB_EVENTS_CLEAN = f"""
WITH {_DATED}
SELECT user_id, device_id, referrer, host, url, ts AS event_ts
FROM (SELECT DISTINCT user_id, device_id, referrer, host, url, event_time, ts FROM ev WHERE ts IS NOT NULL)"""

WEB_EVENTS_QUALITY_REPORT = f"""
WITH {_DATED.replace('FROM web_events', 'FROM (SELECT *, row_number() OVER () AS rn FROM web_events)')},
ordered AS (
  SELECT *, max(ts) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM ev
)
SELECT 'null_user_id' AS check_name, count(*) FILTER (WHERE user_id IS NULL) AS rows FROM ev
UNION ALL SELECT 'null_device_id', count(*) FILTER (WHERE device_id IS NULL) FROM ev
UNION ALL SELECT 'null_host', count(*) FILTER (WHERE host IS NULL) FROM ev
UNION ALL SELECT 'null_url', count(*) FILTER (WHERE url IS NULL) FROM ev
UNION ALL SELECT 'null_event_time', count(*) FILTER (WHERE event_time IS NULL) FROM ev
UNION ALL SELECT 'invalid_event_time', count(*) FILTER (WHERE event_time IS NOT NULL AND ts IS NULL) FROM ev
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM web_events) - (SELECT count(*) FROM (
    SELECT DISTINCT user_id, device_id, referrer, host, url, event_time FROM web_events))
UNION ALL SELECT 'late_row', count(*) FILTER (WHERE ts < latest - INTERVAL 1 HOUR) FROM ordered"""


def _split_lists(key_select: str, key_cols: str, not_null: str, list_name: str, split: str) -> str:
    return f"""
WITH {_DATED},
bounds AS (SELECT max(d) FILTER (WHERE d < DATE '{split}') AS m1,
                  max(d) FILTER (WHERE d >= DATE '{split}') AS m2 FROM dated),
act AS (SELECT {key_select}, d FROM dated WHERE {not_null}),
lists AS (SELECT {key_cols}, list(DISTINCT d ORDER BY d) AS dates, max(d) AS last_d FROM act GROUP BY ALL)
SELECT {key_cols}, dates AS {list_name}, {_INTS.format('dates')} AS datelist_int,
       CAST(CASE WHEN last_d >= DATE '{split}' THEN m2 ELSE m1 END + INTERVAL 1 DAY AS TIMESTAMP) AS updated_at
FROM lists, bounds"""


def _daily_lists(key_select: str, key_cols: str, not_null: str, list_name: str) -> str:
    return f"""
WITH {_DATED},
act AS (SELECT {key_select}, d FROM dated
        WHERE {not_null} AND d >= DATE '2023-01-01' AND d < DATE '2023-03-01'),
lists AS (SELECT {key_cols}, list(DISTINCT d ORDER BY d) AS dates, max(d) AS last_d FROM act GROUP BY ALL)
SELECT {key_cols}, dates AS {list_name}, {_INTS.format('dates')} AS datelist_int,
       CAST(last_d + INTERVAL 1 DAY AS TIMESTAMP) AS updated_at
FROM lists"""


_UD = ("CAST(user_id AS VARCHAR) AS user_id, CAST(device_id AS VARCHAR) AS device_id", "user_id, device_id",
       "user_id IS NOT NULL AND device_id IS NOT NULL")
_H = ("host", "host", "host IS NOT NULL")

USER_DEVICES_CUMULATED_LOAD = _split_lists(*_UD, "device_activity_datelist", "2023-01-16")
HOSTS_CUMULATED_LOAD = _split_lists(*_H, "host_activity_datelist", "2023-01-16")
USER_DEVICES_DAILY_BACKFILL = _daily_lists(*_UD, "device_activity_datelist")
HOSTS_CUMULATED_DAILY_BACKFILL = _daily_lists(*_H, "host_activity_datelist")

DEVICE_DATELIST_INT = f"""
SELECT user_id, device_id, device_activity_datelist, datelist_int FROM ({USER_DEVICES_CUMULATED_LOAD})"""

DEVICE_DATELIST_INT_BACKFILL = f"""
SELECT user_id, device_id, device_activity_datelist, updated_at, datelist_int
FROM ({USER_DEVICES_CUMULATED_LOAD})"""

DEVICE_ACTIVITY_FLAGS = f"""
WITH t AS ({USER_DEVICES_CUMULATED_LOAD}), e AS (
  SELECT user_id, device_id, unnest(device_activity_datelist) AS d FROM t
)
SELECT user_id, device_id, bool_or(d = DATE '2023-02-28') AS active_on_day,
       CAST(count(*) FILTER (WHERE d BETWEEN DATE '2023-02-22' AND DATE '2023-02-28') AS INTEGER) AS days_active_7,
       CAST(count(*) FILTER (WHERE d BETWEEN DATE '2023-02-01' AND DATE '2023-02-28') AS INTEGER) AS days_active_28,
       max(d) AS last_active_date
FROM e WHERE d <= DATE '2023-02-28' GROUP BY user_id, device_id"""

HOST_ACTIVITY_REDUCED_LOAD = f"""
{_DAILY},
rows AS (
  SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, host, max(day(d)) AS last_day, max(d) AS last_d
  FROM daily GROUP BY ALL
), slots AS (
  SELECT month_start, host, last_d, unnest(range(1, last_day + 1)) AS i FROM rows
)
SELECT s.month_start, s.host,
       list(CAST(coalesce(dl.hits, 0) AS INTEGER) ORDER BY s.i) AS hit_array,
       list(CAST(coalesce(dl.uv, 0) AS INTEGER) ORDER BY s.i) AS unique_visitors_array,
       CAST(max(s.last_d) + INTERVAL 1 DAY AS TIMESTAMP) AS updated_at
FROM slots s LEFT JOIN daily dl ON dl.host = s.host AND dl.d = s.month_start + CAST(s.i - 1 AS INTEGER)
GROUP BY s.month_start, s.host"""

HOST_ACTIVITY_REDUCED_APPEND = f"""
{_DAILY}
SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, host,
       list(CAST(hits AS INTEGER) ORDER BY d) AS hit_array,
       list(CAST(uv AS INTEGER) ORDER BY d) AS unique_visitors_array,
       CAST(max(d) + INTERVAL 1 DAY AS TIMESTAMP) AS updated_at
FROM daily GROUP BY ALL"""

HOST_ACTIVITY_MONTHLY_TOTALS = f"""
{_DAILY}
SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, host, CAST(sum(hits) AS BIGINT) AS total_hits,
       CAST(count(*) FILTER (WHERE hits > 0) AS INTEGER) AS active_days,
       CAST(max(uv) AS INTEGER) AS peak_daily_visitors
FROM daily GROUP BY ALL"""

ACTIVITY_TABLES_VALIDATE = """
SELECT * FROM (VALUES
  ('user_devices_cumulated', 'duplicate_key', 0), ('user_devices_cumulated', 'null_key', 0),
  ('user_devices_cumulated', 'unsorted_or_repeated_dates', 0),
  ('user_devices_cumulated', 'datelist_int_mismatch', 0),
  ('hosts_cumulated', 'duplicate_key', 0), ('hosts_cumulated', 'null_key', 0),
  ('hosts_cumulated', 'unsorted_or_repeated_dates', 0), ('hosts_cumulated', 'datelist_int_mismatch', 0),
  ('host_activity_reduced', 'duplicate_key', 0), ('host_activity_reduced', 'null_key', 0),
  ('host_activity_reduced', 'length_mismatch', 0), ('host_activity_reduced', 'too_long', 0),
  ('host_activity_reduced', 'not_month_start', 0)
) AS t(table_name, check_name, rows)"""

# One load of every event (the streaming jobs' final tables).
USER_DEVICES_CUMULATED_ALL = _split_lists(*_UD, "device_activity_datelist", "9999-12-31")
HOSTS_CUMULATED_ALL = _split_lists(*_H, "host_activity_datelist", "9999-12-31")

HOST_DAILY_METRICS_ALL = f"""
WITH {_DATED}
SELECT host, d AS event_date, count(*) AS hits, count(DISTINCT user_id) AS unique_visitors
FROM dated WHERE host IS NOT NULL GROUP BY host, d"""

DEVICE_ACTIVITY_ROLLUP = f"""
WITH t AS ({USER_DEVICES_CUMULATED_LOAD}),
e AS (SELECT user_id, device_id, unnest(device_activity_datelist) AS d FROM t),
days AS (SELECT CAST(unnest(range(DATE '2023-01-01', DATE '2023-03-01', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day AS activity_date,
       count(DISTINCT (user_id, device_id)) FILTER (WHERE d = day) AS daily_active,
       count(DISTINCT (user_id, device_id)) FILTER (WHERE d > day - 7 AND d <= day) AS weekly_active,
       count(DISTINCT (user_id, device_id)) FILTER (WHERE d > day - 28 AND d <= day) AS monthly_active
FROM days JOIN e ON e.d <= days.day AND e.d > days.day - 28
GROUP BY day"""

WEB_ACTIVITY_JOB = f"""
{_DAILY}
SELECT 'host_daily_metrics' AS table_name, (SELECT count(*) FROM daily) AS output_rows
UNION ALL SELECT 'user_devices_cumulated', (SELECT count(*) FROM ({USER_DEVICES_DAILY_BACKFILL}))
UNION ALL SELECT 'hosts_cumulated', (SELECT count(*) FROM ({HOSTS_CUMULATED_DAILY_BACKFILL}))
UNION ALL SELECT 'host_activity_reduced', (SELECT count(*) FROM ({HOST_ACTIVITY_REDUCED_LOAD}))
UNION ALL SELECT 'rejected_events', (SELECT count(*) FROM ev WHERE ts IS NULL)"""

_USER_DAYS = f"""
WITH {_DATED},
active AS (SELECT DISTINCT user_id, d FROM dated WHERE user_id IS NOT NULL AND device_id IS NOT NULL),
cal AS (SELECT CAST(day AS DATE) AS day FROM generate_series(DATE '2023-01-01', DATE '2023-02-28', INTERVAL 1 DAY) t(day))"""

USER_GROWTH_ACCOUNTING = f"""
{_USER_DAYS},
firsts AS (SELECT user_id, min(d) AS first_d FROM active GROUP BY user_id),
states AS (
  SELECT day, first_d, t.d IS NOT NULL AS today, y.d IS NOT NULL AS yesterday
  FROM cal JOIN firsts ON first_d <= day
  LEFT JOIN active t ON t.user_id = firsts.user_id AND t.d = day
  LEFT JOIN active y ON y.user_id = firsts.user_id AND y.d = day - 1)
SELECT day AS event_date, count(*) FILTER (WHERE first_d = day) AS new_users,
       count(*) FILTER (WHERE today AND yesterday) AS retained_users,
       count(*) FILTER (WHERE today AND NOT yesterday AND first_d < day) AS resurrected_users,
       count(*) FILTER (WHERE NOT today AND yesterday) AS churned_users,
       count(*) FILTER (WHERE first_d IS NOT NULL AND NOT today AND NOT yesterday) AS stale_users
FROM cal LEFT JOIN states USING (day) GROUP BY day"""

USER_RETENTION_COHORTS = f"""
{_USER_DAYS},
firsts AS (SELECT user_id, min(d) AS cohort_date FROM active GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM firsts GROUP BY cohort_date),
seen AS (SELECT cohort_date, d AS day, count(*) AS n FROM active JOIN firsts USING (user_id) GROUP BY ALL)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS days_since_first, cohort_users,
       coalesce(n, 0) AS active_users, coalesce(n, 0) / cohort_users AS retention
FROM sizes JOIN cal ON day >= cohort_date LEFT JOIN seen USING (cohort_date, day)
WHERE cohort_date >= DATE '2023-01-01'"""
