"""Expected-result SQL (DuckDB dialect) for the type-2 actor history jobs."""

from dimweave.plans.actors_sql import _QUALITY, snapshot_sql

_CHANGED = "(h.quality_class IS DISTINCT FROM s.quality_class OR h.is_active IS DISTINCT FROM s.is_active)"


def _initial(year: int) -> str:
    start = f"DATE '{year + 1}-01-01'"
    return f"""
SELECT md5(actor_id || chr(31) || CAST({start} AS VARCHAR)) AS actor_history_id, actor_id, actor_name,
       quality_class, is_active, {start} AS start_date, CAST(NULL AS DATE) AS end_date, true AS is_current
FROM ({snapshot_sql(year)})"""


def _closed(year: int) -> str:
    return f"""
SELECT h.actor_history_id, h.actor_id, h.actor_name, h.quality_class, h.is_active, h.start_date,
       CASE WHEN s.actor_id IS NOT NULL AND {_CHANGED} THEN DATE '{year}-12-31' ELSE h.end_date END AS end_date,
       CASE WHEN s.actor_id IS NOT NULL AND {_CHANGED} THEN false ELSE h.is_current END AS is_current
FROM ({_initial(year - 1)}) h LEFT JOIN ({snapshot_sql(year)}) s ON h.actor_id = s.actor_id"""


def _applied(year: int) -> str:
    start = f"DATE '{year + 1}-01-01'"
    return f"""
{_closed(year)}
UNION ALL
SELECT md5(s.actor_id || chr(31) || CAST({start} AS VARCHAR)), s.actor_id, s.actor_name, s.quality_class,
       s.is_active, {start}, CAST(NULL AS DATE), true
FROM ({snapshot_sql(year)}) s LEFT JOIN ({_initial(year - 1)}) h ON h.actor_id = s.actor_id
WHERE h.actor_id IS NULL OR {_CHANGED}"""


def _replayed(year: int) -> str:
    return f"""
WITH credits AS (SELECT * FROM actor_films WHERE actorid IS NOT NULL),
per_year AS (
  SELECT actorid, year, sum(rating) AS s, count(rating) AS n,
         first(actor ORDER BY filmid NULLS LAST, film NULLS LAST, votes NULLS LAST, rating NULLS LAST,
               actor NULLS LAST) AS name
  FROM credits GROUP BY actorid, year
), debut AS (SELECT actorid, min(year) AS fy FROM credits GROUP BY actorid),
years AS (SELECT actorid, unnest(range(fy, {year} + 1)) AS k FROM debut WHERE fy <= {year}),
st AS (
  SELECT y.actorid, y.k,
         (SELECT max(p.year) FROM per_year p WHERE p.actorid = y.actorid AND p.year <= y.k) AS l
  FROM years y
), states AS (
  SELECT st.actorid, st.k, p.name, {_QUALITY} AS q, st.l = st.k AS a
  FROM st JOIN per_year p ON p.actorid = st.actorid AND p.year = st.l
), marked AS (
  SELECT *, lag(q) OVER w AS pq, lag(a) OVER w AS pa, lag(k) OVER w AS pk
  FROM states WINDOW w AS (PARTITION BY actorid ORDER BY k)
), starts AS (
  SELECT * FROM marked WHERE pk IS NULL OR q IS DISTINCT FROM pq OR a IS DISTINCT FROM pa
), versions AS (
  SELECT actorid, name, q, a, make_date(CAST(k + 1 AS BIGINT), 1, 1) AS start_date,
         lead(make_date(CAST(k + 1 AS BIGINT), 1, 1)) OVER (PARTITION BY actorid ORDER BY k) AS next_start
  FROM starts
)
SELECT md5(actorid || chr(31) || CAST(start_date AS VARCHAR)) AS actor_history_id, actorid AS actor_id,
       name AS actor_name, q AS quality_class, a AS is_active, start_date,
       CAST(next_start - INTERVAL 1 DAY AS DATE) AS end_date, next_start IS NULL AS is_current
FROM versions"""


ACTORS_HISTORY_INITIAL_2019 = _initial(2019)

ACTORS_HISTORY_CHANGES_2020 = f"""
SELECT h.actor_id, h.quality_class AS old_quality_class, s.quality_class AS new_quality_class,
       h.is_active AS old_is_active, s.is_active AS new_is_active
FROM ({snapshot_sql(2019)}) h JOIN ({snapshot_sql(2020)}) s ON h.actor_id = s.actor_id
WHERE {_CHANGED}"""

ACTORS_HISTORY_CLOSE_2020 = _closed(2020)

ACTORS_HISTORY_APPLY_2020 = _applied(2020)

ACTORS_HISTORY_AUDIT_2020 = f"""
SELECT s.actor_id, s.actor_name AS current_actor_name, s.quality_class AS current_quality,
       s.is_active AS current_is_active, h.quality_class AS scd_quality, h.is_active AS scd_is_active,
       h.start_date, h.end_date, h.is_current
FROM ({snapshot_sql(2020)}) s
LEFT JOIN (SELECT * FROM ({_applied(2020)}) WHERE is_current) h ON h.actor_id = s.actor_id
ORDER BY s.actor_id"""

ACTORS_HISTORY_REPLAY_2021 = _replayed(2021)

ACTORS_HISTORY_VALIDATE_2021 = f"""
WITH h AS ({_replayed(2021)})
SELECT 'duplicate_id' AS check_name, (SELECT count(*) FROM (
         SELECT actor_history_id FROM h WHERE actor_history_id IS NOT NULL
         GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'duplicate_version', (SELECT count(*) FROM (
         SELECT actor_id, start_date FROM h WHERE actor_id IS NOT NULL AND start_date IS NOT NULL
         GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL SELECT 'null_required', (SELECT count(*) FROM h WHERE actor_history_id IS NULL OR actor_id IS NULL
         OR actor_name IS NULL OR quality_class IS NULL OR is_active IS NULL OR start_date IS NULL)
UNION ALL SELECT 'multiple_current', (SELECT count(*) FROM (
         SELECT actor_id FROM h GROUP BY 1 HAVING count(*) FILTER (WHERE is_current) > 1))
UNION ALL SELECT 'overlap', (SELECT count(*) FROM h a JOIN h b ON a.actor_id = b.actor_id
         AND a.actor_history_id < b.actor_history_id
         AND a.start_date <= coalesce(b.end_date, DATE '9999-12-31')
         AND b.start_date <= coalesce(a.end_date, DATE '9999-12-31'))"""

_TRANSITION_ROWS = f"""
WITH h AS ({_replayed(2021)})
SELECT CAST(year(start_date) AS INTEGER) AS year,
       lag(quality_class) OVER (PARTITION BY actor_id ORDER BY start_date) AS from_class,
       quality_class AS to_class
FROM h"""
ACTOR_CLASS_TRANSITIONS_2021 = f"""
SELECT year, from_class, to_class, count(*) AS actors FROM ({_TRANSITION_ROWS})
GROUP BY ALL"""

ACTOR_CREDITS_AS_OF_2021 = f"""
WITH h AS ({_replayed(2021)})
SELECT f.actorid AS actor_id, f.filmid, f.film, f.year, f.rating, h.quality_class AS prior_quality_class,
       h.is_active AS prior_is_active, h.start_date AS version_start
FROM actor_films f LEFT JOIN h ON h.actor_id = f.actorid AND h.start_date <= make_date(CAST(f.year AS BIGINT), 1, 1)
     AND (h.end_date IS NULL OR h.end_date >= make_date(CAST(f.year AS BIGINT), 1, 1))"""

ACTORS_WAREHOUSE_JOB_2021 = f"""
SELECT 'actors' AS table_name, (SELECT count(*) FROM ({snapshot_sql(2021)})) AS output_rows
UNION ALL SELECT 'actors_history', (SELECT count(*) FROM ({_replayed(2021)}))
UNION ALL SELECT 'quarantined_credits', (SELECT count(*) FROM actor_films WHERE actorid IS NULL)"""
