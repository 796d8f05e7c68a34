"""Expected-result SQL (DuckDB dialect) for the actors jobs, used to test them.

Each constant states independently what its job returns for the default
parameters, over views named after the input tables.
"""

_FILM_ORDER = ("c.year DESC, c.filmid ASC NULLS LAST, c.film ASC NULLS LAST, "
               "c.votes ASC NULLS LAST, c.rating ASC NULLS LAST")

_QUALITY = """CASE WHEN n > 0 AND s > 8 * n THEN 'star'
                   WHEN n > 0 AND s > 7 * n THEN 'good'
                   WHEN n > 0 AND s > 6 * n THEN 'average'
                   ELSE 'bad' END"""


def snapshot_sql(year: int) -> str:
    """Actors dimension as of ``year``."""
    return f"""
WITH credits AS (
  SELECT * FROM actor_films WHERE actorid IS NOT NULL AND year <= {year}
), latest AS (
  SELECT actorid, max(year) AS last_year FROM credits GROUP BY actorid
), agg AS (
  SELECT c.actorid,
         first(c.actor ORDER BY {_FILM_ORDER}, c.actor ASC NULLS LAST) AS actor_name,
         list({{'film': c.film, 'votes': c.votes, 'rating': c.rating, 'filmid': c.filmid}}
              ORDER BY {_FILM_ORDER}) AS films,
         sum(c.rating) FILTER (WHERE c.year = l.last_year) AS s,
         count(c.rating) FILTER (WHERE c.year = l.last_year) AS n,
         max(l.last_year) AS last_year
  FROM credits c JOIN latest l USING (actorid)
  GROUP BY c.actorid
)
SELECT actor_name, actorid AS actor_id, films, {_QUALITY} AS quality_class,
       last_year = {year} AS is_active
FROM agg"""


ACTORS_SNAPSHOT_2021 = snapshot_sql(2021)

ACTOR_QUALITY_BY_YEAR = f"""
WITH credits AS (SELECT * FROM actor_films WHERE actorid IS NOT NULL),
per_year AS (
  SELECT actorid, year, sum(rating) AS s, count(rating) AS n FROM credits GROUP BY actorid, year
), debut AS (SELECT actorid, min(year) AS first_year FROM credits GROUP BY actorid),
years AS (
  SELECT d.actorid, y.year
  FROM debut d, (SELECT max(year) AS z FROM actor_films) m,
       LATERAL (SELECT unnest(range(d.first_year, m.z + 1)) AS year) y
), state AS (
  SELECT ys.actorid, ys.year,
         (SELECT max(p.year) FROM per_year p WHERE p.actorid = ys.actorid AND p.year <= ys.year) AS l
  FROM years ys
)
SELECT st.actorid AS actor_id, st.year::INTEGER AS year,
       {_QUALITY} AS quality_class,
       st.l = st.year AS is_active
FROM state st JOIN per_year p ON p.actorid = st.actorid AND p.year = st.l"""

STAR_ACTOR_FILMS_2021 = f"""
WITH snap AS ({snapshot_sql(2021)})
SELECT actor_name, f.film AS film_title, CAST(f.rating AS VARCHAR) AS film_rating
FROM (SELECT actor_name, unnest(films) AS f FROM snap WHERE quality_class = 'star')"""

ACTORS_FILMS_JSON_2021 = f"""
WITH snap AS ({snapshot_sql(2021)})
SELECT actor_id, CAST(to_json(films) AS VARCHAR) AS films_json FROM snap"""

ACTORS_YEARLY_UPSERT_2021 = f"""
WITH prev AS ({snapshot_sql(2020)}), cur AS ({snapshot_sql(2021)})
SELECT coalesce(p.actor_name, c.actor_name) AS actor_name, coalesce(c.actor_id, p.actor_id) AS actor_id,
       CASE WHEN c.actor_id IS NOT NULL THEN c.films ELSE p.films END AS films,
       CASE WHEN c.actor_id IS NOT NULL THEN c.quality_class ELSE p.quality_class END AS quality_class,
       CASE WHEN c.actor_id IS NOT NULL THEN c.is_active ELSE p.is_active END AS is_active
FROM prev p FULL OUTER JOIN cur c ON p.actor_id = c.actor_id"""

ACTORS_CUMULATIVE_BACKFILL_2021 = f"""
WITH cur AS ({snapshot_sql(2021)}),
debut AS (
  SELECT actorid, min(year) AS first_year FROM actor_films WHERE actorid IS NOT NULL GROUP BY actorid
), first_name AS (
  SELECT c.actorid, first(c.actor ORDER BY {_FILM_ORDER}, c.actor ASC NULLS LAST) AS actor_name
  FROM actor_films c JOIN debut d ON c.actorid = d.actorid AND c.year = d.first_year
  GROUP BY c.actorid
)
SELECT f.actor_name, cur.actor_id, cur.films, cur.quality_class, cur.is_active
FROM cur JOIN first_name f ON f.actorid = cur.actor_id"""

ACTOR_FILMS_VALIDATE = """
SELECT 'null_actorid' AS check_name, count(*) FILTER (WHERE actorid IS NULL) AS rows FROM actor_films
UNION ALL SELECT 'null_rating', count(*) FILTER (WHERE rating IS NULL) FROM actor_films
UNION ALL SELECT 'rating_out_of_range', count(*) FILTER (WHERE rating < 0 OR rating > 10) FROM actor_films
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM actor_films) - (SELECT count(*) FROM (SELECT DISTINCT * FROM actor_films))
UNION ALL SELECT 'name_conflict', count(*) FROM (
  SELECT actorid FROM actor_films WHERE actorid IS NOT NULL GROUP BY actorid HAVING count(DISTINCT actor) > 1)
UNION ALL SELECT 'film_conflict', count(*) FROM (
  SELECT filmid FROM (SELECT DISTINCT filmid, film, year, votes, rating FROM actor_films)
  GROUP BY filmid HAVING count(*) > 1)"""
