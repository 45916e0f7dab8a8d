"""Reference SQL (DuckDB dialect) for the jobs over first and repeated fetches."""

from apsis.plans.approaches_sql import CURRENT
from apsis.plans.feed_sql import ALL_APPROACHES_SQL, FEED_OBJECTS, STORED_FORM

BOTH_KINDS_OF_FETCHES = """SELECT DISTINCT response_id, run_id, fetched_at, http_status, body, 1 AS attempt, 0 AS source
        FROM feed_responses
        UNION ALL SELECT DISTINCT -1 - retry_id, run_id, fetched_at, http_status, body, attempt, 1 FROM feed_retries"""
FIRST_FETCHES = "SELECT DISTINCT * FROM feed_responses"

# First successful attempt, number of attempts and waiting time of every run.
WAITING_TIMES_SQL = FEED_OBJECTS.replace(FIRST_FETCHES, BOTH_KINDS_OF_FETCHES) + """
, per_run AS (
  SELECT run_id, max(attempt) AS attempts, count(*) FILTER (WHERE status <> 'ok') AS failed,
         min(attempt) FILTER (WHERE status = 'ok') AS success
  FROM s GROUP BY run_id),
done AS (
  SELECT run_id, attempt, min(fetched_at) AS at FROM s WHERE status = 'ok' GROUP BY ALL)
SELECT q.run_id, CAST(coalesce(p.attempts, 0) AS INTEGER) AS attempts, coalesce(p.failed, 0) AS failed_fetches,
       p.success AS success_attempt, d.at AS succeeded_at,
       (epoch_us(d.at) - epoch_us(q.logical_date)) / 1000000.0 AS latency_seconds
FROM run_requests q LEFT JOIN per_run p USING (run_id)
LEFT JOIN done d ON d.run_id = q.run_id AND d.attempt = p.success
"""

# Records of every requested run, from its first successful attempt.
RECORDS_OF_RUNS_SQL = FEED_OBJECTS.replace(FIRST_FETCHES, BOTH_KINDS_OF_FETCHES) + """
, used AS (
  SELECT response_id FROM s WHERE status = 'ok' AND run_id IN (SELECT run_id FROM run_requests)
  QUALIFY row_number() OVER (PARTITION BY run_id
                             ORDER BY attempt, fetched_at, source, abs(response_id + source)) = 1)
""" + STORED_FORM.replace("SELECT response_id, date, position,", "SELECT run_id, date, position,") + """
WHERE is_valid AND response_id IN (SELECT response_id FROM used)
  AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
"""

# Every approach of every object, with the figures fetched last.
APPROACH_CALENDAR_SQL = "WITH every AS (" + ALL_APPROACHES_SQL.replace(FIRST_FETCHES, BOTH_KINDS_OF_FETCHES) + """),
seen AS (
  SELECT e.*, f.fetched_at, CAST(close_approach_date AS DATE) AS day
  FROM every e JOIN (SELECT response_id, fetched_at FROM feed_responses
                     UNION SELECT -1 - retry_id, fetched_at FROM feed_retries) f USING (response_id)
  WHERE object_id IS NOT NULL AND regexp_full_match(close_approach_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(close_approach_date AS DATE) IS NOT NULL)
SELECT object_id, day AS close_approach_date, orbiting_body, velocity_kps, miss_km,
       min(fetched_at) OVER (PARTITION BY object_id, day, orbiting_body) AS first_seen, fetched_at AS last_seen
FROM seen
QUALIFY row_number() OVER (PARTITION BY object_id, day, orbiting_body
                           ORDER BY fetched_at DESC, miss_km NULLS LAST, velocity_kps NULLS LAST) = 1
"""

# Dangerous objects that pass Earth after 2024-03-15.
COMING_PASSES_SQL = "WITH calendar AS (" + APPROACH_CALENDAR_SQL + """),
coming AS (
  SELECT c.neo_id, c.name, c.diameter_km_max, a.close_approach_date AS day, a.miss_km
  FROM neo_catalog c JOIN calendar a ON a.object_id = CAST(c.neo_id AS VARCHAR)
  WHERE (c.is_potentially_hazardous OR c.is_sentry_object) AND a.orbiting_body = 'Earth'
    AND a.close_approach_date > DATE '2024-03-15' AND a.miss_km IS NOT NULL)
SELECT neo_id, any_value(name) AS name, any_value(diameter_km_max) AS diameter_km_max, count(*) AS passes,
       min(day) AS next_date, arg_min(miss_km, day) AS next_miss_km,
       first(day ORDER BY miss_km, day) AS closest_date, min(miss_km) AS closest_miss_km
FROM coming GROUP BY neo_id
"""

# Change of distance and velocity from an object's approach to its next one.
SUCCESSIVE_CHANGES_SQL = CURRENT + """
, pairs AS (
  SELECT *, lag(date) OVER w AS prev_date, lag(close_approach_date) OVER w AS prev_cad,
         lag(miss_distance) OVER w AS prev_miss, lag(relative_velocity) OVER w AS prev_velocity
  FROM cur WINDOW w AS (PARTITION BY name ORDER BY close_approach_date, date))
SELECT name, date, close_approach_date, prev_date, prev_cad AS prev_close_approach_date,
       CAST(CAST(close_approach_date AS DATE) - CAST(prev_cad AS DATE) AS INTEGER) AS days_between,
       CAST(miss_distance AS DOUBLE) - CAST(prev_miss AS DOUBLE) AS miss_change_km,
       CAST(relative_velocity AS DOUBLE) - CAST(prev_velocity AS DOUBLE) AS velocity_change_kps
FROM pairs WHERE prev_date IS NOT NULL
"""

# Objects listed under a date, but not by the latest fetch that covers it.
WITHDRAWN_OBJECTS_SQL = FEED_OBJECTS.replace(FIRST_FETCHES, BOTH_KINDS_OF_FETCHES) + """
, covering AS (SELECT DISTINCT e.date, s.fetched_at FROM entries e JOIN s USING (response_id)),
last_seen AS (
  SELECT date, object_id, min(fetched_at) AS first_listed, max(fetched_at) AS last_listed
  FROM objs WHERE object_id IS NOT NULL GROUP BY date, object_id)
SELECT date, object_id,
       (SELECT max(o.name) FROM objs o
        WHERE o.date = l.date AND o.object_id = l.object_id AND o.fetched_at = l.last_listed) AS name,
       first_listed, last_listed,
       (SELECT min(c.fetched_at) FROM covering c WHERE c.date = l.date AND c.fetched_at > l.last_listed) AS dropped_at
FROM last_seen l
WHERE EXISTS (FROM covering c WHERE c.date = l.date AND c.fetched_at > l.last_listed)
"""
