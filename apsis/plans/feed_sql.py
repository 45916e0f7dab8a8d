"""Reference SQL (DuckDB dialect) for the run-window job."""

# Each run's inclusive fetch window from its logical date and lookback.
RUN_WINDOWS_SQL = """
SELECT run_id,
       CAST(CAST(timezone('UTC', logical_date) AS DATE) - coalesce(lookback_days, 7) AS DATE) AS window_start,
       CAST(timezone('UTC', logical_date) AS DATE) AS window_end,
       CAST(CASE WHEN coalesce(lookback_days, 7) >= 0 THEN coalesce(lookback_days, 7) + 1 ELSE 0 END
            AS INTEGER) AS n_dates,
       coalesce(lookback_days, 7) >= 0 AS valid
FROM run_requests
"""

# Each distinct landed response with its status and date / object counts.
_CHECKED_RESPONSES = """
WITH r AS (SELECT DISTINCT * FROM feed_responses),
s AS (
  SELECT *, CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'failed'
                 WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
                 WHEN coalesce(json_type(body, '$.near_earth_objects'), 'NULL') <> 'OBJECT' THEN 'empty'
                 ELSE 'ok' END AS status
  FROM r),
entries AS (
  SELECT response_id, unnest(json_keys(body, '$.near_earth_objects')) AS date,
         body -> '$.near_earth_objects' AS neo
  FROM s WHERE status = 'ok'),
counted AS (
  SELECT response_id, date, coalesce(json_array_length(neo -> date), 0) AS n FROM entries)
"""

FETCH_STATUS_SQL = _CHECKED_RESPONSES + """
SELECT s.response_id, s.run_id, s.window_start, s.window_end, s.status,
       CAST(coalesce(c.dates, 0) AS INTEGER) AS date_count, coalesce(c.objects, 0) AS object_count
FROM s LEFT JOIN (SELECT response_id, count(*) AS dates, sum(n) AS objects
                  FROM counted GROUP BY response_id) c USING (response_id)
"""

# Object count per (ok response, date key).
DATE_ENTRIES_SQL = _CHECKED_RESPONSES + """
SELECT response_id, date, sum(n) AS object_count FROM counted GROUP BY ALL
"""

# Dates of 2024 that no ok response covers, with the fetches whose window held them.
UNCOVERED_DATES_SQL = _CHECKED_RESPONSES + """
, days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
covered AS (SELECT DISTINCT TRY_CAST(date AS DATE) AS date FROM counted),
windows AS (SELECT DISTINCT response_id, TRY_CAST(window_start AS DATE) AS ws,
                   TRY_CAST(window_end AS DATE) AS we FROM feed_responses)
SELECT d.date, (SELECT count(DISTINCT response_id) FROM windows w
                WHERE d.date BETWEEN w.ws AND w.we) AS attempts
FROM days d WHERE d.date NOT IN (SELECT date FROM covered WHERE date IS NOT NULL)
"""

_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"
_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

# Every object of every ok response with the fields the producer reads and its validity.
FEED_OBJECTS = _CHECKED_RESPONSES + r"""
, listed AS (
  SELECT e.response_id, s.run_id, s.fetched_at, e.date,
         CASE WHEN json_type(e.neo -> e.date) = 'ARRAY'
              THEN from_json(e.neo -> e.date, '["JSON"]') END AS lst
  FROM entries e JOIN s USING (response_id)),
raw_objects AS (
  SELECT response_id, run_id, fetched_at, date, CAST(unnest(range(len(lst))) AS INTEGER) AS position,
         unnest(lst) AS o
  FROM listed WHERE lst IS NOT NULL),
objs AS (
  SELECT response_id, run_id, fetched_at, date, position,
    CASE WHEN json_type(o, '$.id') = 'VARCHAR' THEN o ->> 'id' END AS object_id,
    CASE WHEN json_type(o, '$.name') = 'VARCHAR' THEN o ->> 'name' END AS name,
    CASE WHEN json_type(o, '$.estimated_diameter.kilometers.estimated_diameter_min') IN """ + _NUMBER_TYPES + """
         THEN json_extract_string(o, '$.estimated_diameter.kilometers.estimated_diameter_min') END AS min_text,
    CASE WHEN json_type(o, '$.estimated_diameter.kilometers.estimated_diameter_max') IN """ + _NUMBER_TYPES + """
         THEN json_extract_string(o, '$.estimated_diameter.kilometers.estimated_diameter_max') END AS max_text,
    CASE WHEN json_type(o, '$.is_potentially_hazardous_asteroid') = 'BOOLEAN'
         THEN CAST(json_extract(o, '$.is_potentially_hazardous_asteroid') AS BOOLEAN) END AS hazardous,
    CAST(CASE WHEN json_type(o, '$.close_approach_data') = 'ARRAY'
              THEN json_array_length(o, '$.close_approach_data') ELSE 0 END AS INTEGER) AS approach_count,
    CASE WHEN json_type(o, '$.close_approach_data[0].close_approach_date') = 'VARCHAR'
         THEN json_extract_string(o, '$.close_approach_data[0].close_approach_date') END AS close_approach_date,
    CASE WHEN json_type(o, '$.close_approach_data[0].relative_velocity.kilometers_per_second') = 'VARCHAR'
         THEN json_extract_string(o, '$.close_approach_data[0].relative_velocity.kilometers_per_second') END AS velocity_text,
    CASE WHEN json_type(o, '$.close_approach_data[0].miss_distance.kilometers') = 'VARCHAR'
         THEN json_extract_string(o, '$.close_approach_data[0].miss_distance.kilometers') END AS distance_text
  FROM raw_objects),
checked_objects AS (
  SELECT *, CAST(min_text AS DOUBLE) AS diameter_min, CAST(max_text AS DOUBLE) AS diameter_max,
    name IS NOT NULL AND min_text IS NOT NULL AND max_text IS NOT NULL AND hazardous IS NOT NULL
    AND approach_count > 0
    AND coalesce(regexp_full_match(close_approach_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND TRY_CAST(close_approach_date AS DATE) IS NOT NULL, false)
    AND coalesce(regexp_full_match(velocity_text, """ + _DECIMAL + """)
                 AND isfinite(TRY_CAST(velocity_text AS DOUBLE)), false)
    AND coalesce(regexp_full_match(distance_text, """ + _DECIMAL + """)
                 AND isfinite(TRY_CAST(distance_text AS DOUBLE)), false) AS is_valid
  FROM objs)
"""

# Every object of every ok response, valid or not.
FLAT_OBJECTS_SQL = FEED_OBJECTS + """
SELECT response_id, date, position, name, diameter_min, diameter_max, hazardous, approach_count,
       close_approach_date, velocity_text, distance_text
FROM checked_objects
"""

_STABLE_ID = """concat_ws('-', substr(sha256(concat_ws('|', date, name, close_approach_date)), 1, 8),
  substr(sha256(concat_ws('|', date, name, close_approach_date)), 9, 4),
  substr(sha256(concat_ws('|', date, name, close_approach_date)), 13, 4),
  substr(sha256(concat_ws('|', date, name, close_approach_date)), 17, 4),
  substr(sha256(concat_ws('|', date, name, close_approach_date)), 21, 12))"""

STORED_FORM = """
SELECT response_id, date, position, """ + _STABLE_ID + """ AS id, name,
       CAST(min_text AS FLOAT) AS estimated_diameter_min, CAST(max_text AS FLOAT) AS estimated_diameter_max,
       hazardous AS is_potentially_hazardous, close_approach_date,
       CAST(velocity_text AS FLOAT) AS relative_velocity, CAST(distance_text AS FLOAT) AS miss_distance
FROM checked_objects
"""

# Valid objects in stored-table form, keyed by response and place.
INGESTED_RECORDS_SQL = FEED_OBJECTS + STORED_FORM + "WHERE is_valid"

# The stored-form rows of the runs whose logical date is 2024-03-15.
DAILY_RUN_RECORDS_SQL = FEED_OBJECTS + STORED_FORM + """
WHERE is_valid AND run_id IN (SELECT run_id FROM run_requests
                              WHERE CAST(timezone('UTC', logical_date) AS DATE) = DATE '2024-03-15')
"""

# Valid objects as published, without their random message ids.
PUBLISHED_OBJECTS_SQL = FEED_OBJECTS + """
SELECT response_id, run_id, date, position, name, diameter_min AS estimated_diameter_min,
       diameter_max AS estimated_diameter_max, hazardous AS is_potentially_hazardous,
       close_approach_date, velocity_text AS relative_velocity, distance_text AS miss_distance
FROM checked_objects WHERE is_valid
"""

# Fetched objects whose maximum diameter differs from the catalog's by over one percent.
CATALOG_DIAMETER_DIFFERENCES_SQL = FEED_OBJECTS + """
SELECT o.response_id, o.date, o.position, c.neo_id AS object_id,
       o.diameter_max AS feed_diameter_max, c.diameter_km_max AS catalog_diameter_max,
       abs(o.diameter_max - c.diameter_km_max) / c.diameter_km_max AS rel_diff
FROM checked_objects o JOIN neo_catalog c ON o.object_id = CAST(c.neo_id AS VARCHAR)
WHERE o.diameter_max IS NOT NULL AND c.diameter_km_max > 0
  AND abs(o.diameter_max - c.diameter_km_max) / c.diameter_km_max > 0.01
"""

# Objects whose first-approach texts differ between fetches of the same date.
REVISED_OBJECTS_SQL = FEED_OBJECTS + """
SELECT date, object_id, count(*) AS fetches,
       count(DISTINCT {'v': velocity_text, 'd': distance_text}) AS versions
FROM checked_objects WHERE object_id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT {'v': velocity_text, 'd': distance_text}) > 1
"""

# Type-2 history of each object's name, size and hazard flag across fetches.
ATTRIBUTE_VERSIONS_SQL = FEED_OBJECTS + """
, obs AS (
  SELECT * FROM (
    SELECT object_id, fetched_at, name, diameter_min, diameter_max, hazardous,
           row_number() OVER (PARTITION BY object_id, fetched_at
                              ORDER BY name NULLS FIRST, diameter_min NULLS FIRST,
                                       diameter_max NULLS FIRST, hazardous NULLS FIRST) AS rn
    FROM checked_objects WHERE object_id IS NOT NULL) WHERE rn = 1),
marked AS (
  SELECT *, row_number() OVER w = 1
            OR lag(name) OVER w IS DISTINCT FROM name
            OR lag(diameter_min) OVER w IS DISTINCT FROM diameter_min
            OR lag(diameter_max) OVER w IS DISTINCT FROM diameter_max
            OR lag(hazardous) OVER w IS DISTINCT FROM hazardous AS starts
  FROM obs WINDOW w AS (PARTITION BY object_id ORDER BY fetched_at))
SELECT object_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY object_id ORDER BY fetched_at) AS valid_to,
       name, diameter_min, diameter_max, hazardous,
       lead(fetched_at) OVER (PARTITION BY object_id ORDER BY fetched_at) IS NULL AS is_current
FROM marked WHERE starts
"""

# Every close approach of every object of every ok response.
ALL_APPROACHES_SQL = FEED_OBJECTS + r"""
, approaches AS (
  SELECT response_id, date, position, object_id,
         from_json(json_extract(o, '$.close_approach_data'), '["JSON"]') AS lst
  FROM raw_objects JOIN objs USING (response_id, date, position)
  WHERE json_type(o, '$.close_approach_data') = 'ARRAY'),
each AS (
  SELECT response_id, date, position, object_id,
         CAST(unnest(range(len(lst))) AS INTEGER) AS approach_index, unnest(lst) AS a
  FROM approaches),
texts AS (
  SELECT *,
    CASE WHEN json_type(a, '$.close_approach_date') = 'VARCHAR' THEN a ->> 'close_approach_date' END AS cad,
    CASE WHEN json_type(a, '$.relative_velocity.kilometers_per_second') = 'VARCHAR'
         THEN json_extract_string(a, '$.relative_velocity.kilometers_per_second') END AS v,
    CASE WHEN json_type(a, '$.miss_distance.kilometers') = 'VARCHAR'
         THEN json_extract_string(a, '$.miss_distance.kilometers') END AS d,
    CASE WHEN json_type(a, '$.orbiting_body') = 'VARCHAR' THEN a ->> 'orbiting_body' END AS orbiting_body
  FROM each)
SELECT response_id, date, position, approach_index, object_id, cad AS close_approach_date,
  CASE WHEN regexp_full_match(v, """ + _DECIMAL + """) AND isfinite(TRY_CAST(v AS DOUBLE))
       THEN CAST(v AS DOUBLE) END AS velocity_kps,
  CASE WHEN regexp_full_match(d, """ + _DECIMAL + """) AND isfinite(TRY_CAST(d AS DOUBLE))
       THEN CAST(d AS DOUBLE) END AS miss_km,
  orbiting_body
FROM texts
"""
