"""Reference SQL (DuckDB dialect) for the jobs over the stored table.

The tables are views named after themselves; ``CHECKED_MESSAGES`` comes
from ``messages_sql`` where a job also reads the topic.
"""

from apsis.plans.approaches_sql import CURRENT
from apsis.plans.messages_sql import CHECKED_MESSAGES, STABLE_ID

# Each stored row's id next to the stable id of its natural key.
STABLE_IDS_OF_RECORDS_SQL = """
SELECT id, CASE WHEN date IS NOT NULL AND name IS NOT NULL AND close_approach_date IS NOT NULL
                THEN """ + STABLE_ID + """ END AS stable_id
FROM neo_records
"""

# Missing and NaN values per column of the stored table.
NULL_PROFILE_SQL = """
WITH t AS (SELECT * FROM neo_records),
totals AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE date IS NULL AND name IS NULL AND estimated_diameter_min IS NULL
           AND estimated_diameter_max IS NULL AND is_potentially_hazardous IS NULL
           AND close_approach_date IS NULL AND relative_velocity IS NULL
           AND miss_distance IS NULL) AS all_null
  FROM t),
cols AS (
  SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS nulls, 0 AS nans FROM t
  UNION ALL SELECT 'date', count(*) FILTER (WHERE date IS NULL), 0 FROM t
  UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL), 0 FROM t
  UNION ALL SELECT 'estimated_diameter_min', count(*) FILTER (WHERE estimated_diameter_min IS NULL),
    count(*) FILTER (WHERE isnan(estimated_diameter_min)) FROM t
  UNION ALL SELECT 'estimated_diameter_max', count(*) FILTER (WHERE estimated_diameter_max IS NULL),
    count(*) FILTER (WHERE isnan(estimated_diameter_max)) FROM t
  UNION ALL SELECT 'is_potentially_hazardous', count(*) FILTER (WHERE is_potentially_hazardous IS NULL), 0 FROM t
  UNION ALL SELECT 'close_approach_date', count(*) FILTER (WHERE close_approach_date IS NULL), 0 FROM t
  UNION ALL SELECT 'relative_velocity', count(*) FILTER (WHERE relative_velocity IS NULL),
    count(*) FILTER (WHERE isnan(relative_velocity)) FROM t
  UNION ALL SELECT 'miss_distance', count(*) FILTER (WHERE miss_distance IS NULL),
    count(*) FILTER (WHERE isnan(miss_distance)) FROM t)
SELECT column_name, n AS rows, nulls, nans AS nan_values, all_null AS all_null_rows
FROM cols, totals
"""

# Natural keys stored more than once, with distinct ids and value versions.
DUPLICATE_KEYS_SQL = """
SELECT date, name, close_approach_date, count(*) AS copies, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT (estimated_diameter_min, estimated_diameter_max, is_potentially_hazardous,
                       relative_velocity, miss_distance)) AS value_versions
FROM neo_records
WHERE date IS NOT NULL AND name IS NOT NULL AND close_approach_date IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

# Stored rows whose size estimates are missing, non-positive or inverted.
DIAMETER_PROBLEMS_SQL = """
SELECT * FROM (
  SELECT id, name, estimated_diameter_min, estimated_diameter_max,
    CASE WHEN estimated_diameter_min IS NULL OR estimated_diameter_max IS NULL
              OR isnan(estimated_diameter_min) OR isnan(estimated_diameter_max) THEN 'missing'
         WHEN estimated_diameter_min <= 0 OR estimated_diameter_max <= 0 THEN 'non_positive'
         WHEN estimated_diameter_min > estimated_diameter_max THEN 'inverted' END AS problem
  FROM neo_records) WHERE problem IS NOT NULL
"""

# Stored names the catalog does not hold exactly.
ORPHAN_NAMES_SQL = """
SELECT r.name, count(*) AS rows,
       bool_or(EXISTS (SELECT 1 FROM neo_catalog c
                       WHERE c.name = trim(r.name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))) AS trimmed_match
FROM neo_records r
WHERE r.name IS NOT NULL AND r.name NOT IN (SELECT name FROM neo_catalog)
GROUP BY r.name
"""

# Stored rows whose hazard flag differs from the catalog row of the same name.
HAZARD_CONFLICTS_SQL = """
SELECT r.id, r.name, r.is_potentially_hazardous AS record_flag,
       c.is_potentially_hazardous AS catalog_flag, c.neo_id
FROM neo_records r JOIN neo_catalog c ON c.name = r.name
WHERE r.is_potentially_hazardous IS NOT NULL
  AND r.is_potentially_hazardous <> c.is_potentially_hazardous
"""

# Natural keys present on the topic or in the table but not both.
TOPIC_TABLE_DIFFERENCES_SQL = "WITH" + CHECKED_MESSAGES + """
, topic_keys AS (SELECT DISTINCT date, name, close_approach_date FROM valid),
table_keys AS (SELECT DISTINCT date, name, close_approach_date FROM neo_records
               WHERE date IS NOT NULL AND name IS NOT NULL AND close_approach_date IS NOT NULL)
SELECT *, 'topic_only' AS side FROM (SELECT * FROM topic_keys EXCEPT SELECT * FROM table_keys)
UNION ALL
SELECT *, 'table_only' AS side FROM (SELECT * FROM table_keys EXCEPT SELECT * FROM topic_keys)
"""

# Catalog objects no valid message names.
UNSEEN_CATALOG_SQL = "WITH" + CHECKED_MESSAGES + """
SELECT neo_id, name, is_potentially_hazardous FROM neo_catalog
WHERE name NOT IN (SELECT name FROM valid)
"""

# The stored table after upserting every current approach by natural key.
MERGED_TABLE_SQL = CURRENT + """
SELECT id, date, name, estimated_diameter_min, estimated_diameter_max, is_potentially_hazardous,
       close_approach_date, relative_velocity, miss_distance
FROM neo_records r
WHERE date IS NULL OR name IS NULL OR close_approach_date IS NULL
   OR NOT EXISTS (SELECT 1 FROM cur c WHERE c.date = r.date AND c.name = r.name
                  AND c.close_approach_date = r.close_approach_date)
UNION ALL
SELECT """ + STABLE_ID + """ AS id, date, name, estimated_diameter_min, estimated_diameter_max,
       is_potentially_hazardous, close_approach_date, relative_velocity, miss_distance
FROM cur
"""
