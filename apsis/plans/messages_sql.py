"""Reference SQL (DuckDB dialect) for the message jobs, used as tests of them.

The tables are views named after themselves (``neo_messages`` and so on).
``CHECKED_MESSAGES`` states the message checks independently of the Spark
code: DuckDB's own JSON type inspection, regular expressions and casts.
"""

# One row per landed topic row with its reason and conformed fields.
CHECKED_MESSAGES = r"""
src AS (
  SELECT topic, "partition", "offset", "timestamp", value, try(decode(value)) AS txt
  FROM neo_messages
), obj AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                 THEN txt::JSON END AS j
  FROM src
), kinds AS (
  SELECT *,
    json_type(j, '$."Date"') AS k_date, json_type(j, '$."Name"') AS k_name,
    json_type(j, '$."Close Approach Date"') AS k_cad,
    json_type(j, '$."Relative Velocity (km/s)"') AS k_vel,
    json_type(j, '$."Miss Distance (km)"') AS k_dist,
    json_type(j, '$."Is Potentially Hazardous"') AS k_haz,
    json_type(j, '$."Estimated Diameter (km)"') AS k_ed,
    json_type(j, '$."Estimated Diameter (km)".min') AS k_min,
    json_type(j, '$."Estimated Diameter (km)".max') AS k_max,
    json_type(j, '$.id') AS k_id
  FROM obj
), vals AS (
  SELECT *,
    CASE WHEN k_date = 'VARCHAR' THEN json_extract_string(j, '$."Date"') END AS date,
    CASE WHEN k_name = 'VARCHAR' THEN json_extract_string(j, '$."Name"') END AS name,
    CASE WHEN k_cad = 'VARCHAR' THEN json_extract_string(j, '$."Close Approach Date"') END AS close_approach_date,
    CASE WHEN k_vel = 'VARCHAR' THEN json_extract_string(j, '$."Relative Velocity (km/s)"') END AS vel_text,
    CASE WHEN k_dist = 'VARCHAR' THEN json_extract_string(j, '$."Miss Distance (km)"') END AS dist_text,
    CASE WHEN k_min IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract_string(j, '$."Estimated Diameter (km)".min') AS FLOAT) END AS estimated_diameter_min,
    CASE WHEN k_max IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract_string(j, '$."Estimated Diameter (km)".max') AS FLOAT) END AS estimated_diameter_max,
    CASE WHEN k_haz = 'BOOLEAN' THEN CAST(json_extract(j, '$."Is Potentially Hazardous"') AS BOOLEAN) END AS is_potentially_hazardous,
    CASE WHEN k_id = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS message_id
  FROM kinds
), checked AS (
  SELECT *,
    coalesce(regexp_full_match(vel_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(vel_text AS DOUBLE)), false) AS vel_ok,
    coalesce(regexp_full_match(dist_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(dist_text AS DOUBLE)), false) AS dist_ok,
    coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL, false) AS date_ok,
    coalesce(regexp_full_match(close_approach_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND TRY_CAST(close_approach_date AS DATE) IS NOT NULL, false) AS cad_ok
  FROM vals
), messages AS (
  SELECT topic, "partition", "offset", "timestamp", value, j IS NOT NULL AS is_object, message_id,
    CASE
      WHEN j IS NULL
        OR (k_date <> 'NULL' AND k_date <> 'VARCHAR') OR (k_name <> 'NULL' AND k_name <> 'VARCHAR')
        OR (k_cad <> 'NULL' AND k_cad <> 'VARCHAR') OR (k_vel <> 'NULL' AND k_vel <> 'VARCHAR')
        OR (k_dist <> 'NULL' AND k_dist <> 'VARCHAR') OR (k_haz <> 'NULL' AND k_haz <> 'BOOLEAN')
        OR (k_ed <> 'NULL' AND k_ed <> 'OBJECT')
        OR (k_min <> 'NULL' AND k_min NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'))
        OR (k_max <> 'NULL' AND k_max NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'))
        THEN 'malformed'
      WHEN coalesce(k_date, 'NULL') = 'NULL' OR coalesce(k_name, 'NULL') = 'NULL'
        OR coalesce(k_cad, 'NULL') = 'NULL' OR coalesce(k_vel, 'NULL') = 'NULL'
        OR coalesce(k_dist, 'NULL') = 'NULL' OR coalesce(k_haz, 'NULL') = 'NULL'
        OR coalesce(k_ed, 'NULL') = 'NULL' OR coalesce(k_min, 'NULL') = 'NULL'
        OR coalesce(k_max, 'NULL') = 'NULL'
        THEN 'missing_field'
      WHEN NOT vel_ok OR NOT dist_ok THEN 'bad_number'
      WHEN NOT date_ok OR NOT cad_ok THEN 'bad_date'
      ELSE 'valid' END AS reason,
    date, name, estimated_diameter_min, estimated_diameter_max, is_potentially_hazardous,
    close_approach_date,
    CASE WHEN vel_ok THEN CAST(vel_text AS FLOAT) END AS relative_velocity,
    CASE WHEN dist_ok THEN CAST(dist_text AS FLOAT) END AS miss_distance
  FROM checked
), distinct_messages AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages
), valid AS (
  SELECT * FROM distinct_messages WHERE reason = 'valid'
)
"""

STABLE_ID = r"""
concat_ws('-', substr(sha256(concat_ws('|', date, name, close_approach_date)), 1, 8),
  substr(sha256(concat_ws('|', date, name, close_approach_date)), 9, 4),
  substr(sha256(concat_ws('|', date, name, close_approach_date)), 13, 4),
  substr(sha256(concat_ws('|', date, name, close_approach_date)), 17, 4),
  substr(sha256(concat_ws('|', date, name, close_approach_date)), 21, 12))
"""

CONFORMED_MESSAGES_SQL = "WITH" + CHECKED_MESSAGES + """
SELECT topic, "partition", "offset", date, name, estimated_diameter_min, estimated_diameter_max,
       is_potentially_hazardous, close_approach_date, relative_velocity, miss_distance
FROM distinct_messages WHERE is_object
"""

REJECT_COUNTS_BY_PARTITION_SQL = "WITH" + CHECKED_MESSAGES + """
SELECT topic, "partition", reason, count(*) AS messages
FROM distinct_messages GROUP BY ALL
"""

DISTINCT_OBJECTS_BY_MONTH_SQL = "WITH" + CHECKED_MESSAGES + """
SELECT substr(date, 1, 7) AS month, count(DISTINCT name) AS distinct_objects, count(*) AS messages
FROM valid GROUP BY 1
"""

TOP_NAMES_BY_MESSAGES_SQL = "WITH" + CHECKED_MESSAGES + """
, counts AS (SELECT name, count(*) AS messages FROM distinct_messages WHERE name IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, name) AS INTEGER) AS rank, name, messages,
       messages / (SELECT count(*) FROM distinct_messages) AS share
FROM counts ORDER BY messages DESC, name LIMIT 20
"""

LATE_VALID_MESSAGES_SQL = "WITH" + CHECKED_MESSAGES + """
SELECT topic, "partition", "offset", date, name, "timestamp",
       CAST(date_diff('day', CAST(date AS DATE), CAST(timezone('UTC', "timestamp") AS DATE)) AS INTEGER) AS lateness_days
FROM valid
WHERE date_diff('day', CAST(date AS DATE), CAST(timezone('UTC', "timestamp") AS DATE)) > 8
"""

DATE_MISMATCHES_SQL = "WITH" + CHECKED_MESSAGES + """
SELECT topic, "partition", "offset", name, date, close_approach_date,
       CAST(date_diff('day', CAST(date AS DATE), CAST(close_approach_date AS DATE)) AS INTEGER) AS diff_days
FROM valid WHERE CAST(date AS DATE) <> CAST(close_approach_date AS DATE)
"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS distinct_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated_rows
FROM neo_messages GROUP BY ALL
"""

STORED_FORM_OF_VALID_MESSAGES_SQL = "WITH" + CHECKED_MESSAGES + """
SELECT """ + STABLE_ID + """ AS id, date, name, estimated_diameter_min, estimated_diameter_max,
       is_potentially_hazardous, close_approach_date, relative_velocity, miss_distance
FROM valid
"""

MESSAGE_ID_COLLISIONS_SQL = "WITH" + CHECKED_MESSAGES + """
SELECT message_id, count(*) AS messages, count(DISTINCT value) AS distinct_values
FROM distinct_messages WHERE message_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

# Unexpected top-level keys of JSON-object messages, with how many messages carry them.
UNEXPECTED_KEYS_SQL = "WITH" + CHECKED_MESSAGES + """
, keyed AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", unnest(json_keys(value_json)) AS key_name
  FROM (SELECT topic, "partition", "offset", "timestamp", CAST(decode(value) AS JSON) AS value_json
        FROM distinct_messages WHERE is_object))
SELECT key_name, count(*) AS messages, min("timestamp") AS first_seen FROM keyed
WHERE key_name NOT IN ('id', 'Date', 'Name', 'Estimated Diameter (km)', 'Is Potentially Hazardous',
                       'Close Approach Date', 'Relative Velocity (km/s)', 'Miss Distance (km)')
GROUP BY key_name
"""

# The flat eight-field parse of every landed row: exact key names, right JSON types, else null.
FLAT_SCHEMA_PARSE_SQL = """
WITH src AS (SELECT topic, "partition", "offset", try(decode(value)) AS txt FROM neo_messages),
obj AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                 THEN txt::JSON END AS j
  FROM src)
SELECT topic, "partition", "offset",
  CASE WHEN json_type(j, '$.date') = 'VARCHAR' THEN j ->> 'date' END AS date,
  CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j ->> 'name' END AS name,
  CASE WHEN json_type(j, '$.estimated_diameter_min') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
       THEN CAST(j ->> 'estimated_diameter_min' AS FLOAT) END AS estimated_diameter_min,
  CASE WHEN json_type(j, '$.estimated_diameter_max') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
       THEN CAST(j ->> 'estimated_diameter_max' AS FLOAT) END AS estimated_diameter_max,
  CASE WHEN json_type(j, '$.is_potentially_hazardous') = 'BOOLEAN'
       THEN CAST(j -> 'is_potentially_hazardous' AS BOOLEAN) END AS is_potentially_hazardous,
  CASE WHEN json_type(j, '$.close_approach_date') = 'VARCHAR'
       THEN j ->> 'close_approach_date' END AS close_approach_date,
  CASE WHEN json_type(j, '$.relative_velocity') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
       THEN CAST(j ->> 'relative_velocity' AS FLOAT) END AS relative_velocity,
  CASE WHEN json_type(j, '$.miss_distance') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
       THEN CAST(j ->> 'miss_distance' AS FLOAT) END AS miss_distance
FROM obj
"""
