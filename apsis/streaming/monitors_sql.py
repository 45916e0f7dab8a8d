"""Reference SQL (DuckDB dialect) for the final results of the stream jobs.

A stream over the whole topic must end where a batch query over it does;
these statements give that end state from the landed tables.
"""

from apsis.plans.messages_sql import CHECKED_MESSAGES, STABLE_ID

# Per record date: distinct valid messages, hazardous ones and distinct names.
DAILY_COUNTS_SQL = "WITH" + CHECKED_MESSAGES + """
SELECT date, count(*) AS messages, count(*) FILTER (WHERE is_potentially_hazardous)
       AS hazardous_messages, count(DISTINCT name) AS distinct_objects
FROM valid GROUP BY date
"""

# Valid messages of hazardous objects passing within 0.05 au.
CLOSE_APPROACH_ALERTS_SQL = "WITH" + CHECKED_MESSAGES + """
SELECT topic, "partition", "offset", "timestamp", date, name,
       CAST(miss_distance AS DOUBLE) AS miss_km, CAST(relative_velocity AS DOUBLE) AS velocity_kps
FROM valid WHERE is_potentially_hazardous AND CAST(miss_distance AS DOUBLE) < 7479893.5
"""

# Per name, the conformed fields of its latest published valid message.
LATEST_PER_NAME_SQL = "WITH" + CHECKED_MESSAGES + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY name
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM valid)
SELECT name, """ + STABLE_ID + """ AS id, date, estimated_diameter_min, estimated_diameter_max,
       is_potentially_hazardous, close_approach_date, relative_velocity, miss_distance,
       "timestamp" AS published_at
FROM ranked WHERE rn = 1
"""

# Messages and invalid messages per topic partition and publish hour.
HOURLY_PUBLISH_COUNTS_SQL = "WITH" + CHECKED_MESSAGES + """
SELECT topic, "partition", time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp")) AS window_start,
       time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp")) + INTERVAL 1 HOUR AS window_end,
       count(*) AS messages, count(*) FILTER (WHERE reason <> 'valid') AS invalid
FROM distinct_messages GROUP BY ALL
"""

# Valid messages at or after each partition's resume point, in stored form with their offsets.
RESUMED_RECORDS_SQL = "WITH" + CHECKED_MESSAGES + """
, points AS (
  SELECT topic, "partition", max(end_offset) AS resume_offset FROM consumer_offsets
  WHERE checkpoint = 'neo_records_stream' GROUP BY ALL)
SELECT v.topic, v."partition", v."offset", """ + STABLE_ID + """ AS id, date, name,
       estimated_diameter_min, estimated_diameter_max, is_potentially_hazardous,
       close_approach_date, relative_velocity, miss_distance
FROM valid v LEFT JOIN points p USING (topic, "partition")
WHERE v."offset" >= coalesce(p.resume_offset, 0)
"""

# Rejected messages per reason and publish hour.
REJECTS_PER_REASON_HOUR_SQL = "WITH" + CHECKED_MESSAGES + """
SELECT reason, time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp")) AS window_start,
       time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp")) + INTERVAL 1 HOUR AS window_end,
       count(*) AS messages
FROM distinct_messages WHERE reason <> 'valid' GROUP BY ALL
"""
