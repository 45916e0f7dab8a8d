"""Reference SQL (DuckDB dialect) for the reports over current approaches.

``CURRENT`` extends the message checks of ``messages_sql`` with the
current approach per natural key (latest timestamp, then partition, then
offset), computed with a window instead of Spark's grouped max_by, so the
two paths are independent.
"""

from apsis.plans.messages_sql import CHECKED_MESSAGES, STABLE_ID

CURRENT = "WITH" + CHECKED_MESSAGES + r"""
, ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY date, name, close_approach_date
                       ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn,
    count(*) OVER (PARTITION BY date, name, close_approach_date) AS copies,
    min("timestamp") OVER (PARTITION BY date, name, close_approach_date) AS first_published,
    max("timestamp") OVER (PARTITION BY date, name, close_approach_date) AS last_published
  FROM valid
), cur AS (
  SELECT *, substr(date, 1, 7) AS month,
    CASE WHEN CAST(estimated_diameter_max AS DOUBLE) < 0.05 THEN 'small'
         WHEN CAST(estimated_diameter_max AS DOUBLE) < 0.14 THEN 'medium'
         WHEN CAST(estimated_diameter_max AS DOUBLE) < 1 THEN 'large'
         ELSE 'very_large' END AS size_band
  FROM ranked WHERE rn = 1
)
"""

# One row per natural key with its latest values and copy statistics.
LATEST_PER_APPROACH_SQL = CURRENT + """
SELECT """ + STABLE_ID + """ AS id, date, name, estimated_diameter_min, estimated_diameter_max,
       is_potentially_hazardous, close_approach_date, relative_velocity, miss_distance,
       copies, first_published, last_published
FROM cur
"""

# Per record date: approaches, hazardous, closest miss, fastest and mean speed.
DAILY_SUMMARY_SQL = CURRENT + """
SELECT date, count(*) AS approaches, count(*) FILTER (WHERE is_potentially_hazardous) AS hazardous,
       min(CAST(miss_distance AS DOUBLE)) AS min_miss_km,
       max(CAST(relative_velocity AS DOUBLE)) AS max_velocity_kps,
       avg(CAST(relative_velocity AS DOUBLE)) AS mean_velocity_kps
FROM cur GROUP BY date
"""

# The ten closest approaches of each close-approach month.
CLOSEST_TEN_PER_MONTH_SQL = CURRENT + """
SELECT * FROM (
  SELECT substr(close_approach_date, 1, 7) AS month,
         CAST(row_number() OVER (PARTITION BY substr(close_approach_date, 1, 7)
                                 ORDER BY miss_distance, name, date) AS INTEGER) AS rank,
         name, date, close_approach_date, CAST(miss_distance AS DOUBLE) AS miss_km,
         CAST(relative_velocity AS DOUBLE) AS velocity_kps, is_potentially_hazardous AS hazardous
  FROM cur) WHERE rank <= 10
"""

# Hazardous approaches passing within 0.05 au.
HAZARDOUS_CLOSE_CALLS_SQL = CURRENT + """
SELECT date, name, close_approach_date, CAST(miss_distance AS DOUBLE) AS miss_km,
       CAST(miss_distance AS DOUBLE) / 149597870.7 AS miss_au,
       CAST(relative_velocity AS DOUBLE) AS velocity_kps,
       CAST(estimated_diameter_max AS DOUBLE) AS diameter_max_km
FROM cur WHERE is_potentially_hazardous AND CAST(miss_distance AS DOUBLE) < 7479893.5
"""

# Hazardous share per size band.
SIZE_BAND_RATES_SQL = CURRENT + """
SELECT size_band, count(*) AS approaches,
       count(*) FILTER (WHERE is_potentially_hazardous) AS hazardous,
       count(*) FILTER (WHERE is_potentially_hazardous) / count(*) AS hazardous_share,
       count(DISTINCT name) AS distinct_objects
FROM cur GROUP BY size_band
"""

# Approaches per 2 km/s speed bucket.
VELOCITY_BUCKETS_SQL = CURRENT + """
SELECT 2 * floor(CAST(relative_velocity AS DOUBLE) / 2) AS bucket_start, count(*) AS approaches,
       count(*) FILTER (WHERE is_potentially_hazardous) AS hazardous
FROM cur GROUP BY 1
"""

# Per object name: approach count, date span, closest pass, fastest speed, hazard.
APPROACH_HISTORY_PER_NAME_SQL = CURRENT + """
SELECT name, count(*) AS approaches, min(date) AS first_date, max(date) AS last_date,
       min(CAST(miss_distance AS DOUBLE)) AS min_miss_km,
       max(CAST(relative_velocity AS DOUBLE)) AS max_velocity_kps,
       bool_or(is_potentially_hazardous) AS ever_hazardous
FROM cur GROUP BY name
"""

# Hazardous and all approaches over each date and the six calendar days before it.
ROLLING_WEEK_COUNTS_SQL = CURRENT + """
, per_day AS (
  SELECT CAST(date AS DATE) AS d, date, count(*) AS n,
         count(*) FILTER (WHERE is_potentially_hazardous) AS h
  FROM cur GROUP BY date)
SELECT date, h AS day_hazardous,
       sum(h) OVER w AS hazardous_7d, sum(n) OVER w AS approaches_7d
FROM per_day
WINDOW w AS (ORDER BY d RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

# Names seen for the first time on each date, with the running total.
FIRST_SEEN_PER_DATE_SQL = CURRENT + """
, firsts AS (SELECT name, min(date) AS first_date FROM cur GROUP BY name),
dates AS (SELECT DISTINCT date FROM cur),
news AS (SELECT d.date, count(f.name) AS new_objects
         FROM dates d LEFT JOIN firsts f ON f.first_date = d.date GROUP BY d.date)
SELECT date, new_objects, sum(new_objects) OVER (ORDER BY date) AS objects_to_date FROM news
"""

# Counts and closest miss over every grouping set of month, hazard flag and size band.
HAZARD_CUBE_SQL = CURRENT + """
SELECT month, is_potentially_hazardous, size_band,
       CAST(grouping(month) + grouping(is_potentially_hazardous) + grouping(size_band) AS INTEGER)
         AS level,
       count(*) AS approaches, min(CAST(miss_distance AS DOUBLE)) AS min_miss_km
FROM cur GROUP BY CUBE (month, is_potentially_hazardous, size_band)
"""

# Approaches whose speed is more than 2.5 standard deviations from their date's mean.
SPEED_OUTLIERS_SQL = CURRENT + """
, stats AS (
  SELECT date, avg(CAST(relative_velocity AS DOUBLE)) AS mu,
         stddev_pop(CAST(relative_velocity AS DOUBLE)) AS sd
  FROM cur GROUP BY date HAVING count(*) >= 3)
SELECT c.date, c.name, c.close_approach_date, CAST(c.relative_velocity AS DOUBLE) AS velocity_kps,
       (CAST(c.relative_velocity AS DOUBLE) - s.mu) / s.sd AS zscore
FROM cur c JOIN stats s USING (date)
WHERE s.sd > 0 AND abs(CAST(c.relative_velocity AS DOUBLE) - s.mu) / s.sd > 2.5
"""

# Approaches per month and miss-distance band in lunar distances.
LUNAR_BANDS_SQL = CURRENT + """
SELECT month,
       CASE WHEN CAST(miss_distance AS DOUBLE) / 384400 < 1 THEN 'inside_1'
            WHEN CAST(miss_distance AS DOUBLE) / 384400 < 10 THEN '1_to_10'
            WHEN CAST(miss_distance AS DOUBLE) / 384400 < 50 THEN '10_to_50'
            ELSE 'beyond_50' END AS band,
       count(*) AS approaches, count(*) FILTER (WHERE is_potentially_hazardous) AS hazardous
FROM cur GROUP BY ALL
"""

# Month-over-month change in hazardous approaches.
MONTHLY_TREND_SQL = CURRENT + """
, months AS (
  SELECT month, count(*) FILTER (WHERE is_potentially_hazardous) AS hazardous,
         count(*) AS approaches, min(CAST(miss_distance AS DOUBLE)) AS min_miss_km
  FROM cur GROUP BY month),
prev AS (
  SELECT m.*, p.hazardous AS prev_h,
         m.month = (SELECT min(month) FROM months) AS earliest
  FROM months m LEFT JOIN months p
    ON p.month = strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m'))
SELECT month, hazardous, approaches, min_miss_km,
       CASE WHEN earliest THEN NULL ELSE coalesce(prev_h, 0) END AS prev_hazardous,
       CASE WHEN earliest THEN NULL ELSE hazardous - coalesce(prev_h, 0) END AS change
FROM prev
"""

# Current approaches with catalog facts matched on exact name.
ENRICHED_APPROACHES_SQL = CURRENT + """
, cat AS (SELECT DISTINCT ON (name) * FROM neo_catalog ORDER BY name, neo_id)
SELECT """ + STABLE_ID.replace("date, name", "cur.date, cur.name") + """ AS id,
       cur.date, cur.name, cat.neo_id, cat.absolute_magnitude_h,
       upper(trim(cat.orbit_class)) AS orbit_class, oc.description AS orbit_description,
       cat.is_sentry_object
FROM cur LEFT JOIN cat ON cat.name = cur.name
LEFT JOIN orbit_classes oc ON oc.orbit_class = upper(trim(cat.orbit_class))
"""

# Approaches, objects and hazardous share per orbit class.
ORBIT_CLASS_SHARES_SQL = CURRENT + """
, cat AS (SELECT DISTINCT ON (name) * FROM neo_catalog ORDER BY name, neo_id),
e AS (
  SELECT cur.name, cur.is_potentially_hazardous,
         CASE WHEN oc.orbit_class IS NULL THEN 'UNKNOWN' ELSE oc.orbit_class END AS orbit_class
  FROM cur LEFT JOIN cat ON cat.name = cur.name
  LEFT JOIN orbit_classes oc ON oc.orbit_class = upper(trim(cat.orbit_class)))
SELECT orbit_class, count(*) AS approaches, count(DISTINCT name) AS distinct_objects,
       count(*) FILTER (WHERE is_potentially_hazardous) AS hazardous,
       count(*) FILTER (WHERE is_potentially_hazardous) / count(*) AS hazardous_share
FROM e GROUP BY orbit_class
"""
