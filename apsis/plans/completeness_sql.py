"""Reference SQL (DuckDB dialect) for the stages that approaches reach."""

from apsis.plans.feed_sql import FEED_OBJECTS
from apsis.plans.fetches_sql import BOTH_KINDS_OF_FETCHES, FIRST_FETCHES
from apsis.plans.messages_sql import CHECKED_MESSAGES

# Per date: keys fetched, published, consumed and stored, and those missing at the next stage.
STAGE_COUNTS_BY_DATE_SQL = FEED_OBJECTS.replace(FIRST_FETCHES, BOTH_KINDS_OF_FETCHES) + "," + CHECKED_MESSAGES + """
, fetched AS (SELECT DISTINCT date, name, close_approach_date FROM checked_objects WHERE is_valid),
published AS (SELECT DISTINCT date, name, close_approach_date FROM valid),
points AS (SELECT topic, "partition", max(end_offset) AS point FROM consumer_offsets
           WHERE checkpoint = 'neo_records_stream' GROUP BY ALL),
consumed AS (SELECT DISTINCT date, name, close_approach_date FROM valid JOIN points USING (topic, "partition")
             WHERE "offset" < point),
stored AS (SELECT DISTINCT date, name, close_approach_date FROM neo_records
           WHERE date IS NOT NULL AND name IS NOT NULL AND close_approach_date IS NOT NULL),
tallied AS (
  SELECT date, 'fetched' AS what FROM fetched UNION ALL SELECT date, 'published' FROM published
  UNION ALL SELECT date, 'consumed' FROM consumed UNION ALL SELECT date, 'stored' FROM stored
  UNION ALL SELECT date, 'unpublished' FROM (SELECT * FROM fetched EXCEPT SELECT * FROM published)
  UNION ALL SELECT date, 'unstored' FROM (SELECT * FROM consumed EXCEPT SELECT * FROM stored))
SELECT date, count(*) FILTER (what = 'fetched'), count(*) FILTER (what = 'published'),
       count(*) FILTER (what = 'consumed'), count(*) FILTER (what = 'stored'),
       count(*) FILTER (what = 'unpublished'), count(*) FILTER (what = 'unstored')
FROM tallied GROUP BY date
"""
