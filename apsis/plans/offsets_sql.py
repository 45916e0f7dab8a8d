"""DuckDB SQL over the landed tables stating what the commit-log jobs return.

Each constant is an independent statement of one job's result, used by the
tests to check the Spark plan.
"""

# Per topic partition: log end, committed end of the record stream, lag, last commit.
CONSUMER_LAG_SQL = """
WITH ends AS (
  SELECT topic, "partition", max("offset") + 1 AS log_end
  FROM neo_messages GROUP BY topic, "partition"),
commits AS (
  SELECT topic, "partition", max(end_offset) AS committed, max(committed_at) AS last_commit_at
  FROM consumer_offsets WHERE checkpoint = 'neo_records_stream' GROUP BY topic, "partition")
SELECT e.topic, e."partition", e.log_end, coalesce(c.committed, 0) AS committed,
       e.log_end - coalesce(c.committed, 0) AS lag, c.last_commit_at
FROM ends e LEFT JOIN commits c USING (topic, "partition")
"""

# Per checkpoint and partition: commit count, range ends, gaps, overlaps, empty ranges.
COMMIT_LOG_CHECK_SQL = """
WITH ordered AS (
  SELECT *, lag(end_offset) OVER (PARTITION BY checkpoint, topic, "partition"
                                  ORDER BY start_offset, end_offset, batch_id) AS prev_end
  FROM consumer_offsets)
SELECT checkpoint, topic, "partition", count(*) AS commits, min(start_offset) AS first_start,
       max(end_offset) AS last_end,
       count(*) FILTER (WHERE start_offset > prev_end) AS gaps,
       count(*) FILTER (WHERE start_offset < prev_end) AS overlaps,
       count(*) FILTER (WHERE end_offset <= start_offset) AS empty_ranges
FROM ordered GROUP BY checkpoint, topic, "partition"
"""

# Every distinct message of the topic with the byte length of its value.
REPLAYED_MESSAGES_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp",
       CAST(octet_length(value) AS INTEGER) AS value_bytes
FROM neo_messages
"""
