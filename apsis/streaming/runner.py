"""Running streaming queries to completion over what is available."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


PARTITIONS = "spark.sql.shuffle.partitions"


def run_available(writer: DataStreamWriter, checkpoint: str, state_partitions: int | None = None) -> StreamingQuery:
    """Process everything available now (in as many micro-batches as the
    source's limits allow), then stop.  Fails if the query failed.

    ``state_partitions`` is how many parts a new query's state has, by default
    the session's shuffle partitions.  Each part commits in every micro-batch.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    conf = SparkSession.active().conf
    before = conf.get(PARTITIONS)
    conf.set(PARTITIONS, state_partitions or before)
    try:
        query = writer.start()  # takes its own copy of the settings
    finally:
        conf.set(PARTITIONS, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def batch_sizes(query: StreamingQuery) -> list[int]:
    """Input rows of each micro-batch the query ran (from its progress reports)."""
    return [p["numInputRows"] for p in query.recentProgress if p.get("numInputRows")]
