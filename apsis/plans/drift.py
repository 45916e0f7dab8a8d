"""How an object's passes change from one to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from apsis.operators.neighbours import with_previous
from apsis.plans.approaches import current_approaches
from apsis.session import job_dir


def successive_changes(approaches: DataFrame, folder: str) -> DataFrame:
    """One row per approach with an earlier one of the same name: the change since then."""
    values = ["name", "date", "close_approach_date", "miss_distance", "relative_velocity"]
    paired = with_previous(approaches.select(*values), ["name", "close_approach_date", "date"], "before", folder)
    later, earlier = F.try_to_date("close_approach_date", "yyyy-MM-dd"), F.try_to_date(
        "before.close_approach_date", "yyyy-MM-dd")

    def change(column: str):
        return F.col(column).cast("double") - F.col(f"before.{column}").cast("double")

    return paired.where(F.col("name") == F.col("before.name")).select(
        "name", "date", "close_approach_date", F.col("before.date").alias("prev_date"),
        F.col("before.close_approach_date").alias("prev_close_approach_date"),
        F.date_diff(later, earlier).alias("days_between"), change("miss_distance").alias("miss_change_km"),
        change("relative_velocity").alias("velocity_change_kps"))


def object_orbit_drift(spark: SparkSession, base: str) -> DataFrame:
    """Change of distance and velocity between successive approaches of each object."""
    return successive_changes(current_approaches(spark, base), job_dir(spark, "orbit-drift"))
