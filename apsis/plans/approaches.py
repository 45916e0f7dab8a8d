"""Reports over current approaches: one row per stored approach, latest values.

Each report starts from ``current_approaches`` (valid messages, copies
removed, latest message per natural key) and is a grouped aggregate, so the
per-key work is combined map-side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from apsis.operators.approaches import latest_per_key, size_band, top_k_per_group
from apsis.operators.messages import inspect_messages, valid_messages
from apsis.schemas import RECORD_FIELDS
from apsis.sources.tables import read_for_parsing, read_table

AU_KM = 149597870.7
LUNAR_DISTANCE_KM = 384400.0
# Miss distance below which a hazardous pass is a close call: 0.05 au, in km.
CLOSE_CALL_KM = 7479893.5


def current_approaches(spark: SparkSession, base: str) -> DataFrame:
    inspected = inspect_messages(read_for_parsing(spark, base, "neo_messages"))
    valid = valid_messages(inspected, "timestamp", *RECORD_FIELDS)
    return latest_per_key(valid)


def dedup_latest_messages(spark: SparkSession, base: str) -> DataFrame:
    """One record per approach across overlapping runs: the latest copy."""
    return current_approaches(spark, base)


def _dbl(name: str):
    return F.col(name).cast("double")


def _hazard_count():
    return F.count_if(F.col("is_potentially_hazardous"))


def daily_approach_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per record date: approaches, hazardous, closest miss, speed extremes."""
    cur = current_approaches(spark, base)
    return cur.groupBy("date").agg(
        F.count(F.lit(1)).alias("approaches"), _hazard_count().alias("hazardous"),
        F.min(_dbl("miss_distance")).alias("min_miss_km"),
        F.max(_dbl("relative_velocity")).alias("max_velocity_kps"),
        F.avg(_dbl("relative_velocity")).alias("mean_velocity_kps"))


def closest_approaches_top10_monthly(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` closest approaches of each close-approach month."""
    cur = current_approaches(spark, base).withColumn(
        "month", F.substring("close_approach_date", 1, 7))
    order = [F.col("miss_distance").asc(), F.col("name").asc(), F.col("date").asc()]
    top = top_k_per_group(cur, ["month"], order, k, salt_on=["name", "date"])
    return top.select("month", F.col("rank").cast("int").alias("rank"), "name", "date",
                      "close_approach_date", _dbl("miss_distance").alias("miss_km"),
                      _dbl("relative_velocity").alias("velocity_kps"),
                      F.col("is_potentially_hazardous").alias("hazardous"))


def hazardous_close_calls(spark: SparkSession, base: str) -> DataFrame:
    """Hazardous objects passing within 0.05 au."""
    cur = current_approaches(spark, base)
    close = cur.where(F.col("is_potentially_hazardous") & (F.col("miss_distance") < CLOSE_CALL_KM))
    return close.select("date", "name", "close_approach_date",
                        _dbl("miss_distance").alias("miss_km"),
                        (_dbl("miss_distance") / AU_KM).alias("miss_au"),
                        _dbl("relative_velocity").alias("velocity_kps"),
                        _dbl("estimated_diameter_max").alias("diameter_max_km"))


def size_band_hazard_rate(spark: SparkSession, base: str) -> DataFrame:
    """Hazardous share per size band of the estimated maximum diameter."""
    cur = current_approaches(spark, base).withColumn(
        "size_band", size_band(F.col("estimated_diameter_max")))
    return (cur.where(F.col("size_band").isNotNull()).groupBy("size_band")
            .agg(F.count(F.lit(1)).alias("approaches"), _hazard_count().alias("hazardous"),
                 F.count_distinct("name").alias("distinct_objects"))
            .select("size_band", "approaches", "hazardous",
                    (F.col("hazardous") / F.col("approaches")).alias("hazardous_share"),
                    "distinct_objects"))


def velocity_histogram(spark: SparkSession, base: str, width: float = 2.0) -> DataFrame:
    """Approaches per ``width`` km/s bucket of relative velocity."""
    cur = current_approaches(spark, base)
    bucket = (F.lit(width) * F.floor(_dbl("relative_velocity") / width)).cast("double")
    return (cur.groupBy(bucket.alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("approaches"), _hazard_count().alias("hazardous")))


def object_approach_history(spark: SparkSession, base: str) -> DataFrame:
    """Per object name: approach count, date span, closest pass, top speed."""
    cur = current_approaches(spark, base)
    return cur.groupBy("name").agg(
        F.count(F.lit(1)).alias("approaches"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"), F.min(_dbl("miss_distance")).alias("min_miss_km"),
        F.max(_dbl("relative_velocity")).alias("max_velocity_kps"),
        F.bool_or("is_potentially_hazardous").alias("ever_hazardous"))


def rolling_7day_hazard_counts(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """Per date: hazardous and all approaches over it and the six days before.

    Each date's counts are sent to the ``days`` dates whose window holds it
    and summed there: an aggregate, not an unpartitioned window.
    """
    cur = current_approaches(spark, base)
    per_day = cur.groupBy(F.to_date("date").alias("day")).agg(
        _hazard_count().alias("hazardous"), F.count(F.lit(1)).alias("approaches"))
    spread = per_day.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("shift"), "*")
    target = spread.select(F.date_add("day", F.col("shift")).alias("day"), "shift",
                           "hazardous", "approaches")
    rolled = target.groupBy("day").agg(
        F.sum(F.when(F.col("shift") == 0, F.col("hazardous"))).alias("day_hazardous"),
        F.count_if(F.col("shift") == 0).alias("_present"),
        F.sum("hazardous").alias("hazardous_7d"), F.sum("approaches").alias("approaches_7d"))
    return rolled.where(F.col("_present") > 0).select(
        F.date_format("day", "yyyy-MM-dd").alias("date"), "day_hazardous",
        "hazardous_7d", "approaches_7d")


def running_total(df: DataFrame, date_col: str, value_col: str, out_col: str) -> DataFrame:
    """Cumulative sum of ``value_col`` in date order, computed per month first.

    Rows are per date; each month is summed within its own window partition,
    and only the per-month totals (one row per month) are accumulated in
    order, so no single task holds all dates.
    """
    month = F.substring(date_col, 1, 7)
    with_month = df.withColumn("_month", month)
    within = Window.partitionBy("_month").orderBy(date_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    monthly = with_month.groupBy("_month").agg(F.sum(value_col).alias("_m_total"))
    before = Window.orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    offsets = monthly.select("_month", F.coalesce(F.sum("_m_total").over(before), F.lit(0))
                             .alias("_offset"))
    return (with_month.withColumn("_within", F.sum(value_col).over(within))
            .join(offsets, "_month")
            .withColumn(out_col, (F.col("_within") + F.col("_offset")).cast("bigint"))
            .drop("_month", "_within", "_offset"))


def new_objects_per_date(spark: SparkSession, base: str) -> DataFrame:
    """Names seen for the first time on each date, with the running total."""
    cur = current_approaches(spark, base)
    first_seen = cur.groupBy("name").agg(F.min("date").alias("date"))
    new = first_seen.groupBy("date").agg(F.count(F.lit(1)).alias("new_objects"))
    dates = cur.select("date").distinct()
    per_date = dates.join(new, "date", "left").select(
        "date", F.coalesce("new_objects", F.lit(0)).alias("new_objects"))
    return running_total(per_date, "date", "new_objects", "objects_to_date")


def monthly_hazard_cube(spark: SparkSession, base: str) -> DataFrame:
    """Approach counts over every subset of (month, hazard flag, size band)."""
    cur = current_approaches(spark, base).select(
        F.substring("date", 1, 7).alias("month"), "is_potentially_hazardous",
        size_band(F.col("estimated_diameter_max")).alias("size_band"), "miss_distance")
    cubed = cur.cube("month", "is_potentially_hazardous", "size_band").agg(
        F.count(F.lit(1)).alias("approaches"), F.min(_dbl("miss_distance")).alias("min_miss_km"),
        F.grouping_id().alias("_gid"))
    return cubed.select("month", "is_potentially_hazardous", "size_band",
                        F.bit_count("_gid").cast("int").alias("level"),
                        "approaches", "min_miss_km")


def velocity_outliers_zscore(spark: SparkSession, base: str, threshold: float = 2.5,
                             min_count: int = 3) -> DataFrame:
    """Approaches whose speed is more than ``threshold`` deviations from their date's mean.

    The per-date statistics are a small aggregate; adaptive execution turns
    the join back into a broadcast once it has measured that side.
    """
    cur = current_approaches(spark, base).withColumn("_v", _dbl("relative_velocity"))
    stats = cur.groupBy("date").agg(F.count(F.lit(1)).alias("_n"), F.avg("_v").alias("_mean"),
                                    F.stddev_pop("_v").alias("_sd"))
    stats = stats.where((F.col("_n") >= min_count) & (F.col("_sd") > 0))
    joined = cur.join(stats, "date")
    z = (F.col("_v") - F.col("_mean")) / F.col("_sd")
    return joined.where(F.abs(z) > threshold).select(
        "date", "name", "close_approach_date", F.col("_v").alias("velocity_kps"),
        z.alias("zscore"))


def miss_distance_lunar_bands(spark: SparkSession, base: str) -> DataFrame:
    """Approaches per month and band of miss distance in lunar distances."""
    cur = current_approaches(spark, base)
    lunar = _dbl("miss_distance") / LUNAR_DISTANCE_KM
    band = (F.when(lunar < 1, F.lit("inside_1")).when(lunar < 10, F.lit("1_to_10"))
            .when(lunar < 50, F.lit("10_to_50")).otherwise(F.lit("beyond_50")))
    return (cur.groupBy(F.substring("date", 1, 7).alias("month"), band.alias("band"))
            .agg(F.count(F.lit(1)).alias("approaches"), _hazard_count().alias("hazardous")))


def monthly_hazard_trend(spark: SparkSession, base: str) -> DataFrame:
    """Month-over-month change in hazardous approaches and closest miss."""
    cur = current_approaches(spark, base)
    monthly = cur.groupBy(F.substring("date", 1, 7).alias("month")).agg(
        _hazard_count().alias("hazardous"), F.count(F.lit(1)).alias("approaches"),
        F.min(_dbl("miss_distance")).alias("min_miss_km"))
    previous = monthly.select(
        F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
        .alias("month"), F.col("hazardous").alias("_prev"))
    first_month = monthly.select(F.min("month")).scalar()
    prev = F.when(F.col("month") == first_month, F.lit(None).cast("bigint")).otherwise(
        F.coalesce("_prev", F.lit(0)).cast("bigint"))
    return (monthly.join(previous, "month", "left")
            .select("month", "hazardous", "approaches", "min_miss_km",
                    prev.alias("prev_hazardous"),
                    (F.col("hazardous") - prev).alias("change")))


def approx_miss_distance_quantiles(spark: SparkSession, base: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile miss distance per month (rank error 1/accuracy)."""
    cur = current_approaches(spark, base)
    q = F.percentile_approx(_dbl("miss_distance"), [0.5, 0.9, 0.99], accuracy)
    return (cur.groupBy(F.substring("date", 1, 7).alias("month")).agg(q.alias("_q"))
            .select("month", F.col("_q")[0].alias("p50_km"), F.col("_q")[1].alias("p90_km"),
                    F.col("_q")[2].alias("p99_km")))


def _catalog_by_name(spark: SparkSession, base: str) -> DataFrame:
    """One catalog row per exact name: the one with the smallest neo_id."""
    catalog = read_table(spark, base, "neo_catalog")
    facts = F.struct("neo_id", "absolute_magnitude_h", "orbit_class", "is_sentry_object")
    return (catalog.groupBy("name").agg(F.min_by(facts, F.col("neo_id")).alias("_c"))
            .select("name", "_c.*"))


def _enriched(spark: SparkSession, base: str) -> DataFrame:
    cur = current_approaches(spark, base)
    classes = read_table(spark, base, "orbit_classes").select(
        F.col("orbit_class").alias("_code"), F.col("description").alias("orbit_description"))
    joined = cur.join(_catalog_by_name(spark, base), "name", "left")
    joined = joined.withColumn("orbit_class", F.upper(F.trim("orbit_class")))
    return joined.join(F.broadcast(classes), F.col("orbit_class") == F.col("_code"), "left")


def catalog_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Catalog facts (id, magnitude, orbit class) attached to each current approach.

    The orbit-class list is a fixed lookup of a handful of codes and is
    broadcast; the catalog is joined by name after reducing it to one row
    per name.
    """
    return _enriched(spark, base).select(
        "id", "date", "name", "neo_id", "absolute_magnitude_h", "orbit_class",
        "orbit_description", "is_sentry_object")


def orbit_class_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Approaches, distinct objects and hazardous share per orbit class."""
    enriched = _enriched(spark, base)
    klass = F.when(F.col("orbit_description").isNull(), F.lit("UNKNOWN")).otherwise(
        F.col("orbit_class"))
    return (enriched.groupBy(klass.alias("orbit_class"))
            .agg(F.count(F.lit(1)).alias("approaches"),
                 F.count_distinct("name").alias("distinct_objects"),
                 _hazard_count().alias("hazardous"))
            .select("orbit_class", "approaches", "distinct_objects", "hazardous",
                    (F.col("hazardous") / F.col("approaches")).alias("hazardous_share")))
