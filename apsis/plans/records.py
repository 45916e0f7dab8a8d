"""Jobs over the stored record table (``neo_records``) and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from apsis.functions.ids import stable_id
from apsis.operators.messages import inspect_messages
from apsis.schemas import MEASURES, NATURAL_KEY, RECORD_COLUMNS, RECORD_FIELDS, VALID
from apsis.session import job_dir
from apsis.sinks.files import write_parquet
from apsis.sinks.topic import encode_records, write_topic
from apsis.sinks.store import RecordStore
from apsis.sources.tables import read_for_parsing, read_table
from apsis.plans.approaches import current_approaches


def _records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "neo_records")


def _key_present():
    return F.col("date").isNotNull() & F.col("name").isNotNull() & F.col("close_approach_date").isNotNull()


def stable_record_ids(spark: SparkSession, base: str) -> DataFrame:
    """Each stored row's id next to the stable id of its natural key."""
    return _records(spark, base).select(
        "id", stable_id(*[F.col(c) for c in NATURAL_KEY]).alias("stable_id"))


def encode_records_as_messages(spark: SparkSession, base: str) -> DataFrame:
    """Publish stored records back to the topic folder as producer-shaped JSON."""
    records = _records(spark, base).where(_key_present())
    messages = encode_records(records)
    written = write_topic(messages, job_dir(spark, "topic-replay"),
                          topic="neo.close_approaches.replay")
    return written.select("record_id", "value")


def record_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per column of the stored table, in one pass."""
    records = _records(spark, base)
    floats = {f.name for f in records.schema.fields if f.dataType.typeName() in ("float", "double")}
    non_id = [c for c in records.columns if c != "id"]
    aggs = [F.count(F.lit(1)).alias("_rows"),
            F.count_if(~F.greatest(*[F.col(c).isNotNull() for c in non_id])).alias("_all_null")]
    for c in records.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias("_n_" + c))
        aggs.append((F.count_if(F.isnan(c)) if c in floats else F.lit(0).cast("bigint"))
                    .alias("_nan_" + c))
    one = records.agg(*aggs)
    stack = ", ".join(f"'{c}', `_n_{c}`, `_nan_{c}`" for c in records.columns)
    return one.selectExpr(f"stack({len(records.columns)}, {stack}) as (column_name, nulls, nan_values)",
                          "_rows as rows", "_all_null as all_null_rows").select(
        "column_name", "rows", F.col("nulls").cast("bigint").alias("nulls"),
        F.col("nan_values").cast("bigint").alias("nan_values"), "all_null_rows")


def duplicate_key_report(spark: SparkSession, base: str) -> DataFrame:
    """Natural keys stored more than once, and whether the copies disagree."""
    records = _records(spark, base).where(_key_present())
    versions = F.struct(*MEASURES)
    return (records.groupBy(*NATURAL_KEY)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("id").alias("distinct_ids"),
                 F.count_distinct(versions).alias("value_versions"))
            .where(F.col("copies") >= 2))


def diameter_sanity_check(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows whose size estimates are missing, non-positive or inverted."""
    records = _records(spark, base)
    lo, hi = F.col("estimated_diameter_min"), F.col("estimated_diameter_max")
    problem = (F.when(lo.isNull() | hi.isNull() | F.isnan(lo) | F.isnan(hi), F.lit("missing"))
               .when((lo <= 0) | (hi <= 0), F.lit("non_positive"))
               .when(lo > hi, F.lit("inverted")))
    return (records.select("id", "name", "estimated_diameter_min", "estimated_diameter_max",
                           problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def cleaned_records(records: DataFrame) -> DataFrame:
    """One row per natural key under its stable id, with the number of copies."""
    kept = records.where(_key_present())
    return (kept.groupBy(*NATURAL_KEY)
            .agg(*[F.any_value(c).alias(c) for c in MEASURES], F.count(F.lit(1)).alias("copies"))
            .select(stable_id(*[F.col(c) for c in NATURAL_KEY]).alias("id"), *RECORD_FIELDS,
                    "copies"))


def dedup_stored_records(spark: SparkSession, base: str) -> DataFrame:
    """Write the cleaned stored table: one row per approach with its copies."""
    return write_parquet(cleaned_records(_records(spark, base)), job_dir(spark, "records-clean"),
                         mode="overwrite")


def _catalog_names(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "neo_catalog").select("name").distinct()


def orphan_record_names(spark: SparkSession, base: str) -> DataFrame:
    """Stored names the catalog does not know, exactly or after trimming."""
    per_name = (_records(spark, base).where(F.col("name").isNotNull())
                .groupBy("name").agg(F.count(F.lit(1)).alias("rows")))
    known = _catalog_names(spark, base)
    orphans = per_name.join(known, "name", "left_anti")
    trimmed = F.regexp_replace("name", r"^\s+|\s+$", "")
    hits = known.select(F.col("name").alias("_trimmed"), F.lit(True).alias("_hit"))
    return (orphans.withColumn("_trimmed", trimmed).join(hits, "_trimmed", "left")
            .select("name", "rows", F.coalesce("_hit", F.lit(False)).alias("trimmed_match")))


def hazard_flag_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Stored approaches whose hazard flag contradicts the catalog's."""
    records = _records(spark, base).where(F.col("is_potentially_hazardous").isNotNull())
    catalog = read_table(spark, base, "neo_catalog").select(
        "name", "neo_id", F.col("is_potentially_hazardous").alias("catalog_flag"))
    joined = records.join(catalog, "name")
    return joined.where(F.col("is_potentially_hazardous") != F.col("catalog_flag")).select(
        "id", "name", F.col("is_potentially_hazardous").alias("record_flag"), "catalog_flag",
        "neo_id")


def _valid_keys(spark: SparkSession, base: str) -> DataFrame:
    inspected = inspect_messages(read_for_parsing(spark, base, "neo_messages"))
    return inspected.where(F.col("reason") == VALID).select(*NATURAL_KEY)


def reconcile_topic_vs_table(spark: SparkSession, base: str) -> DataFrame:
    """Natural keys present on only one side: the topic or the stored table.

    Both sides are tagged and grouped once: no join, one shuffle of keys.
    """
    topic = _valid_keys(spark, base).select(*NATURAL_KEY, F.lit(1).alias("_t"), F.lit(0).alias("_s"))
    table = (_records(spark, base).where(_key_present())
             .select(*NATURAL_KEY, F.lit(0).alias("_t"), F.lit(1).alias("_s")))
    sides = topic.unionByName(table).groupBy(*NATURAL_KEY).agg(
        F.max("_t").alias("_t"), F.max("_s").alias("_s"))
    return sides.where(F.col("_t") + F.col("_s") == 1).select(
        *NATURAL_KEY, F.when(F.col("_t") == 1, F.lit("topic_only")).otherwise(F.lit("table_only"))
        .alias("side"))


def unseen_catalog_objects(spark: SparkSession, base: str) -> DataFrame:
    """Catalog objects named by no valid message."""
    seen = _valid_keys(spark, base).select("name").distinct()
    catalog = read_table(spark, base, "neo_catalog").select("neo_id", "name",
                                                            "is_potentially_hazardous")
    return catalog.join(seen, "name", "left_anti").select("neo_id", "name",
                                                          "is_potentially_hazardous")


def merged_records(records: DataFrame, current: DataFrame) -> DataFrame:
    """The stored table after upserting ``current`` approaches by natural key.

    Rows with a partial key, or a key no current approach has, stay as they
    are (id included); every current approach replaces all stored rows of its
    key.  A left anti join on the key keeps the first group, so a key stored
    many times is matched without pairing its rows with anything.
    """
    kept = records.join(current.select(*NATURAL_KEY), NATURAL_KEY, "left_anti")
    return kept.select(*RECORD_COLUMNS).unionByName(current.select(*RECORD_COLUMNS))


def merge_messages_into_records(spark: SparkSession, base: str) -> DataFrame:
    """Upsert all valid topic messages into a copy of the stored table.

    The store keeps versioned snapshots: the merge writes the next version,
    and running it again with the same input writes identical content.
    """
    store = RecordStore(job_dir(spark, "records-merge"))
    store.ensure()
    store.replace(_records(spark, base).select(*RECORD_COLUMNS))
    store.replace(merged_records(store.read(), current_approaches(spark, base)))
    return store.read()
