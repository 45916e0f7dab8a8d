"""Which names and object ids refer to the same object.

The catalog links each ``neo_id`` to its current name; every fetched feed
object links its ``id`` text to the name it was published under.  Names and
ids are the nodes of one graph, and each connected component is one object,
however long the chain of renames and spellings that joins it.  Node texts
are numbered once (deterministically, so a recomputed task gets the same
numbers) and written to the checkpoint folder; the components are then found
on compact numeric edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from apsis.operators.components import connected_components
from apsis.operators.feed import feed_objects
from apsis.plans.approaches import current_approaches
from apsis.session import job_dir
from apsis.sinks.files import write_parquet
from apsis.sources.tables import read_for_parsing, read_table


def _numbered(nodes: DataFrame) -> DataFrame:
    """Give each distinct (kind, text) node a unique, reproducible number."""
    distinct = nodes.distinct()
    ordered = distinct.repartition("kind", "text").sortWithinPartitions("kind", "text")
    return ordered.withColumn("node", F.monotonically_increasing_id()).checkpoint()


def identity_groups(links: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """One row per name: the object key of its group and how many names the group has.

    ``links`` holds (id_text, name) pairs; ``catalog_ids`` the catalog's
    (id_text, neo_id).  The key is the smallest catalog id in the group, or,
    with none, the smallest id text of the group read as a number.
    """
    ends = (links.select(F.lit("i").alias("kind"), F.col("id_text").alias("text"))
            .unionByName(links.select(F.lit("n").alias("kind"), F.col("name").alias("text"))))
    nodes = _numbered(ends)
    ids = nodes.where(F.col("kind") == "i").select(F.col("text").alias("id_text"),
                                                   F.col("node").alias("u"))
    names = nodes.where(F.col("kind") == "n").select(F.col("text").alias("name"),
                                                     F.col("node").alias("v"))
    edges = links.join(ids, "id_text").join(names, "name").select("u", "v")
    groups = connected_components(edges).withColumnRenamed("node", "node_id")
    facts = (nodes.join(groups, nodes["node"] == groups["node_id"])
             .join(catalog_ids.withColumnRenamed("id_text", "text").withColumn("kind", F.lit("i")),
                   ["kind", "text"], "left"))
    per_group = facts.groupBy("component").agg(
        F.min("neo_id").alias("catalog_key"),
        F.min(F.when(F.col("kind") == "i", F.expr("try_cast(text AS BIGINT)"))).alias("id_key"),
        F.count_if(F.col("kind") == "n").alias("names_in_group"))
    return (facts.where(F.col("kind") == "n").select(F.col("text").alias("name"), "component")
            .join(per_group, "component")
            .select("name", F.coalesce("catalog_key", "id_key").alias("object_key"),
                    F.col("names_in_group").cast("bigint").alias("names_in_group")))


def object_identity_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Group every catalog name, feed name and object id that denote one object."""
    catalog = read_table(spark, base, "neo_catalog").select(
        F.col("neo_id").cast("string").alias("id_text"), "name", "neo_id")
    objects = feed_objects(read_for_parsing(spark, base, "feed_responses"))
    fetched = objects.where(F.col("object_id").isNotNull() & F.col("name").isNotNull()).select(
        F.col("object_id").alias("id_text"), "name")
    links = catalog.select("id_text", "name").unionByName(fetched).distinct()
    return identity_groups(links, catalog.select("id_text", "neo_id"))


def describe_objects(groups: DataFrame, catalog: DataFrame, approaches: DataFrame) -> DataFrame:
    """One row per object key of ``groups`` (name, object_key): its names, catalog entry and approaches.

    Passes are counted per (object, date, close-approach date), so those listed under
    several names of an object count once, and a busy object is spread over its dates.
    """
    named = groups.where(F.col("object_key").isNotNull()).select("name", "object_key")
    passes = (approaches.join(named, "name").groupBy("object_key", "date", "close_approach_date")
              .agg(F.min("miss_distance").alias("miss_km"), F.max("is_potentially_hazardous").alias("hazardous"))
              .groupBy("object_key")
              .agg(F.count("*").alias("approaches"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                   F.min("miss_km").cast("double").alias("min_miss_km"), F.max("hazardous").alias("seen_hazardous")))
    known = named.join(catalog.select("name", "neo_id", "is_potentially_hazardous"), "name", "left")
    objects = known.groupBy("object_key").agg(
        F.array_sort(F.collect_set("name")).alias("names"),
        F.min(F.when(F.col("neo_id") == F.col("object_key"), F.col("name"))).alias("catalog_name"),
        F.max("is_potentially_hazardous").alias("listed_hazardous"))
    return objects.join(passes, "object_key", "left").select(
        "object_key", F.coalesce("catalog_name", F.get("names", F.lit(0))).alias("name"), "names",
        F.coalesce("approaches", F.lit(0)).cast("bigint").alias("approaches"), "first_date", "last_date", "min_miss_km",
        (F.coalesce("seen_hazardous", F.lit(False)) | F.coalesce("listed_hazardous", F.lit(False))).alias("hazardous"))


def object_master(spark: SparkSession, base: str) -> DataFrame:
    """The object table: every real object once, whatever names it goes by."""
    out = job_dir(spark, "objects")
    groups = write_parquet(object_identity_resolution(spark, base), f"{out}/groups")
    return write_parquet(describe_objects(groups, read_table(spark, base, "neo_catalog"),
                                          current_approaches(spark, base)), f"{out}/objects")
