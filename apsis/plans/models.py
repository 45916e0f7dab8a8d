"""Models over approaches and the catalog, fitted with Spark aggregates and MLlib."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from apsis.plans.approaches import current_approaches
from apsis.session import job_dir
from apsis.sinks.files import write_parquet
from apsis.sources.tables import read_table


def least_squares_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least-squares fit of y on x in one aggregate pass.

    Sums are combined map-side; centred second moments come from the sums,
    so no second pass over the data is needed.
    """
    s = df.agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
               F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"))
    slope = F.col("cxy") / F.col("vx")
    return s.select(slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"),
                    "n", (F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"))


def diameter_magnitude_fit(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line of log10 maximum diameter on absolute magnitude."""
    catalog = read_table(spark, base, "neo_catalog").where(
        F.col("absolute_magnitude_h").isNotNull() & F.col("diameter_km_max").isNotNull()
        & (F.col("diameter_km_max") > 0))
    points = catalog.select(F.col("absolute_magnitude_h").alias("x"),
                            F.log10("diameter_km_max").alias("y"))
    return least_squares_line(points, "x", "y")


FEATURES = ["log_diameter", "velocity", "log_miss"]


def approach_features(approaches: DataFrame) -> DataFrame:
    """Log size, speed and log miss distance of each approach (finite rows only)."""
    feats = approaches.select(
        "id", "date", "name", "is_potentially_hazardous",
        F.log10(F.col("estimated_diameter_max").cast("double")).alias("log_diameter"),
        F.col("relative_velocity").cast("double").alias("velocity"),
        F.log10(F.col("miss_distance").cast("double")).alias("log_miss"))
    finite = F.lit(True)
    for c in FEATURES:
        finite = finite & F.col(c).isNotNull() & ~F.isnan(c)
    return feats.where(finite)


def stored_features(spark: SparkSession, base: str) -> DataFrame:
    """Features of all current approaches, written once: fitting reads them many times."""
    return write_parquet(approach_features(current_approaches(spark, base)), job_dir(spark, "features"))


def hazard_classifier(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Gradient-boosted trees predicting the hazard flag from size, speed and miss distance.

    The flag follows size thresholds rather than a linear trend, so trees
    fit it where a linear model cannot; they need no feature scaling.

    Besides the approach's own log size, speed and log miss distance, the
    catalog's absolute magnitude of the object (matched on exact name, the
    smallest neo_id when several rows share it) is a second size measure;
    objects the catalog lacks get the training mean.  Objects, not
    approaches, are split into training and held-out sets (by a hash of the
    name), so an object's repeated passes never sit on both sides.  Returns
    the held-out approaches with their predicted probability and label, plus
    the held-out accuracy on every row.
    """
    catalog = (read_table(spark, base, "neo_catalog").groupBy("name")
               .agg(F.min_by("absolute_magnitude_h", "neo_id").alias("absolute_magnitude")))
    feats = (stored_features(spark, base)
             .join(catalog, "name", "left")
             .withColumn("label", F.col("is_potentially_hazardous").cast("double")))
    held_out = F.pmod(F.xxhash64(F.lit(seed), "name"), F.lit(5)) == 0
    train, test = feats.where(~held_out), feats.where(held_out)
    pipeline = Pipeline(stages=[
        Imputer(inputCols=["absolute_magnitude"], outputCols=["absolute_magnitude_filled"]),
        VectorAssembler(inputCols=FEATURES + ["absolute_magnitude_filled"], outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4,
                      seed=seed)])
    model = pipeline.fit(train)
    scored = model.transform(test).select(
        "id", "date", "name", "is_potentially_hazardous",
        vector_to_array("probability")[1].alias("hazard_probability"),
        (F.col("prediction") == 1.0).alias("predicted_hazardous"))
    accuracy = scored.select(F.avg((F.col("predicted_hazardous")
                                    == F.col("is_potentially_hazardous")).cast("double"))).scalar()
    return scored.withColumn("held_out_accuracy", F.lit(accuracy).cast("double"))


def approach_clusters(spark: SparkSession, base: str, k: int = 6, seed: int = 42) -> DataFrame:
    """k-means families of approaches over standardised log size, speed, log miss."""
    feats = stored_features(spark, base)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed)])
    model = pipeline.fit(feats)
    return model.transform(feats).select("id", "date", "name", *FEATURES,
                                         F.col("cluster").cast("int").alias("cluster"))
