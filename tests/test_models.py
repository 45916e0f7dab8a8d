"""Fitted models: held-out accuracy of the classifier and completeness of the clusters."""

from __future__ import annotations

from pyspark.sql import functions as F

from apsis.plans import models
from apsis.plans.approaches import current_approaches
from tests.conftest import data_dir


def test_classifier_beats_chance_on_held_out_objects(spark, base):
    scored = models.hazard_classifier(spark, base)
    rows = scored.collect()
    assert rows
    accuracy = rows[0]["held_out_accuracy"]
    hits = sum(r["predicted_hazardous"] == r["is_potentially_hazardous"] for r in rows)
    assert abs(accuracy - hits / len(rows)) < 1e-12
    share = sum(r["is_potentially_hazardous"] for r in rows) / len(rows)
    # Within a small margin of always guessing the more common flag, and better than a coin.
    assert accuracy >= max(share, 1 - share) - 0.05 and accuracy > 0.5
    for r in rows:
        assert 0.0 <= r["hazard_probability"] <= 1.0
        assert r["predicted_hazardous"] == (r["hazard_probability"] > 0.5)


def test_every_approach_gets_one_cluster(spark, base):
    clusters = models.approach_clusters(spark, base, k=6)
    features = models.approach_features(current_approaches(spark, base))
    assert clusters.count() == features.count()
    assert clusters.select("id").distinct().count() == clusters.count()
    bounds = clusters.agg(F.min("cluster"), F.max("cluster")).first()
    assert bounds[0] >= 0 and bounds[1] < 6


def test_clusters_are_fitted_on_stored_features(spark):
    """Fitting reads its rows many times; the messages are checked once."""
    clusters = models.approach_clusters(spark, data_dir("sf0.001"))
    assert clusters.inputFiles() and not any("neo_messages" in file for file in clusters.inputFiles())
