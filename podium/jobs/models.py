"""Statistical jobs: the medal-probability model and resampling tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.jobs.current import current_inputs
from podium.plans import model, resampling
from podium.sources.catalog import Workspace

NAMESPACE = "podium"


def medal_win_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit on editions before 2016, score later ones; store the model and its quality."""
    ws = Workspace(spark, NAMESPACE)
    i = current_inputs(spark, source_dir)
    features = ws.save(model.medal_features(i.fact, i.hosts), "medal_features")
    fitted = model.fit_medal_model(features)
    fitted.write().save(ws.subfolder("medal_model"))
    scores = ws.save(model.score_entries(fitted, features), "medal_win_probability")
    ws.save(model.model_quality(scores, features), "medal_model_quality")
    return scores


def hosting_impact_bootstrap(spark: SparkSession, source_dir: str) -> DataFrame:
    i = current_inputs(spark, source_dir)
    return resampling.hosting_impact_bootstrap(i.fact, i.hosts)


def hosting_permutation_test(spark: SparkSession, source_dir: str) -> DataFrame:
    i = current_inputs(spark, source_dir)
    return resampling.hosting_permutation_test(i.fact, i.hosts)
