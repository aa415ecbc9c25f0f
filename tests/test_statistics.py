"""Resampling tests and the medal model, checked against brute force and
held-out accuracy, since no SQL states their results exactly."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from podium.jobs import models
from podium.plans import model, resampling
from podium.plans.inputs import StudyInputs

COUNTRIES = ("A", "B", "C", "D")
EDITIONS = ("2000 Summer", "2004 Summer", "2008 Summer", "2012 Summer")


def _entries_and_medals(ci: int, gi: int) -> tuple[int, int]:
    """Made-up counts for country ``ci`` in edition ``gi``; the host (ci == gi)
    gets one extra medal."""
    entries = 4 + (ci * 7 + gi * 3) % 5
    medals = (ci + 2 * gi) % 3 + (1 if ci == gi else 0)
    return entries, medals


@pytest.fixture(scope="module")
def permutation_inputs(spark):
    rows = []
    for ci, c in enumerate(COUNTRIES):
        for gi, g in enumerate(EDITIONS):
            entries, medals = _entries_and_medals(ci, gi)
            rows += [(c, g, "Gold" if k < medals else None) for k in range(entries)]
    # A row without a country counts in neither arm.
    rows.append((None, EDITIONS[0], "Gold"))
    fact = spark.createDataFrame(rows, "region string, games string, medal string")
    hosts = spark.createDataFrame(list(zip(EDITIONS, COUNTRIES)), "game string, host_country string")
    return fact, hosts


def _diff(labels: tuple[str, ...]) -> float:
    """Home minus away medal rate when edition gi is hosted by labels[gi]."""
    he = hm = te = tm = 0
    for ci, c in enumerate(COUNTRIES):
        for gi in range(len(EDITIONS)):
            entries, medals = _entries_and_medals(ci, gi)
            te, tm = te + entries, tm + medals
            if labels[gi] == c:
                he, hm = he + entries, hm + medals
    return hm / he - (tm - hm) / (te - he)


def test_permutation_test_matches_exact_enumeration(permutation_inputs):
    fact, hosts = permutation_inputs
    got = resampling.hosting_permutation_test(fact, hosts).collect()[0]
    observed = _diff(COUNTRIES)
    assert got["observed_diff"] == pytest.approx(observed)
    assert got["home_rate"] - got["away_rate"] == pytest.approx(observed)
    assert got["permutations"] == resampling.REPLICATES
    # Every ordering of the four host labels is equally likely, so the
    # sampled p-value estimates the exact share of orderings at least as
    # extreme; 1000 draws keep the sampling error near 0.016.
    perms = list(itertools.permutations(COUNTRIES))
    exact = sum(_diff(p) >= observed - 1e-12 for p in perms) / len(perms)
    assert abs(got["p_value"] - exact) < 0.06


def test_permutation_test_is_repeatable(permutation_inputs):
    fact, hosts = permutation_inputs
    first = resampling.hosting_permutation_test(fact, hosts).collect()
    again = resampling.hosting_permutation_test(fact.repartition(3), hosts).collect()
    assert first == again


def test_bootstrap_interval_matches_normal_theory(spark):
    # Made-up values: 400 units spread evenly with a known mean and spread.
    n = 400
    values = [(i, 10.0 + 2.0 * math.sqrt(3) * (2 * ((i * 0.6180339887) % 1.0) - 1)) for i in range(n)]
    df = spark.createDataFrame(values, "unit long, v double")
    mean = sum(v for _, v in values) / n
    sd = math.sqrt(sum((v - mean) ** 2 for _, v in values) / (n - 1))
    got = resampling.bootstrap_mean(df, "v", "unit").collect()[0]
    assert got["mean_impact"] == pytest.approx(mean)
    assert got["units"] == n and got["replicates"] == resampling.REPLICATES
    half = 1.959964 * sd / math.sqrt(n)
    assert got["ci_low"] == pytest.approx(mean - half, abs=0.25 * half)
    assert got["ci_high"] == pytest.approx(mean + half, abs=0.25 * half)


def test_bootstrap_skips_missing_values(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 3.0)], "unit long, v double")
    got = resampling.bootstrap_mean(df, "v", "unit", replicates=50).collect()[0]
    assert got["mean_impact"] == pytest.approx(2.0)
    assert got["units"] == 2
    assert 1.0 <= got["ci_low"] <= got["ci_high"] <= 3.0


def test_medal_model_beats_constant_on_later_editions(spark, sf001):
    inputs = StudyInputs.from_folder(spark, sf001)
    features = model.medal_features(inputs.fact, inputs.hosts)
    fitted = model.fit_medal_model(features)
    scores = model.score_entries(fitted, features)
    quality = model.model_quality(scores, features).collect()[0]
    assert quality["scored_entries"] > 0
    assert quality["auc"] > 0.65
    assert quality["mse"] < quality["mse_constant"]
    bounds = scores.agg(F.min("p_medal").alias("lo"), F.max("p_medal").alias("hi")).collect()[0]
    assert 0.0 <= bounds["lo"] <= bounds["hi"] <= 1.0


def test_medal_job_stores_scores_and_quality(spark, sf0001):
    scores = models.medal_win_probability(spark, sf0001)
    assert set(scores.columns) == {"id", "games", "event", "won", "p_medal"}
    keys = scores.groupBy("id", "games", "event").count().where(F.col("count") > 1).count()
    assert keys == 0
