"""Approximate dashboard queries and the preview, checked against exact
counts and brute-force ranks, since no SQL states their results exactly."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from podium.plans import fact as fact_plans, reports
from podium.plans.inputs import StudyInputs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def fact(spark, data_root, request):
    return StudyInputs.from_folder(spark, f"{data_root}/{request.param}").fact


def test_athlete_estimates_match_exact_counts(fact):
    est = reports.approx_athletes_by_country_edition(fact)
    exact = (fact.groupBy(F.col("region").alias("e_country"), F.col("games").alias("e_games"))
             .agg(F.count_distinct("id").alias("athletes"), F.count(F.lit(1)).alias("e_entries")))
    joined = est.join(exact, F.col("country").eqNullSafe(F.col("e_country")) & (F.col("games") == F.col("e_games")),
                      "full")
    got = joined.agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_if(F.col("e_games").isNull() | F.col("games").isNull()).alias("unpaired"),
        F.count_if(F.col("entries") != F.col("e_entries")).alias("entry_mismatches"),
        F.max(F.abs(F.col("athletes_estimate") - F.col("athletes")) / F.greatest(F.col("athletes"), F.lit(1)))
        .alias("worst_relative_error")).collect()[0]
    assert got["groups"] > 0
    assert got["unpaired"] == 0 and got["entry_mismatches"] == 0
    # Relative standard error of a 2^16-bucket sketch is about 0.4%; small
    # groups are counted exactly.
    assert got["worst_relative_error"] <= 0.02


def test_age_quantiles_meet_rank_guarantee(fact):
    accuracy = reports.PERCENTILE_ACCURACY
    est = reports.approx_age_quantiles_by_sport(fact, accuracy)
    ages = fact.where(F.col("age").isNotNull()).select(F.col("sport").alias("a_sport"), F.col("sex").alias("a_sex"),
                                                       "age")
    joined = ages.join(est, F.col("a_sport").eqNullSafe(F.col("sport")) & F.col("a_sex").eqNullSafe(F.col("sex")))
    ranks = (joined.groupBy("sport", "sex", "entries", "age_p50", "age_p90")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(F.col("age") < F.col("age_p50")).alias("below50"),
                  F.count_if(F.col("age") <= F.col("age_p50")).alias("upto50"),
                  F.count_if(F.col("age") < F.col("age_p90")).alias("below90"),
                  F.count_if(F.col("age") <= F.col("age_p90")).alias("upto90"))
             .collect())
    assert ranks
    for r in ranks:
        assert r["n"] == r["entries"]
        eps = r["n"] / accuracy + 1
        for q, below, upto in ((0.5, r["below50"], r["upto50"]), (0.9, r["below90"], r["upto90"])):
            target = math.ceil(q * r["n"])
            # An exact quantile has below < target <= upto; the estimate may
            # miss that rank by at most the sketch's rank error.
            assert below < target + eps and upto >= target - eps, (r, q)


def test_preview_rows_come_from_the_fact(fact):
    preview = fact_plans.fact_preview(fact)
    assert preview.columns == fact.columns
    assert preview.count() == 10
    assert preview.exceptAll(fact).count() == 0
