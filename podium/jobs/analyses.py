"""Analyses as jobs: each reads the raw tables of a folder and returns a DataFrame.

Every function takes ``(spark, source_dir)``: ``source_dir`` holds the inputs
as ``athlete_events``, ``noc_regions``, ``host_games`` and ``medal_revisions``
files. Analyses scan the stored fact and the stored leaderboards of the folder,
which are built when they are missing or the input files have changed (see
:mod:`podium.jobs.current`); jobs that store their own result live in
:mod:`podium.jobs.tables`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.jobs.current import current_inputs as _inputs, current_leaderboard, current_mart
from podium.plans import (awards, countries, fact as fact_plans, factors, gains, hosting, leaderboards, participation,
                          reports, revisions, samples, sports, strength, trends)
from podium.plans.inputs import StudyInputs


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _inputs(spark, source_dir).fact


# Audits of the fact and of the dimension keys.

def audit_id_name_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_plans.audit_id_name_gap(_fact(spark, source_dir))


def audit_missing_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_plans.audit_missing_values(_fact(spark, source_dir))


def audit_shared_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_plans.audit_shared_names(_fact(spark, source_dir))


def audit_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    i = StudyInputs.from_folder(spark, source_dir)
    return fact_plans.audit_dimension_keys(i.events, i.noc_regions, i.host_games)


def fact_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_plans.fact_preview(_fact(spark, source_dir))


# Participation by sex and event type.

def athletes_by_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    return participation.athletes_by_sex(_fact(spark, source_dir))


def medals_by_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    return participation.medals_by_sex(_fact(spark, source_dir))


def summer_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    return participation.summer_participation(_fact(spark, source_dir))


def winter_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    return participation.winter_participation(_fact(spark, source_dir))


def mixed_mean_id_by_sport(spark: SparkSession, source_dir: str) -> DataFrame:
    return participation.mixed_mean_id_by_sport(_fact(spark, source_dir))


def mixed_athletes_by_sport(spark: SparkSession, source_dir: str) -> DataFrame:
    return participation.mixed_athletes_by_sport(_fact(spark, source_dir))


def athletes_by_event_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return participation.athletes_by_event_type(_fact(spark, source_dir))


def medals_by_event_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return participation.medals_by_event_type(_fact(spark, source_dir))


def mixed_athletes(spark: SparkSession, source_dir: str) -> DataFrame:
    return participation.mixed_athletes(_fact(spark, source_dir))


def mixed_medals(spark: SparkSession, source_dir: str) -> DataFrame:
    return participation.mixed_medals(_fact(spark, source_dir))


def mixed_gold_medals(spark: SparkSession, source_dir: str) -> DataFrame:
    return participation.mixed_gold_medals(_fact(spark, source_dir))


def mixed_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return participation.mixed_score(_fact(spark, source_dir))


def mixed_medal_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    return participation.mixed_medal_ratio(_fact(spark, source_dir))


def mixed_gold_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    return participation.mixed_gold_ratio(_fact(spark, source_dir))


def mixed_score_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    return participation.mixed_score_ratio(_fact(spark, source_dir))


def female_share_by_edition(spark: SparkSession, source_dir: str) -> DataFrame:
    return participation.female_share_by_edition(_fact(spark, source_dir))


def edition_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.edition_growth(_fact(spark, source_dir))


def athlete_repeat_medal_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.athlete_repeat_medal_rate(_fact(spark, source_dir))


# Sample editions and countries.

def sample_medals(spark: SparkSession, source_dir: str) -> DataFrame:
    return samples.sample_medals(_fact(spark, source_dir))


def sample_country_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return samples.sample_country_entries(i.fact, samples.sample_countries(i.hosts))


def sample_country_medals(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return samples.sample_country_medals(i.fact, samples.sample_countries(i.hosts))


# Host placings, read from the stored leaderboards.

def _top5_athletes(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_leaderboard(spark, source_dir, "top5_athletes", leaderboards.top5_athletes)


def _top5_medals(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_leaderboard(spark, source_dir, "top5_medals", leaderboards.top5_medals)


def host_first_athletes(spark: SparkSession, source_dir: str) -> DataFrame:
    return leaderboards.host_first_athletes(_top5_athletes(spark, source_dir))


def host_top5_athletes(spark: SparkSession, source_dir: str) -> DataFrame:
    return leaderboards.host_top5_athletes(_top5_athletes(spark, source_dir))


def host_first_athletes_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return leaderboards.host_first_athletes_by_country(_top5_athletes(spark, source_dir))


def host_top5_athletes_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return leaderboards.host_top5_athletes_by_country(_top5_athletes(spark, source_dir))


def host_first_medals(spark: SparkSession, source_dir: str) -> DataFrame:
    return leaderboards.host_first_medals(_top5_medals(spark, source_dir))


def host_top5_medals(spark: SparkSession, source_dir: str) -> DataFrame:
    return leaderboards.host_top5_medals(_top5_medals(spark, source_dir))


def host_first_medals_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return leaderboards.host_first_medals_by_country(_top5_medals(spark, source_dir))


def host_top5_medals_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return leaderboards.host_top5_medals_by_country(_top5_medals(spark, source_dir))


# Hosting effects.

def _hosted(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    i = _inputs(spark, source_dir)
    return i.fact, i.hosts


def hosting_impact_athletes(spark: SparkSession, source_dir: str) -> DataFrame:
    return hosting.hosting_impact_athletes(*_hosted(spark, source_dir))


def hosting_impact_athletes_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return hosting.hosting_impact_athletes_stats(*_hosted(spark, source_dir))


def hosting_impact_medals(spark: SparkSession, source_dir: str) -> DataFrame:
    return hosting.hosting_impact_medals(*_hosted(spark, source_dir))


def hosting_impact_medals_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return hosting.hosting_impact_medals_stats(*_hosted(spark, source_dir))


def hosting_impact_medals_with_zero_editions(spark: SparkSession, source_dir: str) -> DataFrame:
    return hosting.hosting_impact_medals_with_zero_editions(*_hosted(spark, source_dir))


def hosting_impact_side_by_side(spark: SparkSession, source_dir: str) -> DataFrame:
    return hosting.hosting_impact_side_by_side(*_hosted(spark, source_dir))


def hosting_averages_side_by_side(spark: SparkSession, source_dir: str) -> DataFrame:
    return hosting.hosting_averages_side_by_side(*_hosted(spark, source_dir))


def hosting_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return hosting.hosting_correlation(*_hosted(spark, source_dir))


def hosting_ab_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return hosting.hosting_ab_totals(*_hosted(spark, source_dir))


def two_proportion_test(spark: SparkSession, source_dir: str) -> DataFrame:
    return hosting.two_proportion_test(hosting.hosting_ab_totals(*_hosted(spark, source_dir)))


def hosting_test_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return hosting.hosting_test_by_country(*_hosted(spark, source_dir))


def host_vs_field_by_sport(spark: SparkSession, source_dir: str) -> DataFrame:
    return hosting.host_vs_field_by_sport(*_hosted(spark, source_dir))


def host_effect_by_sport(spark: SparkSession, source_dir: str) -> DataFrame:
    return hosting.host_effect_by_sport(*_hosted(spark, source_dir))


def host_medal_rate_by_offset(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.host_medal_rate_by_offset(*_hosted(spark, source_dir))


# Countries and sports.

def country_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    return countries.country_averages(_fact(spark, source_dir))


def country_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return countries.country_correlation(_fact(spark, source_dir))


def country_averages_individual(spark: SparkSession, source_dir: str) -> DataFrame:
    return countries.country_averages_individual(_fact(spark, source_dir))


def country_correlation_individual(spark: SparkSession, source_dir: str) -> DataFrame:
    return countries.country_correlation_individual(_fact(spark, source_dir))


def sport_medal_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    return sports.sport_medal_ratio(_fact(spark, source_dir))


def sport_medal_ratio_individual(spark: SparkSession, source_dir: str) -> DataFrame:
    return sports.sport_medal_ratio_individual(_fact(spark, source_dir))


def sport_medal_ratio_matched(spark: SparkSession, source_dir: str) -> DataFrame:
    return sports.sport_medal_ratio_matched(_fact(spark, source_dir))


# Reports.

def edition_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.edition_summary(*_hosted(spark, source_dir))


def medal_table_by_edition(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.medal_table_by_edition(_fact(spark, source_dir))


def medal_concentration_by_edition(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.medal_concentration_by_edition(_fact(spark, source_dir))


def weighted_score_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weighted_score_by_country(_fact(spark, source_dir))


def athlete_profile_by_sport(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.athlete_profile_by_sport(_fact(spark, source_dir))


def athlete_careers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.athlete_careers(_fact(spark, source_dir))


def top_medalists_per_sport(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_medalists_per_sport(_fact(spark, source_dir))


def approx_athletes_by_country_edition(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_athletes_by_country_edition(_fact(spark, source_dir))


def approx_age_quantiles_by_sport(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_age_quantiles_by_sport(_fact(spark, source_dir))


# Medal revisions.

def current_medal_decisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return revisions.current_medal_decisions(StudyInputs.from_folder(spark, source_dir).medal_revisions)


def apply_medal_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The revised fact, computed without storing it (see the table job for the merge)."""
    i = _inputs(spark, source_dir)
    return revisions.apply_medal_revisions(i.fact, revisions.current_medal_decisions(i.medal_revisions))


def revised_medal_table(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    revised = revisions.apply_medal_revisions(i.fact, revisions.current_medal_decisions(i.medal_revisions))
    return revisions.revised_medal_table(revised, i.fact)


def revision_feed_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return revisions.revision_feed_quality(i.medal_revisions, i.fact)


# Awards and the factors behind them.

def medal_awards(spark: SparkSession, source_dir: str) -> DataFrame:
    return awards.medal_awards(_fact(spark, source_dir))


def medal_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    return factors.medal_factors(_fact(spark, source_dir), current_mart(spark, source_dir))


def host_effect_by_sport_offset(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.host_effect_by_sport_offset(*_hosted(spark, source_dir))


def medal_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.medal_streaks(_fact(spark, source_dir))


def host_medal_gain_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return gains.host_medal_gain_sources(_fact(spark, source_dir), current_mart(spark, source_dir))


def country_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    return strength.country_strength(_fact(spark, source_dir))
