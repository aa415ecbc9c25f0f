"""Country means of athletes and medals per edition, and their correlation.

The per-country means come from one aggregate per (country, edition): the
distinct athletes over the rows that qualify as athlete rows, and the medal
rows that qualify as medal rows (NULL where there are none, so editions
without a medal do not enter the medal mean). Pairing every athlete edition
with every medal edition of a country would repeat each side evenly and
leave both means unchanged, so no such pairing is built.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import (TEAM_SPORTS, TEAM_SPORTS_WITH_CRICKET, is_individual, is_medal,
                                      nullif_zero, round2, safe_corr)


def country_means(fact: DataFrame, athlete_exclude: Iterable[str] | None = None,
                  medal_exclude: Iterable[str] | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Per non-NULL country: mean athletes per edition over editions with an
    athlete row, and mean medal rows over editions with a medal row.

    All rows count, unless lists of team sports are given: then only entries of
    individual events do, and each measure has its own list. ``counted`` holds
    the rows of :func:`individual_editions` for these lists, where they are
    stored. Countries need both a qualifying athlete row and a qualifying medal
    row.
    """
    if athlete_exclude is None and medal_exclude is None:
        return edition_means(fact.where(F.col("region").isNotNull())
                             .groupBy("region", "games")
                             .agg(F.count_distinct("id").alias("athletes"), F.count(F.lit(1)).alias("athlete_rows"),
                                  F.count_if(is_medal()).alias("medals")))
    lists = _in_order(athlete_exclude, medal_exclude)
    a, m = lists.index(tuple(athlete_exclude)), lists.index(tuple(medal_exclude))
    counted = individual_editions(fact, lists) if counted is None else counted
    return edition_means(counted.select("region", F.col(f"athletes_{a}").alias("athletes"),
                                        F.col(f"athlete_rows_{a}").alias("athlete_rows"),
                                        F.col(f"medals_{m}").alias("medals")))


def _in_order(*lists: Iterable[str]) -> list[tuple[str, ...]]:
    """The different lists, in an order that doesn't depend on which measure each is for."""
    return sorted({tuple(sports) for sports in lists})


def individual_editions(fact: DataFrame,
                        lists: Iterable[Iterable[str]] = (TEAM_SPORTS, TEAM_SPORTS_WITH_CRICKET)) -> DataFrame:
    """Per country and edition, what counts in individual events under each list of team sports.

    ``athletes_0``, ``athlete_rows_0`` and ``medals_0`` belong to the first list
    in sorted order, and so on. The rows of an athlete are added up first, so
    that all lists share one pass over the fact and one shuffle.
    """
    counts = [is_individual(team_sports=sports) for sports in _in_order(*lists)]
    which = range(len(counts))
    per_athlete = (fact.where(F.col("region").isNotNull() & reduce(or_, counts))
                   .select("region", "games", "id", is_medal().alias("won"), *[c.alias(f"counts_{i}") for i, c in enumerate(counts)])
                   .groupBy("region", "games", "id")
                   .agg(*[F.count_if(f"counts_{i}").alias(f"rows_{i}") for i in which],
                        *[F.count_if(F.col("won") & F.col(f"counts_{i}")).alias(f"medals_{i}") for i in which]))
    return (per_athlete.groupBy("region", "games")
            .agg(*[F.count(F.when(F.col(f"rows_{i}") > 0, F.col("id"))).alias(f"athletes_{i}") for i in which],
                 *[F.sum(f"rows_{i}").alias(f"athlete_rows_{i}") for i in which],
                 *[F.sum(f"medals_{i}").alias(f"medals_{i}") for i in which]))


def edition_means(per_edition: DataFrame) -> DataFrame:
    """:func:`country_means` from athletes, athlete_rows and medals per country and edition."""
    return (per_edition.where(F.col("region").isNotNull()).groupBy("region")
            .agg(round2(F.avg(F.when(F.col("athlete_rows") > 0, F.col("athletes")))).alias("athletes_avg"),
                 round2(F.avg(nullif_zero("medals"))).alias("medals_avg"))
            .where(F.col("athletes_avg").isNotNull() & F.col("medals_avg").isNotNull())
            .select(F.col("region").alias("country"), "athletes_avg", "medals_avg"))


def country_averages(fact: DataFrame) -> DataFrame:
    """Mean athletes per edition and mean medal rows per medal-winning edition,
    for every country that won a medal."""
    return country_means(fact)


def country_averages_individual(fact: DataFrame, athlete_exclude: Iterable[str] = TEAM_SPORTS,
                                medal_exclude: Iterable[str] = TEAM_SPORTS_WITH_CRICKET,
                                counted: DataFrame | None = None) -> DataFrame:
    """:func:`country_averages` over individual events only.

    An individual entry's lower-cased event does not end in ``team`` and its
    sport is not excluded; athletes and medals each have their own exclusion
    list. NULL event or sport never qualifies. ``counted`` is as in
    :func:`country_means`.
    """
    return country_means(fact, athlete_exclude, medal_exclude, counted)


def correlation_of_means(means: DataFrame) -> DataFrame:
    """One row: rounded Pearson correlation of athletes_avg with medals_avg."""
    return means.agg(round2(safe_corr("athletes_avg", "medals_avg")).alias("correlation"))


def country_correlation(fact: DataFrame) -> DataFrame:
    return correlation_of_means(country_averages(fact))


def country_correlation_individual(fact: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Correlation of the individual-event country means with the team-sport
    lists swapped: athletes exclude the list with Cricket, medals the one
    without. This reproduces the published figure, which used that pairing."""
    return correlation_of_means(country_averages_individual(
        fact, athlete_exclude=TEAM_SPORTS_WITH_CRICKET, medal_exclude=TEAM_SPORTS, counted=counted))
