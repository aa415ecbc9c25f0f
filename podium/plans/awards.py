"""Awarded medals, each listed once with all its winners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import is_medal

AWARD_KEY = ("games", "event", "noc", "team", "medal")


def medal_awards(fact: DataFrame) -> DataFrame:
    """One row per medal that a team (or a lone athlete) won in an event.

    Rows of one edition, event, committee, team and medal are one award; blanks
    around a team's name don't matter. ``athletes`` lists its distinct ids,
    which is empty if none is known. A team bounds the size of that list.
    """
    rows = fact.where(is_medal() & F.col("event").isNotNull()).withColumn("team", F.trim("team"))
    return (rows.groupBy(*AWARD_KEY)
            .agg(F.min("region").alias("country"), F.min("sport").alias("sport"),
                 F.sort_array(F.collect_set("id")).alias("athletes"))
            .withColumn("members", F.size("athletes").cast("long")))


def awards_by_country(awards: DataFrame) -> DataFrame:
    """Medal table that counts awards: a team's medal is one, not one per member."""
    return (awards.groupBy("country", "games")
            .agg(*[F.count_if(F.col("medal") == m).alias(m.lower()) for m in ("Gold", "Silver", "Bronze")],
                 F.count(F.lit(1)).alias("total")))
