"""Five-country leaderboards per hosted edition and the host's placings.

Every fact row of an edition pairs with each host row of that edition, so a
country's distinct athletes (or medal rows) are the same for every host of
the edition. The fact is therefore aggregated per (country, edition) first
and joined to the small host dimension afterwards: the join handles a few
rows per country and edition instead of every entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import is_medal
from podium.operators.ranking import count_placings, count_placings_by, top_k_per_group

TOP_K = 5


def country_editions(fact: DataFrame) -> DataFrame:
    """One row per (region, games): distinct athletes, medal rows and entries. Stored once, it serves
    the leaderboards and the means of countries and hosts without another pass over the fact."""
    return (fact.groupBy("region", "games")
            .agg(F.count_distinct("id").alias("athletes"), F.count_if(is_medal()).alias("medals"),
                 F.count(F.lit(1)).alias("entries")))


def rank_countries(per_edition: DataFrame, hosts: DataFrame, measure: str, k: int = TOP_K) -> DataFrame:
    """The first ``k`` countries of each hosted edition by a measure of rows as in :func:`country_editions`."""
    paired = (per_edition.join(hosts, F.col("games") == F.col("game"), "inner")
              .select(F.col("region").alias("country"), "games",
                      F.col("host_country").alias("host"), measure))
    order = [F.desc(measure), F.asc_nulls_last("country"), F.asc_nulls_last("host")]
    return (top_k_per_group(paired, ["games"], order, k)
            .select("country", "games", "host", "ranking", measure))


def top5_athletes(fact: DataFrame, hosts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` countries with most distinct athletes in each hosted edition.

    Ties break by country, then host, ascending with NULLs last. A co-hosted
    edition ranks each country once per host.
    """
    per_edition = fact.groupBy("region", "games").agg(F.count_distinct("id").alias("athletes"))
    return rank_countries(per_edition, hosts, "athletes", k)


def top5_medals(fact: DataFrame, hosts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` countries with most medal rows in each hosted edition."""
    per_edition = (fact.where(is_medal()).groupBy("region", "games")
                   .agg(F.count(F.lit(1)).alias("medals")))
    return rank_countries(per_edition, hosts, "medals", k)


def host_first_athletes(top: DataFrame) -> DataFrame:
    return count_placings(top, "country", "host", "host_with_most_athletes_count", first_only=True)


def host_top5_athletes(top: DataFrame) -> DataFrame:
    return count_placings(top, "country", "host", "host_in_the_top5")


def host_first_athletes_by_country(top: DataFrame) -> DataFrame:
    return count_placings_by(top, "country", "host", "host_with_most_athletes_count", first_only=True)


def host_top5_athletes_by_country(top: DataFrame) -> DataFrame:
    return count_placings_by(top, "country", "host", "in_top5")


def host_first_medals(top: DataFrame) -> DataFrame:
    return count_placings(top, "country", "host", "host_winning_most_medals_count", first_only=True)


def host_top5_medals(top: DataFrame) -> DataFrame:
    return count_placings(top, "country", "host", "host_in_the_top5")


def host_first_medals_by_country(top: DataFrame) -> DataFrame:
    return count_placings_by(top, "country", "host", "host_winning_most_medals_count", first_only=True)


def host_top5_medals_by_country(top: DataFrame) -> DataFrame:
    return count_placings_by(top, "country", "host", "in_top5")
