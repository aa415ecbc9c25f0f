"""Spot checks of a few sample editions and countries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import is_medal
from podium.plans.fact import with_fact

# Editions sampled by default: 1996 Summer, 1908 Summer, 1924 Summer, 2010 Winter.
SAMPLE_EDITIONS = ("1996 Summer", "1908 Summer", "1924 Summer", "2010 Winter")


def sample_countries(hosts: DataFrame, editions: Sequence[str] = SAMPLE_EDITIONS) -> DataFrame:
    """The host countries of the sample editions, one column ``country``."""
    return (hosts.where(F.col("game").isin(*editions) & F.col("host_country").isNotNull())
            .select(F.col("host_country").alias("country")).distinct())


def _in_countries(fact: DataFrame, countries: DataFrame | Sequence[str]) -> DataFrame:
    if isinstance(countries, DataFrame):
        return fact.join(countries, F.col("region") == F.col("country"), "left_semi")
    return fact.where(F.col("region").isin(*countries))


def _entries(fact: DataFrame, editions: Sequence[str], counted: DataFrame | None) -> tuple[DataFrame, Column]:
    """Rows of the sample editions, and the aggregate that gives the number of entries in them."""
    chosen = F.col("games").isin(*editions)
    return (fact.where(chosen), F.count(F.lit(1))) if counted is None else (counted.where(chosen), F.sum("entries"))


def _medal_rows(fact: DataFrame, editions: Sequence[str], counted: DataFrame | None) -> tuple[DataFrame, Column]:
    """As :func:`_entries`, for entries with a medal."""
    chosen = F.col("games").isin(*editions)
    if counted is None:
        return fact.where(is_medal() & chosen), F.count(F.lit(1))
    return counted.where(chosen & (F.col("medals") > 0)), F.sum("medals")


def sample_medals(fact: DataFrame, editions: Sequence[str] = SAMPLE_EDITIONS,
                  counted: DataFrame | None = None) -> DataFrame:
    """Medal rows per country and sample edition, most first.

    ``counted`` holds the rows of :func:`podium.plans.leaderboards.country_editions`
    where they are stored; the fact is then not read. So it is for all samples.
    """
    rows, total = _medal_rows(fact, editions, counted)
    return (rows.groupBy("region", "games").agg(total.alias("medals"))
            .orderBy(F.desc("medals"), F.asc_nulls_last("region"), F.asc("games")))


def sample_country_entries(fact: DataFrame, countries: DataFrame | Sequence[str],
                           editions: Sequence[str] = SAMPLE_EDITIONS, counted: DataFrame | None = None) -> DataFrame:
    """Entries (rows, not distinct ids) per sample country and sample edition.

    ``countries`` is a list or a one-column DataFrame ``country`` such as
    :func:`sample_countries` (joined as a semi-join, broadcast after its
    size is checked). One row per (country, edition) pair with entries.
    """
    rows, total = _entries(fact, editions, counted)
    return (_in_countries(rows, countries).groupBy("region", "games").agg(total.alias("athletes"))
            .orderBy(F.desc("athletes"), F.asc("region"), F.asc("games")))


def sample_country_medals(fact: DataFrame, countries: DataFrame | Sequence[str],
                          editions: Sequence[str] = SAMPLE_EDITIONS, counted: DataFrame | None = None) -> DataFrame:
    """Medal rows per sample country and sample edition, most first."""
    rows, total = _medal_rows(fact, editions, counted)
    return (_in_countries(rows, countries).groupBy("region", "games").agg(total.alias("medals"))
            .orderBy(F.desc("medals"), F.asc("region"), F.asc("games")))


_EDITIONS_SQL = "('1996 Summer', '1908 Summer', '1924 Summer', '2010 Winter')"
_COUNTRIES_SQL = f"(SELECT host_country FROM host_games WHERE game IN {_EDITIONS_SQL})"

# Reference SQL (DuckDB) with the default sample.
SAMPLE_MEDALS_SQL = with_fact(f"""
SELECT region, games, count(*) AS medals FROM fact
WHERE medal IN ('Gold', 'Silver', 'Bronze') AND games IN {_EDITIONS_SQL}
GROUP BY region, games
""")
SAMPLE_COUNTRY_ENTRIES_SQL = with_fact(f"""
SELECT region, games, count(*) AS athletes FROM fact
WHERE games IN {_EDITIONS_SQL} AND region IN {_COUNTRIES_SQL}
GROUP BY region, games
""")
SAMPLE_COUNTRY_MEDALS_SQL = with_fact(f"""
SELECT region, games, count(*) AS medals FROM fact
WHERE medal IN ('Gold', 'Silver', 'Bronze') AND games IN {_EDITIONS_SQL} AND region IN {_COUNTRIES_SQL}
GROUP BY region, games
""")
