"""Where a host's extra medals come from: new sports, larger teams or better results per entry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import is_medal
from podium.plans.fact import with_fact


def host_medal_gain_sources(fact: DataFrame, mart: DataFrame) -> DataFrame:
    """Medals of each host against its nearest editions away from home, split by source.

    The editions compared are the last one before and the first one after, of
    the same season, that the country entered without hosting. The three parts
    add up to medals_home minus medals_usual. Hosts that entered no other
    edition have no row. ``mart`` is the country-edition mart.
    """
    editions = fact.groupBy("games").agg(F.min("season").alias("season"), F.min("year").alias("year"))
    by_time = Window.partitionBy("country", "season").orderBy("year", "games")  # one row per edition
    away = F.when(~F.col("is_host"), F.col("games"))
    before = F.last(away, ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first(away, ignorenulls=True).over(by_time.rowsBetween(1, Window.unboundedFollowing))
    compared = (mart.where(F.col("country").isNotNull()).join(editions, "games")
                .select("country", "games", "is_host", F.array_compact(F.array(before, after)).alias("others"))
                .where(F.col("is_host") & (F.size("others") > 0))
                .select("country", F.col("games").alias("hosted"), F.size("others").alias("n"),
                        F.explode(F.concat(F.array("games"), "others")).alias("games")))
    results = (fact.where(F.col("region").isNotNull()).groupBy(F.col("region").alias("country"), "games", "sport")
               .agg(F.count(F.lit(1)).alias("entries"), F.count_if(is_medal()).alias("medals")))
    home = F.col("games") == F.col("hosted")

    def total(measure: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(measure)).otherwise(0))

    sports = (compared.join(results, ["country", "games"]).groupBy("country", "hosted", "sport")
              .agg(total("entries", home).alias("e1"), total("medals", home).alias("m1"),
                   (total("entries", ~home) / F.first("n")).alias("e0"), (total("medals", ~home) / F.first("n")).alias("m0")))
    e1, m1, e0, m0 = (F.col(c) for c in ("e1", "m1", "e0", "m0"))
    rate_home, rate_usual = F.try_divide(m1, e1), F.try_divide(m0, e0)
    return (sports.groupBy("country", F.col("hosted").alias("games"))
            .agg(F.sum("m1").alias("medals_home"), F.sum("m0").alias("medals_usual"),
                 F.sum(F.when(e0 == 0, m1.cast("double")).otherwise(0.0)).alias("from_new_sports"),
                 F.sum(F.when(e0 == 0, 0.0).when(e1 == 0, -m0).otherwise((e1 - e0) * (rate_home + rate_usual) / 2))
                 .alias("from_team_size"),
                 F.sum(F.when((e0 == 0) | (e1 == 0), 0.0).otherwise((rate_home - rate_usual) * (e1 + e0) / 2))
                 .alias("from_better_chance")))


# Reference SQL (DuckDB).
HOST_MEDAL_GAIN_SOURCES_SQL = with_fact("""
WITH s AS (SELECT DISTINCT region, games, season, year,
                  EXISTS (SELECT 1 FROM host_games h WHERE h.game = f.games AND h.host_country = f.region) AS hosts
           FROM fact f WHERE region IS NOT NULL),
p AS (SELECT h.region, h.games AS hosted, a.games,
             row_number() OVER (PARTITION BY h.region, h.games, (a.year, a.games) < (h.year, h.games)
                                ORDER BY abs(a.year - h.year), CASE WHEN (a.year, a.games) > (h.year, h.games) THEN a.games END,
                                         a.games DESC) AS distance
      FROM s h JOIN s a ON a.region = h.region AND a.season = h.season AND NOT a.hosts WHERE h.hosts),
n AS (SELECT region, hosted, games, count(*) OVER (PARTITION BY region, hosted) AS n FROM p WHERE distance = 1),
r AS (SELECT region, games, coalesce(sport, '?') AS sport, count(*) AS e,
             count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze')) AS m FROM fact GROUP BY ALL),
b AS (SELECT n.region, hosted, sport, sum(e / n) AS e0, sum(m / n) AS m0 FROM n JOIN r USING (region, games) GROUP BY ALL),
h AS (SELECT DISTINCT n.region, hosted, sport, e AS e1, m AS m1 FROM n JOIN r ON r.region = n.region AND r.games = n.hosted),
x AS (SELECT region, hosted, coalesce(e0, 0) AS e0, coalesce(m0, 0) AS m0, coalesce(e1, 0) AS e1, coalesce(m1, 0) AS m1
      FROM b FULL JOIN h USING (region, hosted, sport))
SELECT region AS country, hosted AS games, sum(m1) AS medals_home, sum(m0) AS medals_usual,
       coalesce(sum(m1) FILTER (WHERE e0 = 0), 0) AS from_new_sports,
       coalesce(sum((e1 - e0) * (m1 / e1 + m0 / e0) / 2) FILTER (WHERE e0 > 0 AND e1 > 0), 0)
         - coalesce(sum(m0) FILTER (WHERE e1 = 0), 0) AS from_team_size,
       coalesce(sum((m1 / e1 - m0 / e0) * (e1 + e0) / 2) FILTER (WHERE e0 > 0 AND e1 > 0), 0) AS from_better_chance
FROM x GROUP BY ALL
""")
