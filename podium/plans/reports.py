"""Reporting tables over the fact: editions, country marts, medal tables,
athlete careers and profiles, and sketch-based estimates for dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import is_medal, medal_points, ratio, round2
from podium.operators.ranking import top_k_per_group
from podium.operators.rollup import distinct_counts
from podium.plans.fact import with_fact


def _r2(e: str) -> str:
    return f"round(({e})::DECIMAL(28,10), 2)::DOUBLE"


def _medal_count(name: str) -> Column:
    return F.count_if(F.col("medal") == name)


def home_pairs(hosts: DataFrame) -> DataFrame:
    """Distinct (edition, host country) pairs, for flagging home entries."""
    return (hosts.where(F.col("host_country").isNotNull())
            .select(F.col("game").alias("home_games"), F.col("host_country").alias("home_country"))
            .distinct().withColumn("is_home", F.lit(True)))


def flag_home(df: DataFrame, hosts: DataFrame, country: str = "region") -> DataFrame:
    """Add ``is_home``: some host row of the edition names the row's country.

    The host pairs are distinct, so the left join never repeats a row.
    """
    return (df.join(home_pairs(hosts), (F.col("games") == F.col("home_games"))
                    & (F.col(country) == F.col("home_country")), "left")
            .withColumn("is_home", F.coalesce(F.col("is_home"), F.lit(False)))
            .drop("home_games", "home_country"))


def edition_summary(fact: DataFrame, hosts: DataFrame) -> DataFrame:
    """One line per edition: hosts, entries, athletes, countries, events, medals."""
    host_names = (hosts.where(F.col("host_country").isNotNull())
                  .groupBy("game")
                  .agg(F.array_join(F.array_sort(F.collect_set("host_country")), ", ").alias("hosts")))
    per_edition = distinct_counts(
        flag_home(fact, hosts), "games", "id", {"countries": "region", "events": "event"},
        {"min_year": (F.min("year"), F.min("min_year")), "max_year": (F.max("year"), F.max("max_year")),
         "min_season": (F.min("season"), F.min("min_season")), "max_season": (F.max("season"), F.max("max_season")),
         "entries": (F.count(F.lit(1)), F.sum("entries")),
         "medal_rows": (F.count_if(is_medal()), F.sum("medal_rows")),
         "host_medal_rows": (F.count_if(is_medal() & F.col("is_home")), F.sum("host_medal_rows"))},
        name="athletes")
    return (per_edition.join(host_names, F.col("games") == F.col("game"), "left")
            .select("games",
                    F.when(F.col("min_year") == F.col("max_year"), F.col("min_year")).alias("year"),
                    F.when(F.col("min_season") == F.col("max_season"), F.col("min_season")).alias("season"),
                    "hosts", "entries", "athletes", "countries", "events", "medal_rows", "host_medal_rows"))


def country_edition_mart(fact: DataFrame, hosts: DataFrame) -> DataFrame:
    """One row per (country, edition): entries, athletes, medals by colour,
    score and whether the country hosted the edition."""
    per_edition = (fact.groupBy(F.col("region").alias("country"), "games")
                   .agg(F.count(F.lit(1)).alias("entries"),
                        F.count_distinct("id").alias("athletes"),
                        F.count_if(is_medal()).alias("medal_rows"),
                        _medal_count("Gold").alias("gold"),
                        _medal_count("Silver").alias("silver"),
                        _medal_count("Bronze").alias("bronze")))
    return (flag_home(per_edition, hosts, country="country")
            .select("country", "games", "entries", "athletes", "medal_rows", "gold", "silver", "bronze",
                    (F.col("gold") * 3 + F.col("silver") * 2 + F.col("bronze")).alias("score"),
                    F.col("is_home").alias("is_host")))


def medal_counts(fact: DataFrame) -> DataFrame:
    """Gold, silver, bronze and total medal rows per (country, edition)."""
    return (fact.where(is_medal())
            .groupBy(F.col("region").alias("country"), "games")
            .agg(_medal_count("Gold").alias("gold"), _medal_count("Silver").alias("silver"),
                 _medal_count("Bronze").alias("bronze"))
            .withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze")))


def medal_table_by_edition(fact: DataFrame) -> DataFrame:
    """Medal table per edition, ranked by gold, silver, bronze, then country."""
    w = Window.partitionBy("games").orderBy(F.desc("gold"), F.desc("silver"), F.desc("bronze"),
                                            F.asc_nulls_last("country"))
    return (medal_counts(fact).withColumn("ranking", F.row_number().over(w))
            .select("country", "games", "gold", "silver", "bronze", "total", "ranking"))


# Countries counted in the leading group of the concentration report.
CONCENTRATION_TOP = 5


def medal_concentration_by_edition(fact: DataFrame, top: int = CONCENTRATION_TOP) -> DataFrame:
    """Per edition: how concentrated the medal rows are among countries.

    Over medal rows with a known country: medal rows, countries with a medal,
    the rows won by the ``top`` countries with most of them and their share,
    and the Herfindahl index (the sum of squared country shares; 1 when one
    country wins everything). Countries are ranked inside per-(edition,
    country) counts, so a window partition holds one row per country.
    """
    per_country = (fact.where(is_medal() & F.col("region").isNotNull())
                   .groupBy("games", "region")
                   .agg(F.count(F.lit(1)).alias("medals"), F.min("season").alias("season"),
                        F.min("year").alias("year")))
    ranked = per_country.withColumn(
        "rn", F.row_number().over(Window.partitionBy("games").orderBy(F.desc("medals"), F.asc("region"))))
    per_edition = (ranked.groupBy("games")
                   .agg(F.min("season").alias("season"), F.min("year").alias("year"),
                        F.sum("medals").alias("medal_rows"), F.count(F.lit(1)).alias("medal_countries"),
                        F.sum(F.when(F.col("rn") <= top, F.col("medals"))).alias("top_medals"),
                        F.sum(F.col("medals") * F.col("medals")).alias("square_sum")))
    return per_edition.select("games", "season", "year", "medal_rows", "medal_countries", "top_medals",
                              ratio("top_medals", "medal_rows").alias("top_share"),
                              ratio("square_sum", F.col("medal_rows") * F.col("medal_rows")).alias("hhi"))


def weighted_score_by_country(fact: DataFrame) -> DataFrame:
    """Medal points (3/2/1) per (country, edition) with entries and athletes."""
    return (fact.groupBy(F.col("region").alias("country"), "games")
            .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("id").alias("athletes"),
                 F.sum(medal_points()).cast("bigint").alias("score"))
            .withColumn("score_per_athlete", round2(ratio("score", "athletes"))))


def athlete_profile_by_sport(fact: DataFrame) -> DataFrame:
    """Entries and the mean, minimum and maximum age, height and weight per (sport, sex)."""
    measures = []
    for c in ("age", "height", "weight"):
        measures += [round2(F.avg(c)).alias(f"{c}_avg"), F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return fact.groupBy("sport", "sex").agg(F.count(F.lit(1)).alias("entries"), *measures)


def athlete_careers(fact: DataFrame) -> DataFrame:
    """One line per athlete id: name, first and last year, editions, entries,
    medal rows, golds and countries represented."""
    return (fact.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.min("name").alias("name"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 F.count_distinct("games").alias("editions"), F.count(F.lit(1)).alias("entries"),
                 F.count_if(is_medal()).alias("medal_rows"), _medal_count("Gold").alias("gold"),
                 F.count_distinct("region").alias("countries")))


def top_medalists_per_sport(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` athletes with most medal rows in each sport.

    Ties break by golds, then id. The rank filter lets Spark keep only ``k``
    rows per sport in each task before the shuffle, so a sport holding most
    of the entries does not land whole in one task. Names are looked up only
    for the kept ids.
    """
    per_athlete = (fact.where(is_medal() & F.col("id").isNotNull() & F.col("sport").isNotNull())
                   .groupBy("sport", "id")
                   .agg(F.count(F.lit(1)).alias("medals"), _medal_count("Gold").alias("gold")))
    top = top_k_per_group(per_athlete, ["sport"], [F.desc("medals"), F.desc("gold"), F.asc("id")], k)
    kept = top.select("id").distinct()
    names = (fact.join(kept, "id", "left_semi").where(F.col("name").isNotNull())
             .groupBy("id").agg(F.min("name").alias("name")))
    return (top.join(names, "id", "left")
            .select("sport", "ranking", "id", "name", "medals", "gold"))


# Precision of the athlete-count sketches: 2^16 buckets, about 0.4% relative
# error, exact while a group holds few distinct ids.
SKETCH_LG_K = 16


def approx_athletes_by_country_edition(fact: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct athletes per (country, edition) from mergeable HLL
    sketches, with exact entry counts.

    Sketches keep small groups in an exact list mode and large groups in a
    fixed-size estimator, so the aggregation state per group stays bounded
    and partial sketches merge across tasks before the shuffle.
    """
    return (fact.groupBy(F.col("region").alias("country"), "games")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("id"), lg_k)).cast("double").alias("athletes_estimate"),
                 F.count(F.lit(1)).alias("entries")))


# Rank accuracy of the age percentiles: rank error at most entries / 10000.
PERCENTILE_ACCURACY = 10_000


def approx_age_quantiles_by_sport(fact: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th-percentile age per (sport, sex)."""
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    return (fact.where(F.col("age").isNotNull())
            .groupBy("sport", "sex")
            .agg(F.count(F.lit(1)).alias("entries"), q.alias("q"))
            .select("sport", "sex", "entries", F.col("q")[0].cast("int").alias("age_p50"),
                    F.col("q")[1].cast("int").alias("age_p90")))


# Reference SQL (DuckDB).
EDITION_SUMMARY_SQL = with_fact("""
WITH h AS (SELECT game, string_agg(DISTINCT host_country, ', ' ORDER BY host_country) AS hosts
           FROM host_games WHERE host_country IS NOT NULL GROUP BY game)
SELECT f.games, CASE WHEN min(year) = max(year) THEN min(year) END AS year,
       CASE WHEN min(season) = max(season) THEN min(season) END AS season,
       any_value(h.hosts) AS hosts, count(*) AS entries, count(DISTINCT id) AS athletes,
       count(DISTINCT region) AS countries, count(DISTINCT event) AS events,
       count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze')) AS medal_rows,
       count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze') AND EXISTS
         (SELECT 1 FROM host_games x WHERE x.game = f.games AND x.host_country = f.region)) AS host_medal_rows
FROM fact f LEFT JOIN h ON f.games = h.game
GROUP BY f.games
""")
COUNTRY_EDITION_MART_SQL = with_fact("""
SELECT region AS country, games, count(*) AS entries, count(DISTINCT id) AS athletes,
       count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze')) AS medal_rows,
       count(*) FILTER (WHERE medal = 'Gold') AS gold, count(*) FILTER (WHERE medal = 'Silver') AS silver,
       count(*) FILTER (WHERE medal = 'Bronze') AS bronze,
       3 * count(*) FILTER (WHERE medal = 'Gold') + 2 * count(*) FILTER (WHERE medal = 'Silver')
         + count(*) FILTER (WHERE medal = 'Bronze') AS score,
       coalesce(bool_or(EXISTS (SELECT 1 FROM host_games h WHERE h.game = fact.games AND h.host_country = fact.region)), false)
         AS is_host
FROM fact GROUP BY region, games
""")
MEDAL_TABLE_BY_EDITION_SQL = with_fact("""
WITH m AS (
  SELECT region AS country, games, count(*) FILTER (WHERE medal = 'Gold') AS gold,
         count(*) FILTER (WHERE medal = 'Silver') AS silver, count(*) FILTER (WHERE medal = 'Bronze') AS bronze
  FROM fact WHERE medal IN ('Gold', 'Silver', 'Bronze') GROUP BY region, games)
SELECT country, games, gold, silver, bronze, gold + silver + bronze AS total,
       (row_number() OVER (PARTITION BY games ORDER BY gold DESC, silver DESC, bronze DESC, country ASC NULLS LAST))::INTEGER
         AS ranking
FROM m
""")
MEDAL_CONCENTRATION_BY_EDITION_SQL = with_fact("""
WITH c AS (
  SELECT games, region, count(*) AS medals, min(season) AS season, min(year) AS year
  FROM fact WHERE medal IN ('Gold', 'Silver', 'Bronze') AND region IS NOT NULL GROUP BY games, region),
r AS (SELECT *, row_number() OVER (PARTITION BY games ORDER BY medals DESC, region) AS rn FROM c)
SELECT games, min(season) AS season, min(year) AS year, sum(medals) AS medal_rows, count(*) AS medal_countries,
       sum(medals) FILTER (WHERE rn <= 5) AS top_medals,
       sum(medals) FILTER (WHERE rn <= 5) / sum(medals) AS top_share,
       sum(medals * medals) / (sum(medals) * sum(medals)) AS hhi
FROM r GROUP BY games
""")
WEIGHTED_SCORE_BY_COUNTRY_SQL = with_fact(f"""
SELECT region AS country, games, count(*) AS entries, count(DISTINCT id) AS athletes,
       sum(CASE WHEN medal = 'Gold' THEN 3 WHEN medal = 'Silver' THEN 2 WHEN medal = 'Bronze' THEN 1 ELSE 0 END)::BIGINT AS score,
       {_r2("sum(CASE WHEN medal = 'Gold' THEN 3 WHEN medal = 'Silver' THEN 2 WHEN medal = 'Bronze' THEN 1 ELSE 0 END) / nullif(count(DISTINCT id), 0)")}
         AS score_per_athlete
FROM fact GROUP BY region, games
""")
ATHLETE_PROFILE_BY_SPORT_SQL = with_fact(f"""
SELECT sport, sex, count(*) AS entries,
       {_r2('avg(age)')} AS age_avg, min(age) AS age_min, max(age) AS age_max,
       {_r2('avg(height)')} AS height_avg, min(height) AS height_min, max(height) AS height_max,
       {_r2('avg(weight)')} AS weight_avg, min(weight) AS weight_min, max(weight) AS weight_max
FROM fact GROUP BY sport, sex
""")
ATHLETE_CAREERS_SQL = with_fact("""
SELECT id, min(name) AS name, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT games) AS editions, count(*) AS entries,
       count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze')) AS medal_rows,
       count(*) FILTER (WHERE medal = 'Gold') AS gold, count(DISTINCT region) AS countries
FROM fact WHERE id IS NOT NULL GROUP BY id
""")
TOP_MEDALISTS_PER_SPORT_SQL = with_fact("""
WITH p AS (
  SELECT sport, id, count(*) AS medals, count(*) FILTER (WHERE medal = 'Gold') AS gold
  FROM fact WHERE medal IN ('Gold', 'Silver', 'Bronze') AND id IS NOT NULL AND sport IS NOT NULL
  GROUP BY sport, id),
r AS (SELECT *, (row_number() OVER (PARTITION BY sport ORDER BY medals DESC, gold DESC, id ASC))::INTEGER AS ranking FROM p),
n AS (SELECT id, min(name) AS name FROM fact WHERE id IS NOT NULL GROUP BY id)
SELECT r.sport, r.ranking, r.id, n.name, r.medals, r.gold
FROM r LEFT JOIN n ON r.id = n.id WHERE r.ranking <= 3
""")
MEDAL_COUNTS_SQL = with_fact("""
SELECT region AS country, games, count(*) FILTER (WHERE medal = 'Gold') AS gold,
       count(*) FILTER (WHERE medal = 'Silver') AS silver, count(*) FILTER (WHERE medal = 'Bronze') AS bronze,
       count(*) AS total
FROM fact WHERE medal IN ('Gold', 'Silver', 'Bronze') GROUP BY region, games
""")
