"""Change over time: how editions grow, how often medallists win again, and
how a host fares in the editions around its own.

Each question compares an edition with its neighbours in time, so each first
reduces the fact to one row per edition (or per athlete, sport and edition,
or per country and edition) and only then orders those rows with a window.
A window partition therefore holds at most one row per edition, however many
entries a key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import is_medal, percent_change, ratio
from podium.operators.rollup import distinct_counts
from podium.plans.fact import with_fact

# Measures of an edition compared with the previous edition of its season.
EDITION_MEASURES = ("entries", "athletes", "countries", "events")


def edition_growth(fact: DataFrame) -> DataFrame:
    """One row per edition: entries, distinct athletes, countries and events,
    and their change against the previous edition of the same season.

    Editions are ordered by year, then by label; an edition whose year or
    season is unknown sorts last or forms its own group. The first edition of
    a season has no previous edition and NULL changes.
    """
    per_edition = distinct_counts(
        fact, "games", "id", {"countries": "region", "events": "event"},
        {"season": (F.min("season"), F.min("season")), "year": (F.min("year"), F.min("year")),
         "entries": (F.count(F.lit(1)), F.sum("entries"))},
        name="athletes")
    w = Window.partitionBy("season").orderBy(F.asc_nulls_last("year"), F.asc("games"))
    changes = [(F.col(m) - F.lag(m).over(w)).alias(f"{m}_change") for m in EDITION_MEASURES]
    return per_edition.select(
        "games", "season", "year", *EDITION_MEASURES,
        F.lag("games").over(w).alias("previous_games"), *changes,
        percent_change(F.col("athletes"), F.lag("athletes").over(w)).alias("athletes_growth_pct"))


def athlete_repeat_medal_rate(fact: DataFrame) -> DataFrame:
    """Per (sport, sex): how often a medal in one edition is followed by a
    medal at the athlete's next edition in the same sport.

    An athlete's editions in a sport are the editions with at least one entry
    by that id in that sport and with that sex, ordered by year and then
    label. A medal edition counts as followed when a later edition exists;
    ``repeat_rate`` is the share of followed medal editions whose next
    edition brought a medal too. Rows without an id are left out.
    """
    per_edition = (fact.where(F.col("id").isNotNull())
                   .groupBy("id", "sport", "sex", "games")
                   .agg(F.min("year").alias("year"),
                        F.max(F.coalesce(is_medal(), F.lit(False)).cast("int")).alias("won")))
    career = Window.partitionBy("id", "sport", "sex").orderBy(F.asc_nulls_last("year"), F.asc("games"))
    medal_editions = (per_edition.withColumn("next_won", F.lead("won").over(career))
                      .where(F.col("won") == 1))
    return (medal_editions.groupBy("sport", "sex")
            .agg(F.count_distinct("id").alias("medallists"),
                 F.count(F.lit(1)).alias("medal_editions"),
                 F.count("next_won").alias("followed_editions"),
                 F.coalesce(F.sum("next_won"), F.lit(0)).cast("bigint").alias("repeats"))
            .withColumn("repeat_rate", ratio("repeats", "followed_editions")))


# Editions before and after a hosting that are compared with it.
HOSTING_SPAN = 2


def host_medal_rate_by_offset(fact: DataFrame, hosts: DataFrame, span: int = HOSTING_SPAN) -> DataFrame:
    """Medal rate of host countries in the editions around each hosting.

    Editions of a season are numbered by year (then label). For every
    hosting, the host's entries in the editions ``-span .. +span`` places
    from the hosted one (same season) are collected under that offset, so
    offset 0 is the hosted edition and the others show the country's own
    level before and after. Per offset: hosting events with entries there,
    entries, medal rows, medals per entry and the host's share of the medal
    rows of those editions.

    Each hosting is paired with its offsets by an explicit list and an
    equality join to the numbered editions, so no join pairs a hosting with
    every edition of its season.
    """
    is_medal_row = F.coalesce(is_medal(), F.lit(False))
    editions = (fact.groupBy("games")
                .agg(F.min("season").alias("season"), F.min("year").alias("year"),
                     F.count_if(is_medal_row).alias("edition_medals")))
    numbered = editions.withColumn(
        "pos", F.row_number().over(Window.partitionBy("season").orderBy(F.asc_nulls_last("year"), F.asc("games"))))
    hostings = (hosts.where(F.col("host_country").isNotNull()).select("game", "host_country").distinct()
                .join(numbered.select(F.col("games").alias("h_games"), F.col("season").alias("h_season"),
                                      F.col("pos").alias("h_pos")), F.col("game") == F.col("h_games"))
                .withColumn("edition_offset", F.explode(F.sequence(F.lit(-span), F.lit(span))))
                .withColumn("t_pos", F.col("h_pos") + F.col("edition_offset")))
    around = hostings.join(numbered, (F.col("season") == F.col("h_season")) & (F.col("pos") == F.col("t_pos")))
    per_country = (fact.where(F.col("region").isNotNull())
                   .groupBy(F.col("region").alias("c_region"), F.col("games").alias("c_games"))
                   .agg(F.count(F.lit(1)).alias("entries"), F.count_if(is_medal_row).alias("medals")))
    paired = around.join(per_country, (F.col("c_games") == F.col("games"))
                         & (F.col("c_region") == F.col("host_country")))
    return (paired.groupBy("edition_offset")
            .agg(F.count(F.lit(1)).alias("hostings"), F.sum("entries").alias("entries"),
                 F.sum("medals").alias("medals"), F.sum("edition_medals").alias("edition_medals"))
            .select("edition_offset", "hostings", "entries", "medals",
                    ratio("medals", "entries").alias("medal_rate"),
                    ratio("medals", "edition_medals").alias("medal_share")))


def host_effect_by_sport_offset(fact: DataFrame, hosts: DataFrame, span: int = HOSTING_SPAN) -> DataFrame:
    """Medals of host countries per sport, from ``span`` editions before hosting to as many after.

    A hosting counts at an offset where that edition of its season exists and
    had entries in the sport, from whatever country. The host's entries there
    may be none. The share is that among all countries' medals in the sport.
    Sport by sport, offsets before 0 show a rise that hosting itself doesn't explain.
    """
    cells = (fact.groupBy("games", "sport", "region")
             .agg(F.min("season").alias("season"), F.min("year").alias("year"), F.count(F.lit(1)).alias("entries"),
                  F.count_if(is_medal()).alias("medals")))
    editions = (cells.groupBy("games").agg(F.min("season").alias("season"), F.min("year").alias("year"))
                .withColumn("place", F.row_number().over(Window.partitionBy("season").orderBy("year", "games"))))
    held = cells.groupBy("games", "sport").agg(F.sum("medals").alias("all_medals"))
    countries = cells.where("region is not null").select(F.col("region").alias("host_country")).distinct()
    hostings = (hosts.select(F.col("game").alias("games"), "host_country").distinct().join(countries, "host_country")
                .join(editions, "games")
                .select("host_country", "season", "place", F.explode(F.sequence(F.lit(-span), F.lit(span))).alias("edition_offset"))
                .withColumn("place", F.col("place") + F.col("edition_offset")))
    own = cells.select(F.col("games").alias("own_games"), F.col("sport").alias("own_sport"), "region", "entries", "medals")
    around = (hostings.join(editions.select("season", "place", "games"), ["season", "place"]).join(held, "games")
              .join(own, (F.col("own_games") == F.col("games")) & F.col("own_sport").eqNullSafe(F.col("sport"))
                    & (F.col("region") == F.col("host_country")), "left"))
    return (around.groupBy("sport", "edition_offset")
            .agg(F.count(F.lit(1)).alias("hostings"), F.coalesce(F.sum("entries"), F.lit(0)).alias("entries"),
                 F.coalesce(F.sum("medals"), F.lit(0)).alias("medals"), F.sum("all_medals").alias("all_medals"))
            .select("sport", "edition_offset", "hostings", "entries", "medals", ratio("medals", "entries").alias("medal_rate"),
                    ratio("medals", "all_medals").alias("medal_share")))


def medal_streaks(fact: DataFrame) -> DataFrame:
    """Runs of successive stagings of an event at all of which a country won a medal.

    Editions without the event don't break a run. ``running`` tells whether it
    includes the event's latest staging.
    """
    results = (fact.where(F.col("event").isNotNull()).groupBy("event", "games", F.col("region").alias("country"))
               .agg(F.min("year").alias("year"), F.coalesce(F.max(is_medal()), F.lit(False)).alias("won"),
                    F.coalesce(F.max(F.col("medal") == "Gold"), F.lit(False)).alias("gold")))
    stagings = (results.groupBy("event", "games").agg(F.min("year").alias("year"))
                .withColumn("staging", F.row_number().over(Window.partitionBy("event").orderBy("year", "games")))
                .withColumn("latest", F.max("staging").over(Window.partitionBy("event"))))
    won = (results.where(F.col("won") & F.col("country").isNotNull()).select("event", "games", "country", "gold")
           .join(stagings, ["event", "games"]))
    by_time = Window.partitionBy("event", "country").orderBy("staging")
    return (won.withColumn("run", F.col("staging") - F.row_number().over(by_time))  # the same throughout a run
            .groupBy("event", "country", "run")
            .agg(F.min_by("games", "staging").alias("first_games"), F.max_by("games", "staging").alias("last_games"),
                 F.count(F.lit(1)).alias("stagings"), F.count_if("gold").alias("golds"),
                 (F.max("staging") == F.max("latest")).alias("running"))
            .drop("run"))


# Reference SQL (DuckDB), with the windows over the plain per-edition groups.
EDITION_GROWTH_SQL = with_fact("""
WITH e AS (
  SELECT games, min(season) AS season, min(year) AS year, count(*) AS entries,
         count(DISTINCT id) AS athletes, count(DISTINCT region) AS countries, count(DISTINCT event) AS events
  FROM fact GROUP BY games),
l AS (
  SELECT *, lag(games) OVER w AS previous_games, lag(entries) OVER w AS pe, lag(athletes) OVER w AS pa,
         lag(countries) OVER w AS pc, lag(events) OVER w AS pv
  FROM e WINDOW w AS (PARTITION BY season ORDER BY year NULLS LAST, games))
SELECT games, season, year, entries, athletes, countries, events, previous_games,
       entries - pe AS entries_change, athletes - pa AS athletes_change, countries - pc AS countries_change,
       events - pv AS events_change,
       round(((athletes - pa) / nullif(pa, 0) * 100)::DECIMAL(28,10), 2)::DOUBLE AS athletes_growth_pct
FROM l
""")
ATHLETE_REPEAT_MEDAL_RATE_SQL = with_fact("""
WITH e AS (
  SELECT id, sport, sex, games, min(year) AS year,
         max(CASE WHEN medal IN ('Gold', 'Silver', 'Bronze') THEN 1 ELSE 0 END) AS won
  FROM fact WHERE id IS NOT NULL GROUP BY id, sport, sex, games),
n AS (
  SELECT *, lead(won) OVER (PARTITION BY id, sport, sex ORDER BY year NULLS LAST, games) AS next_won FROM e)
SELECT sport, sex, count(DISTINCT id) AS medallists, count(*) AS medal_editions,
       count(next_won) AS followed_editions, coalesce(sum(next_won), 0) AS repeats,
       coalesce(sum(next_won), 0) / nullif(count(next_won), 0) AS repeat_rate
FROM n WHERE won = 1 GROUP BY sport, sex
""")
HOST_MEDAL_RATE_BY_OFFSET_SQL = with_fact("""
WITH e AS (
  SELECT games, min(season) AS season, min(year) AS year,
         count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze')) AS edition_medals
  FROM fact GROUP BY games),
idx AS (SELECT *, row_number() OVER (PARTITION BY season ORDER BY year NULLS LAST, games) AS pos FROM e),
h AS (SELECT DISTINCT game, host_country FROM host_games WHERE host_country IS NOT NULL),
hp AS (SELECT h.game, h.host_country, idx.season, idx.pos FROM h JOIN idx ON h.game = idx.games),
c AS (
  SELECT region, games, count(*) AS entries,
         count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze')) AS medals
  FROM fact WHERE region IS NOT NULL GROUP BY region, games),
w AS (
  SELECT idx.pos - hp.pos AS edition_offset, c.entries, c.medals, idx.edition_medals
  FROM hp JOIN idx ON idx.season = hp.season AND idx.pos BETWEEN hp.pos - 2 AND hp.pos + 2
  JOIN c ON c.games = idx.games AND c.region = hp.host_country)
SELECT edition_offset, count(*) AS hostings, sum(entries) AS entries, sum(medals) AS medals,
       sum(medals) / nullif(sum(entries), 0) AS medal_rate, sum(medals) / nullif(sum(edition_medals), 0) AS medal_share
FROM w GROUP BY edition_offset
""")
HOST_EFFECT_BY_SPORT_OFFSET_SQL = with_fact("""
WITH e AS (SELECT games, season, row_number() OVER (PARTITION BY season ORDER BY year, games) AS place
           FROM (SELECT games, min(season) AS season, min(year) AS year FROM fact GROUP BY games)),
h AS (SELECT DISTINCT game, host_country FROM host_games WHERE host_country IN (SELECT region FROM fact)),
o AS (SELECT h.host_country, x.n AS edition_offset, e2.games
      FROM h JOIN e ON e.games = h.game CROSS JOIN (SELECT unnest(range(-2, 3)) AS n) x
      JOIN e e2 ON e2.season = e.season AND e2.place = e.place + x.n)
SELECT f.sport, o.edition_offset::INT AS edition_offset, count(DISTINCT (o.host_country, o.games)) AS hostings,
       count(*) FILTER (WHERE f.region = o.host_country) AS entries,
       count(*) FILTER (WHERE f.region = o.host_country AND f.medal IN ('Gold', 'Silver', 'Bronze')) AS medals,
       medals / nullif(entries, 0) AS medal_rate,
       medals / nullif(count(*) FILTER (WHERE f.medal IN ('Gold', 'Silver', 'Bronze')), 0) AS medal_share
FROM o JOIN fact f ON f.games = o.games GROUP BY f.sport, o.edition_offset
""")
MEDAL_STREAKS_SQL = with_fact("""
WITH s AS (SELECT event, games, row_number() OVER (PARTITION BY event ORDER BY min(year), games) AS n,
                  count(*) OVER (PARTITION BY event) AS latest
           FROM fact WHERE event IS NOT NULL GROUP BY event, games),
w AS (SELECT s.event, region AS country, s.games, n, latest, bool_or(medal = 'Gold') AS gold,
             n - row_number() OVER (PARTITION BY s.event, region ORDER BY n) AS run
      FROM s JOIN fact f ON f.event = s.event AND f.games = s.games
      WHERE region IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze') GROUP BY s.event, region, s.games, n, latest)
SELECT event, country, arg_min(games, n) AS first_games, arg_max(games, n) AS last_games, count(*) AS stagings,
       count(*) FILTER (WHERE gold) AS golds, max(n) = max(latest) AS running
FROM w GROUP BY event, country, run
""")
