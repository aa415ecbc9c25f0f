"""Athletes, medals and medals per athlete by sport.

The edition-paired form pairs each (sport, edition) medal group with every
sport group of the same edition, as the published study did. For an edition
``g`` let ``N_g`` be its number of sport groups and ``T_g`` the sum of their
distinct athletes; for a sport ``s`` with medal count ``m(s, g)`` over the
editions ``E_s`` where it has medal rows, the pairing gives

* athletes_avg = sum T_g / sum N_g,
* medals_avg = sum m(s, g) N_g / sum N_g,
* medal_athlete_ratio = sum m(s, g) N_g / sum T_g.

These sums are computed from one aggregate per (edition, sport) and two
window sums per edition, so the pairs themselves are never materialised.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import TEAM_SPORTS, TEAM_SPORTS_WITH_CRICKET, is_individual, is_medal, ratio, round2


def _edition_paired(groups: DataFrame) -> DataFrame:
    """From per-(games, sport) ``a``, ``has_a``, ``m``, ``has_m``: the paired means."""
    per_edition = Window.partitionBy("games")
    weighted = (groups
                .withColumn("n_g", F.count_if(F.col("has_a")).over(per_edition))
                .withColumn("t_g", F.sum(F.when(F.col("has_a"), F.col("a")).otherwise(0)).over(per_edition))
                .where(F.col("has_m") & (F.col("n_g") > 0)))
    return (weighted.groupBy("sport")
            .agg(F.sum("t_g").alias("t"), F.sum("n_g").alias("n"),
                 F.sum(F.col("m") * F.col("n_g")).alias("mn"))
            .select("sport",
                    round2(ratio("t", "n")).alias("athletes_avg"),
                    round2(ratio("mn", "n")).alias("medals_avg"),
                    round2(ratio("mn", "t")).alias("medal_athlete_ratio"))
            .orderBy(F.desc_nulls_last("medal_athlete_ratio"), F.asc_nulls_last("sport")))


def sport_editions(fact: DataFrame) -> DataFrame:
    """Per edition and sport: distinct athletes, medal rows with an id, and medal rows, of all
    events and, as ``solo_``, of those outside team events.

    The rows of an athlete are added up first, so that both share one pass over
    the fact and one shuffle.
    """
    solo = is_individual(sport=F.lit(""))  # the event alone decides; sports are left out later
    per_athlete = (fact.select("games", "sport", "id", is_medal().alias("won"), solo.alias("solo"))
                   .groupBy("games", "sport", "id")
                   .agg(F.count_if("won").alias("medals"), F.count_if("solo").alias("solo_rows"),
                        F.count_if(F.col("won") & F.col("solo")).alias("solo_medals")))
    known = F.col("id").isNotNull()
    return (per_athlete.groupBy("games", "sport")
            .agg(F.count("id").alias("athletes"), F.sum("medals").alias("medal_rows"),
                 F.sum(F.when(known, F.col("medals")).otherwise(0)).alias("medals"),
                 F.count(F.when(F.col("solo_rows") > 0, F.col("id"))).alias("solo_athletes"),
                 F.sum("solo_rows").alias("solo_rows"), F.sum("solo_medals").alias("solo_medal_rows"),
                 F.sum(F.when(known, F.col("solo_medals")).otherwise(0)).alias("solo_medals")))


def sport_medal_ratio(fact: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Per sport with medal rows: the edition-paired athlete and medal means and ratio.

    ``counted`` holds the rows of :func:`sport_editions` where they are stored;
    the fact is then not read.
    """
    if counted is None:
        counted = (fact.groupBy("games", "sport")
                   .agg(F.count_distinct("id").alias("athletes"),
                        F.count(F.when(is_medal(), F.col("id"))).alias("medals"),
                        F.count_if(is_medal()).alias("medal_rows")))
    return _edition_paired(counted.select("games", "sport", F.col("athletes").alias("a"), F.lit(True).alias("has_a"),
                                          F.col("medals").alias("m"), (F.col("medal_rows") > 0).alias("has_m")))


def sport_medal_ratio_individual(fact: DataFrame, athlete_exclude: Iterable[str] = TEAM_SPORTS,
                                 medal_exclude: Iterable[str] = TEAM_SPORTS_WITH_CRICKET,
                                 counted: DataFrame | None = None) -> DataFrame:
    """:func:`sport_medal_ratio` over individual events, with one team-sport
    list for athlete groups and another for medal groups."""
    if counted is not None:  # of events outside team events; only the sport is still to be judged
        has_a, has_m = (F.coalesce(is_individual(F.lit(""), team_sports=exclude), F.lit(False)) & (F.col(rows) > 0)
                        for exclude, rows in ((athlete_exclude, "solo_rows"), (medal_exclude, "solo_medal_rows")))
        return _edition_paired(counted.select("games", "sport", F.col("solo_athletes").alias("a"), has_a.alias("has_a"),
                                              F.col("solo_medals").alias("m"), has_m.alias("has_m")))
    a_cond = F.coalesce(is_individual(team_sports=athlete_exclude), F.lit(False))
    m_cond = F.coalesce(is_medal() & is_individual(team_sports=medal_exclude), F.lit(False))
    groups = (fact.where(a_cond | m_cond)
              .groupBy("games", "sport")
              .agg(F.count_distinct(F.when(a_cond, F.col("id"))).alias("a"),
                   F.count_if(a_cond).alias("a_rows"),
                   F.count(F.when(m_cond, F.col("id"))).alias("m"),
                   F.count_if(m_cond).alias("m_rows"))
              .withColumn("has_a", F.col("a_rows") > 0)
              .withColumn("has_m", F.col("m_rows") > 0))
    return _edition_paired(groups)


def sport_medal_ratio_matched(fact: DataFrame) -> DataFrame:
    """Per sport, means over the editions where it has medal rows, pairing
    each sport only with itself."""
    groups = (fact.where(F.col("sport").isNotNull())
              .groupBy("games", "sport")
              .agg(F.count_distinct("id").alias("a"),
                   F.count(F.when(is_medal(), F.col("id"))).alias("m"),
                   F.count_if(is_medal()).alias("medal_rows"))
              .where(F.col("medal_rows") > 0))
    return (groups.groupBy("sport")
            .agg(round2(F.avg("a")).alias("athletes_avg"), round2(F.avg("m")).alias("medals_avg"),
                 round2(ratio(F.sum("m"), F.sum("a"))).alias("medal_athlete_ratio"))
            .orderBy(F.desc_nulls_last("medal_athlete_ratio"), F.asc("sport")))
