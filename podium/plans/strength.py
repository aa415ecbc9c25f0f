"""How strong countries are, by whom they beat in events that both entered.

Medal totals favour countries that enter everything. Here each staging of an
event is a set of contests between its countries, and a country's strength says
how likely it is to do better than another one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import medal_points

#: Largest slope of the likelihood that counts as none, and the most Newton steps taken to get there.
FLAT, STEPS = 1e-10, 200


def contests(fact: DataFrame) -> DataFrame:
    """winner, loser, times: how often a country's best medal in an event beat another's.

    Only countries with a medal can win, so a staging of an event gives a few
    rows for each country in it. Equal results count for neither side.
    """
    results = (fact.where(F.col("region").isNotNull() & F.col("event").isNotNull()).groupBy("games", "event", "region")
               .agg(F.max(medal_points()).alias("result")))
    won = results.where("result > 0").select("games", "event", F.col("region").alias("winner"), F.col("result").alias("best"))
    return (won.join(results, ["games", "event"]).where(F.col("best") > F.col("result"))
            .groupBy("winner", F.col("region").alias("loser")).agg(F.count(F.lit(1)).alias("times")))


def fit_strengths(wins: np.ndarray) -> np.ndarray:
    """Strengths that maximise the contests' log-likelihood minus half the sum of their squares.

    wins[i, j] says how often i beat j. The function is strictly concave, so
    Newton steps, halved while they lead down, reach its only maximum.
    """
    def value(s: np.ndarray) -> float:
        return -(wins * np.logaddexp(0, s[None] - s[:, None])).sum() - s @ s / 2

    strength, played = np.zeros(len(wins)), wins + wins.T
    for _ in range(STEPS):
        chance = np.exp(-np.logaddexp(0, strength[None] - strength[:, None]))
        slope = wins.sum(axis=1) - (played * chance).sum(axis=1) - strength
        if np.abs(slope).max(initial=0) <= FLAT * max(1.0, played.sum()):
            break
        weight = played * chance * chance.T
        step = np.linalg.solve(np.diag(weight.sum(axis=1) + 1) - weight, slope)
        now = value(strength)
        while value(strength + step) < now - 1e-12 * abs(now):
            step /= 2
        strength = strength + step
    return strength


def country_strength(fact: DataFrame) -> DataFrame:
    """One row per country: contests won and lost, and its chance to beat a country of mean strength.

    A country without contests has the mean strength. The fit gets one number
    for each pair of countries that met, however many results there are.
    """
    spark = fact.sparkSession
    entered = fact.where(F.col("region").isNotNull() & F.col("event").isNotNull())
    countries = sorted(r.region for r in entered.select("region").distinct().collect())
    place = {c: i for i, c in enumerate(countries)}
    wins = np.zeros((len(countries), len(countries)))
    for r in contests(fact).collect():
        wins[place[r.winner], place[r.loser]] = r.times
    chance = 1 / (1 + np.exp(-fit_strengths(wins)))
    rows = [(c, int(wins[i].sum()), int(wins[:, i].sum()), float(chance[i])) for c, i in place.items()]
    return spark.createDataFrame(rows, "country string, wins long, losses long, win_chance double")
