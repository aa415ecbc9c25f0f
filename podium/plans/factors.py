"""Which factors raise an entry's chance of a medal, all else being equal.

A linear model of winning a medal, with a constant for each country, sport and
edition. Entries are first reduced to sums per (country, sport, edition); all
sums of products that the solver needs come from these few rows.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import is_medal
from podium.operators.regression import least_squares

FACTORS = ("home", "team_size", "age", "female", "earlier_editions", "earlier_medal")
CONSTANTS = ("region", "sport", "games")


def entry_factors(fact: DataFrame, mart: DataFrame) -> DataFrame:
    """Entries with a known id, country, sport, age and sex: their factors and ``medal`` (1 or 0).

    An athlete's earlier editions come from one row per athlete, which holds the
    distinct editions entered. ``mart`` is the country-edition mart: a small
    table that Spark can send to every task.
    """
    entries = fact.where(F.col("id").isNotNull()).select("id", "region", "sport", "games", "year", "age", "sex",
                                                         F.coalesce(is_medal(), F.lit(False)).alias("won"))
    careers = entries.groupBy("id").agg(F.collect_set(F.struct("games", "year", "won")).alias("career"))
    used = entries.where(F.col("region").isNotNull() & F.col("sport").isNotNull() & F.col("age").isNotNull()
                         & F.col("sex").isin("M", "F"))
    countries = mart.select(F.col("country").alias("region"), "games", F.col("athletes").alias("team_size"),
                            F.col("is_host").cast("long").alias("home"))
    earlier = F.expr("filter(career, e -> e.year < year)")
    return (used.join(careers, "id").withColumn("earlier", earlier).join(countries, ["region", "games"])
            .select(*CONSTANTS, "home", "team_size", F.col("age").cast("long").alias("age"),
                    (F.col("sex") == "F").cast("long").alias("female"),
                    F.size(F.array_distinct("earlier.games")).cast("long").alias("earlier_editions"),
                    F.exists("earlier", lambda e: e.won).cast("long").alias("earlier_medal"),
                    F.col("won").cast("long").alias("medal")))


def medal_factors(fact: DataFrame, mart: DataFrame) -> DataFrame:
    """One row per factor: coefficient, std_error and the number of entries used.

    Coefficient and error are NULL where the entries don't determine them. The
    driver receives one row per pair of constants (a country at an edition, say).
    """
    measures = (*FACTORS, "medal")
    pairs = [*((a, a) for a in measures), *combinations(measures, 2)]
    sums = [F.sum(a).alias(a) for a in measures]
    products = [F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs]
    cells = (entry_factors(fact, mart).groupBy(*CONSTANTS)
             .agg(F.count(F.lit(1)).alias("entries"), *sums, *products))
    kept = ["entries", *measures, *(f"{a}*{b}" for a, b in pairs)]
    sets = [[], *([c] for c in CONSTANTS), *(list(p) for p in combinations(CONSTANTS, 2))]
    rows = (cells.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in CONSTANTS])
            .agg(*[F.sum(c).alias(c) for c in kept]).collect())
    return _solve(fact, rows)


def _solve(fact: DataFrame, rows: list) -> DataFrame:
    keys = {r: [(c, r[c]) for c in CONSTANTS if r[c] is not None] for r in rows}
    constants = {key[0]: i for i, key in enumerate(k for k in keys.values() if len(k) == 1)}
    whole = next((r for r, k in keys.items() if not k and r.entries), None)
    entries = whole.entries if whole else 0
    found = np.full((2, len(FACTORS)), np.nan)
    if entries:
        groups = np.zeros((len(constants), len(constants)))
        across, outcome = np.zeros((len(FACTORS), len(constants))), np.zeros(len(constants))
        for row, key in keys.items():
            at = [constants[k] for k in key]
            if len(at) == 1:
                groups[at[0], at[0]], outcome[at[0]] = row.entries, row.medal
                across[:, at[0]] = [row[f] for f in FACTORS]
            elif at:
                groups[at[0], at[1]] = groups[at[1], at[0]] = row.entries
        square = np.array([[float(whole[f"{a}*{b}"] if f"{a}*{b}" in whole else whole[f"{b}*{a}"]) for b in FACTORS]
                           for a in FACTORS])
        fit = least_squares(square, groups, across, np.array([float(whole[f"{a}*medal"]) for a in FACTORS]), outcome,
                            float(whole["medal*medal"]), entries)
        found = np.array([fit.coefficients, fit.errors])
    table = [(name, *(None if np.isnan(v) else float(v) for v in found[:, i]), entries) for i, name in enumerate(FACTORS)]
    return fact.sparkSession.createDataFrame(table, "factor string, coefficient double, std_error double, entries long")
