"""Forecast of the medals that countries win at an edition, from earlier ones.

A country is expected to win what it usually wins away from home, and a host as
many more as earlier hosts did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIRST_YEAR = 2016
#: Earlier editions of the season that show what a country usually wins.
USUAL_EDITIONS = 6


def forecast_country_medals(fact: DataFrame, mart: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Forecasts for editions from ``first_year`` on: country, games, medals, medals_last, predicted.

    Every country that entered an earlier edition of the season has a row.
    ``medals`` are those won, ``medals_last`` those of the season's edition
    before. A forecast uses earlier years and the hosts, nothing else.
    ``mart`` is the country-edition mart; the fact only dates the editions.
    """
    editions = (fact.groupBy("games").agg(F.min("season").alias("season"), F.min("year").alias("year"))
                .withColumn("number", F.row_number().over(Window.partitionBy("season").orderBy("year", "games"))))
    results = (mart.where(F.col("country").isNotNull()).join(editions, "games")
               .select("country", "season", "number", "games", "medal_rows"))
    first = results.groupBy("country", "season").agg(F.min("number").alias("first"))
    hosts = mart.where("is_host").select("country", "games", F.lit(1).alias("home"))
    # From its first edition on, a country has a row for every edition of the season.
    panel = (first.join(editions, "season").where(F.col("number") >= F.col("first"))
             .join(results.select("country", "games", "medal_rows"), ["country", "games"], "left")
             .join(hosts, ["country", "games"], "left")
             .select("country", "season", "games", "year", "number", "first", F.coalesce("medal_rows", F.lit(0)).alias("medals"),
                     F.coalesce("home", F.lit(0)).alias("home")))
    by_time = Window.partitionBy("country", "season").orderBy("number")
    away = F.avg(F.when(F.col("home") == 0, F.col("medals"))).over(by_time.rowsBetween(-USUAL_EDITIONS, -1))
    panel = (panel.withColumn("medals_last", F.lag("medals").over(by_time))
             .withColumn("usual", F.coalesce(away, F.lit(0.0))).where(F.col("number") > F.col("first")))
    gains = (panel.groupBy("year").agg(F.sum((F.col("medals") - F.col("usual")) * F.col("home")).alias("gain"),
                                       F.sum("home").alias("hostings")))
    before = Window.orderBy("year").rangeBetween(Window.unboundedPreceding, -1)  # one row per year
    gains = gains.select("year", F.coalesce(F.try_divide(F.sum("gain").over(before), F.sum("hostings").over(before)),
                                            F.lit(0.0)).alias("host_gain"))
    return (panel.where(F.col("year") >= first_year).join(gains, "year")
            .select("country", "games", "medals", "medals_last",
                    F.greatest(F.lit(0.0), F.col("usual") + F.col("home") * F.col("host_gain")).alias("predicted")))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute and root mean squared error of ``predicted`` and of ``medals_last``: forecast, mae, rmse."""
    errors = forecasts.select(*[(F.col(c) - F.col("medals")).alias(c) for c in ("predicted", "medals_last")])
    return (errors.unpivot([], ["predicted", "medals_last"], "forecast", "error").groupBy("forecast")
            .agg(F.avg(F.abs("error")).alias("mae"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse")))
