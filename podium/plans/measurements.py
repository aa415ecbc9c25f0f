"""Estimates of the ages, heights and weights that entries lack.

An athlete's other editions tell most. Where there are few or none, the mean of
the sport and sex counts, then that of the sex, then that of all athletes. Each
row is left out of the sums behind its own estimates, so the errors over known
values are those to expect for missing ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASUREMENTS = ("age", "height", "weight")
#: Groups from wide to narrow, with the number of athletes for which the wider group's mean counts.
GROUPS = {"all": 0.0, "sex": 5.0, "sport": 5.0, "athlete": 0.02}


def _at_edition(measurement: str) -> Column:
    """What of a measurement stays the same over an athlete's editions: of the age, the year of birth."""
    return F.col("age") - F.col("year") if measurement == "age" else F.col(measurement)


def _expected(measurement: str) -> Column:
    expected = F.lit(None).cast("double")
    for group, wider in GROUPS.items():
        own = _at_edition(measurement) if group == "athlete" else F.col(measurement)
        total = F.col(f"{measurement}_sum_{group}") - F.coalesce(own, F.lit(0))
        others = F.col(f"{measurement}_n_{group}") - own.isNotNull().cast("long")
        if group == "athlete" and measurement == "age":
            total, others = total + others * F.col("year"), F.when(F.col("year").isNotNull(), others).otherwise(0)
        found = F.try_divide(total + F.coalesce(expected, F.lit(0.0)) * wider, others + F.lit(wider))
        expected = F.when(others > 0, found).otherwise(expected)
    return F.when(expected.isNotNull(), F.greatest(expected, F.lit(1.0)))


def estimate_measurements(fact: DataFrame) -> DataFrame:
    """One row per athlete id and edition: the smallest known age, height and weight, and an estimate of each.

    An estimate doesn't depend on the value it estimates. It is NULL only where
    no other row has the measurement, and never below 1. Entries without an id
    are left out; a missing sex or sport is a group of its own.
    """
    # Dealt by athlete once, for the rows of an edition and the sums over all editions.
    rows = (fact.where(F.col("id").isNotNull()).select("id", "games", "year", "sex", "sport", *MEASUREMENTS)
            .repartition("id").groupBy("id", "games")
            .agg(*[F.min(c).alias(c) for c in ("year", "sex", "sport", *MEASUREMENTS)]))
    totals = [f"{m}_{kind}" for m in MEASUREMENTS for kind in ("sum", "n")]
    sports = rows.groupBy(F.col("sex").alias("of_sex"), F.col("sport").alias("of_sport")).agg(
        *[F.sum(F.coalesce(m, F.lit(0))).alias(f"{m}_sum_sport") for m in MEASUREMENTS],
        *[F.count(m).alias(f"{m}_n_sport") for m in MEASUREMENTS])
    wider = {"sex": Window.partitionBy("of_sex"), "all": Window.partitionBy(F.lit(0))}  # one row per sex and sport
    sports = sports.select("*", *[F.sum(f"{t}_sport").over(w).alias(f"{t}_{g}") for g, w in wider.items() for t in totals])
    athlete = Window.partitionBy("id")  # one row per edition
    return (rows.select("*", *[F.sum(F.coalesce(_at_edition(m), F.lit(0))).over(athlete).alias(f"{m}_sum_athlete")
                               for m in MEASUREMENTS],
                        *[F.count(_at_edition(m)).over(athlete).alias(f"{m}_n_athlete") for m in MEASUREMENTS])
            .join(F.broadcast(sports), F.col("sex").eqNullSafe(F.col("of_sex")) & F.col("sport").eqNullSafe(F.col("of_sport")))
            .select("id", "games", *MEASUREMENTS, *[_expected(m).alias(f"{m}_expected") for m in MEASUREMENTS]))


def fill_entries(fact: DataFrame, estimates: DataFrame) -> DataFrame:
    """The fact with missing measurements filled, and a flag for each that says whether it is an estimate.

    A value known from another entry of the athlete at the edition is no
    estimate. Entries without an id keep their gaps. Only entries with a gap
    look up their estimates.
    """
    gaps = F.col("id").isNotNull() & F.greatest(*[F.col(m).isNull() for m in MEASUREMENTS])
    found = estimates.select(F.col("id").alias("of_id"), F.col("games").alias("of_games"),
                             *[F.col(m).alias(f"{m}_known") for m in MEASUREMENTS],
                             *[F.round(f"{m}_expected").cast("int").alias(f"{m}_expected") for m in MEASUREMENTS])
    joined = fact.where(gaps).join(found, (F.col("id") == F.col("of_id")) & (F.col("games") == F.col("of_games")), "left")
    filled = {m: F.coalesce(m, f"{m}_known", f"{m}_expected").alias(m) for m in MEASUREMENTS}
    flags = [(F.coalesce(m, f"{m}_known").isNull() & F.col(f"{m}_expected").isNotNull()).alias(f"{m}_estimated")
             for m in MEASUREMENTS]
    return (joined.select(*[filled.get(c, F.col(c)) for c in fact.columns], *flags)
            .unionByName(fact.where(~gaps).select("*", *[F.lit(False).alias(f"{m}_estimated") for m in MEASUREMENTS])))


def estimate_errors(estimates: DataFrame) -> DataFrame:
    """Per measurement, over known values: rows, root mean squared error of the estimates and of the plain mean."""
    each = F.array(*[F.struct(F.lit(m).alias("measurement"), F.col(m).alias("value"),
                              F.col(f"{m}_expected").alias("expected")) for m in MEASUREMENTS])
    error = F.col("value") - F.col("expected")
    return (estimates.select(F.inline(each)).groupBy("measurement")
            .agg(F.count("value").alias("known"), F.sqrt(F.avg(error * error)).alias("rmse"),
                 F.stddev_pop("value").alias("rmse_of_mean")))
