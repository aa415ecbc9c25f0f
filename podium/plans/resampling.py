"""Resampling tests of the hosting effect.

Both tests first reduce the fact to small per-country or per-(country,
edition) aggregates, then replicate those aggregates with ``explode`` over a
replicate number. Random draws come from a hash of (seed, replicate, key), so
a task that is retried after an executor loss draws the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import is_medal
from podium.plans.hosting import hosting_impact_athletes

REPLICATES = 1000
SEED = 20240

# Cumulative probabilities of a Poisson(1) count at 0, 1, ..., 9.
_POISSON1_CDF = (0.36787944117144233, 0.7357588823428847, 0.9196986029286058, 0.9810118431238462,
                 0.9963401531726563, 0.9994058151824183, 0.9999167588507297, 0.9999897508033592,
                 0.9999988747974380, 0.9999998874797436)


def hash_uniform(*cols: Column) -> Column:
    """A uniform number in [0, 1) from a hash of the given columns."""
    h = F.xxhash64(*cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def poisson1(u: Column) -> Column:
    """Inverse-CDF draw of a Poisson(1) count from a uniform ``u``."""
    expr = None
    for k, cdf in enumerate(_POISSON1_CDF):
        expr = F.when(u < cdf, F.lit(k)) if expr is None else expr.when(u < cdf, F.lit(k))
    return expr.otherwise(F.lit(len(_POISSON1_CDF)))


def replicate(df: DataFrame, replicates: int) -> DataFrame:
    """Each row once per replicate number 1..replicates, as column ``rep``."""
    return df.withColumn("rep", F.explode(F.sequence(F.lit(1), F.lit(replicates))))


def bootstrap_mean(values: DataFrame, value: str, key: str, replicates: int = REPLICATES,
                   seed: int = SEED, level: float = 0.95) -> DataFrame:
    """Poisson bootstrap interval of the mean of ``value`` over the rows (units ``key``).

    Each replicate weights every unit by an independent Poisson(1) count,
    which approximates resampling units with replacement and needs no
    coordination between tasks. Replicate 0 gives every unit weight 1 and
    yields the observed mean.
    """
    units = values.where(F.col(value).isNotNull()).select(key, value)
    weighted = (replicate(units, replicates)
                .withColumn("w", poisson1(hash_uniform(F.lit(seed), F.col("rep"), F.col(key))))
                .unionByName(units.withColumn("rep", F.lit(0)).withColumn("w", F.lit(1))))
    means = (weighted.groupBy("rep")
             .agg(F.try_divide(F.sum(F.col("w") * F.col(value)), F.sum("w").cast("double")).alias("m"),
                  F.count(F.lit(1)).alias("n")))
    tail = (1.0 - level) / 2.0
    draws = F.when(F.col("rep") > 0, F.col("m"))
    return means.agg(F.max(F.when(F.col("rep") == 0, F.col("m"))).alias("mean_impact"),
                     F.percentile(draws, tail).alias("ci_low"), F.percentile(draws, 1.0 - tail).alias("ci_high"),
                     F.lit(level).alias("level"),
                     F.max(F.when(F.col("rep") == 0, F.col("n"))).alias("units"),
                     F.count(draws).alias("replicates"))


def hosting_impact_bootstrap(fact: DataFrame, hosts: DataFrame, replicates: int = REPLICATES,
                             seed: int = SEED) -> DataFrame:
    """95% interval of the mean athlete hosting impact, resampling host countries."""
    impacts = hosting_impact_athletes(fact, hosts)
    return bootstrap_mean(impacts, "impact_of_hosting", "country", replicates, seed)


def hosting_permutation_test(fact: DataFrame, hosts: DataFrame, replicates: int = REPLICATES,
                             seed: int = SEED) -> DataFrame:
    """One-sided permutation test that home entries win medals more often.

    Statistic: medal rows per entry at home minus away, over hosted editions.
    Each replicate shuffles the host labels across the host rows, so every
    edition gets the host of another edition; home entries are then those of
    the relabelled host. The totals per edition do not change, so a replicate
    only needs the home sums. p = (1 + replicates at least as large as the
    observed statistic) / (1 + replicates).
    """
    host_rows = hosts.where(F.col("host_country").isNotNull()).select("game", "host_country")
    hosted_games = host_rows.select(F.col("game").alias("games")).distinct()
    per_edition = (fact.where(F.col("region").isNotNull())
                   .join(hosted_games, "games", "left_semi")
                   .groupBy("region", "games")
                   .agg(F.count(F.lit(1)).alias("entries"), F.count_if(is_medal()).alias("medals")))
    totals = per_edition.agg(F.sum("entries").alias("t_entries"), F.sum("medals").alias("t_medals"))

    # Within each replicate, host rows in label order are paired position by
    # position with the same rows in a hashed random order. Identical host
    # rows are interchangeable, so ties between them do not change a result.
    reps = replicate(host_rows, replicates)
    by_rep = Window.partitionBy("rep")
    games_order = reps.withColumn("pos", F.row_number().over(by_rep.orderBy("game", "host_country")))
    draw = hash_uniform(F.lit(seed), F.col("rep"), F.col("game"), F.col("host_country"))
    label_order = (reps.withColumn("pos", F.row_number().over(by_rep.orderBy(draw, "game", "host_country")))
                   .select("rep", "pos", F.col("host_country").alias("label")))
    permuted = (games_order.join(label_order, ["rep", "pos"])
                .select("rep", "game", F.col("label").alias("host_country")))
    observed = host_rows.withColumn("rep", F.lit(0))
    assignments = observed.unionByName(permuted.select("game", "host_country", "rep")).distinct()

    home = (assignments.join(per_edition, (F.col("game") == F.col("games")) & (F.col("host_country") == F.col("region")))
            .groupBy("rep").agg(F.sum("entries").alias("he"), F.sum("medals").alias("hm")))
    per_rep = (assignments.select("rep").distinct().join(home, "rep", "left")
               .select("rep", F.coalesce("he", F.lit(0)).alias("he"), F.coalesce("hm", F.lit(0)).alias("hm")))
    rows = per_rep.unionByName(totals.select(F.lit(-1).alias("rep"), F.col("t_entries").alias("he"),
                                             F.col("t_medals").alias("hm")))
    summary = rows.agg(
        F.max(F.when(F.col("rep") == -1, F.col("he"))).alias("te"),
        F.max(F.when(F.col("rep") == -1, F.col("hm"))).alias("tm"),
        F.max(F.when(F.col("rep") == 0, F.col("he"))).alias("obs_he"),
        F.max(F.when(F.col("rep") == 0, F.col("hm"))).alias("obs_hm"),
        F.collect_list(F.when(F.col("rep") > 0, F.struct("he", "hm"))).alias("draws"))

    def diff(he: Column, hm: Column) -> Column:
        return (F.try_divide(hm.cast("double"), he)
                - F.try_divide((F.col("tm") - hm).cast("double"), F.col("te") - he))

    with_diffs = summary.select(
        F.try_divide(F.col("obs_hm").cast("double"), F.col("obs_he")).alias("home_rate"),
        F.try_divide((F.col("tm") - F.col("obs_hm")).cast("double"), F.col("te") - F.col("obs_he")).alias("away_rate"),
        diff(F.col("obs_he"), F.col("obs_hm")).alias("observed_diff"),
        F.transform("draws", lambda d: diff(d["he"], d["hm"])).alias("null_diffs"))
    return with_diffs.select(
        "home_rate", "away_rate", "observed_diff", F.size("null_diffs").alias("permutations"),
        ((F.size(F.filter("null_diffs", lambda x: x >= F.col("observed_diff"))) + 1)
         / (F.size("null_diffs") + 1).cast("double")).alias("p_value"))
