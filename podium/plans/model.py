"""Chance that an entry wins a medal, learned from earlier editions.

Features, all computed without the scored editions' medals:

* field size: entries in the same edition and event (more entrants per
  podium means a lower chance), and whether the event is a team event;
* hosting: the entry's country hosts the edition;
* history: smoothed medal rates of the entry's country, event and sport in
  the training editions, as log-odds (target encoding, so the model stays a
  handful of coefficients however many countries and events there are);
* sex and season.

The model is a logistic regression fitted by Spark ML on the training rows;
every step is a DataFrame aggregate, join or a distributed fit.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import is_medal
from podium.plans.reports import flag_home

# Editions from this year on are scored; earlier ones train the model.
SCORE_FROM_YEAR = 2016
# Weight of the overall medal rate when smoothing a group's rate (pseudo-entries).
SMOOTHING = 20.0

FEATURES = ("log_field", "inv_field", "is_team", "is_home", "country_logit", "event_logit", "sport_logit",
            "is_female", "is_winter")


def _logit(p: Column) -> Column:
    eps = F.lit(1e-6)
    q = F.least(F.greatest(p, eps), F.lit(1.0) - eps)
    return F.log(q / (F.lit(1.0) - q))


def _smoothed_rate(counts: DataFrame, key: str, prior: Column) -> DataFrame:
    """Per ``key``, the training medal rate pulled towards ``prior`` by
    SMOOTHING pseudo-entries, from the pre-aggregated ``k`` and ``n``."""
    return (counts.where(F.col("train")).groupBy(key).agg(F.sum("k").alias("k"), F.sum("n").alias("n"))
            .select(key, ((F.col("k") + prior * SMOOTHING) / (F.col("n") + SMOOTHING)).alias(f"{key}_rate")))


def medal_features(fact: DataFrame, hosts: DataFrame, score_from_year: int = SCORE_FROM_YEAR) -> DataFrame:
    """One row per fact row: id, games and event, the label, the train/score
    split and the model features.

    Field sizes, the three group rates and the overall rate all come from one
    aggregate of the rows per (edition, event, sport, country, split), which
    is checkpointed to the session's checkpoint folder. The fact is therefore
    read twice, once for that aggregate and once for the rows themselves,
    and the aggregate holds one row per group, not per entry. The lookups
    built from it have one row per edition and event, country, event or sport.
    Spark broadcasts those that it knows to be small; to attach the field size
    it usually shuffles the rows once.
    """
    rows = (flag_home(fact, hosts)
            .withColumn("label", F.coalesce(is_medal(), F.lit(False)).cast("double"))
            .withColumn("train", F.col("year") < score_from_year))
    grouped = (rows.groupBy("games", "event", "sport", "region", "train")
               .agg(F.sum("label").alias("k"), F.count(F.lit(1)).alias("n"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    # Persisted first so that writing the checkpoint does not compute it again.
    counts = grouped.checkpoint(eager=True)
    grouped.unpersist()
    field = (counts.groupBy(F.col("games").alias("f_games"), F.col("event").alias("f_event"))
                              .agg(F.sum("n").alias("field")))
    rows = (rows.join(field, (F.col("games") == F.col("f_games")) & F.col("event").eqNullSafe(F.col("f_event")), "left")
            .drop("f_games", "f_event"))
    prior = counts.where(F.col("train")).agg(F.try_divide(F.sum("k"), F.sum("n")).alias("prior"))
    prior_value = F.lit(prior.first()["prior"] or 0.0)
    for key in ("region", "event", "sport"):
        rows = rows.join(_smoothed_rate(counts, key, prior_value), key, "left")
    return rows.select(
        "id", "games", "event", "label", "train",
        F.log(F.col("field").cast("double")).alias("log_field"),
        (F.lit(1.0) / F.col("field")).alias("inv_field"),
        F.coalesce(F.lower("event").endswith("team") | F.lower("event").contains(", team"), F.lit(False))
        .cast("double").alias("is_team"),
        F.col("is_home").cast("double").alias("is_home"),
        _logit(F.coalesce("region_rate", prior_value)).alias("country_logit"),
        _logit(F.coalesce("event_rate", prior_value)).alias("event_logit"),
        _logit(F.coalesce("sport_rate", prior_value)).alias("sport_logit"),
        F.coalesce((F.col("sex") == "F").cast("double"), F.lit(0.0)).alias("is_female"),
        F.coalesce((F.col("season") == "Winter").cast("double"), F.lit(0.0)).alias("is_winter"))


def fit_medal_model(features: DataFrame) -> LogisticRegressionModel:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    train = assembler.transform(features.where(F.col("train")))
    return LogisticRegression(maxIter=50, regParam=1e-4, featuresCol="features", labelCol="label").fit(train)


def score_entries(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """One row per scored (id, games, event): whether it won and the predicted chance."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    scored = model.transform(assembler.transform(features.where(~F.col("train") & F.col("id").isNotNull())))
    p = vector_to_array("probability")[1]
    return (scored.groupBy("id", "games", "event")
            .agg((F.max("label") > 0).alias("won"), F.avg(p).alias("p_medal")))


def model_quality(scores: DataFrame, features: DataFrame) -> DataFrame:
    """Area under the ROC curve, the mean squared error of the model, and
    that of the training medal rate used as a constant."""
    base = features.where(F.col("train")).agg(F.avg("label").alias("base")).first()["base"] or 0.0
    labelled = scores.select(F.col("won").cast("double").alias("label"), F.col("p_medal"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_medal", labelCol="label",
                                        metricName="areaUnderROC").evaluate(labelled)
    return labelled.agg(
        F.lit(auc).alias("auc"),
        F.avg((F.col("p_medal") - F.col("label")) ** 2).alias("mse"),
        F.avg((F.lit(base) - F.col("label")) ** 2).alias("mse_constant"),
        F.count(F.lit(1)).alias("scored_entries"))
