"""Repair of the fact: tidy text, values that follow from the event, repeated rows.

An event belongs to one sport and often to one sex, so these can be filled in
where an entry lacks them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import event_type
from podium.operators.matching import split_by_partner
from podium.plans.fact import FACT_COLUMNS, with_fact

#: Columns that lose blanks around their text.
TIDIED = ("name", "team", "city", "sport", "event")
REPAIRED = (*TIDIED, "sex")
#: Columns that tell entries apart. The others nearly always follow from these.
TELLING = ("id", "name", "age", "height", "weight", "games", "event", "medal")


def _tidy_text(c: str) -> Column:
    return F.nullif(F.trim(c), F.lit(""))


def _tidy(fact: DataFrame) -> DataFrame:
    """The fact, or :func:`written_forms` of it, with tidy text and sex; the columns as they were follow as was_<name>."""
    tidy = {c: _tidy_text(c) for c in TIDIED}
    kind, sex = event_type(tidy["event"]), F.upper("sex")
    tidy["sex"] = F.when(sex.isin("M", "F"), sex).when(kind == "Women", "F").when(kind == "Men", "M")
    return fact.select(*[tidy.get(c, F.col(c)).alias(c) for c in (*FACT_COLUMNS, "entries") if c in fact.columns],
                       *[F.col(c).alias(f"was_{c}") for c in REPAIRED])


def written_forms(fact: DataFrame) -> DataFrame:
    """The ways in which event, sport and sex are written, each with its number of ``entries``.

    These few rows tell the sports of events and the number of repairs, so that
    neither needs a pass of its own over the fact. A name, team or city that the
    repair changes is a blank here, any other is NULL.
    """
    changed = [F.when(~_tidy_text(c).eqNullSafe(F.col(c)), F.lit(" ")).alias(c) for c in ("name", "team", "city")]
    return fact.groupBy("event", "sport", "sex", *changed).agg(F.count(F.lit(1)).alias("entries"))


def event_sports(fact: DataFrame) -> DataFrame:
    """The sport of every event whose entries name exactly one: event_key, event_sport.

    ``fact`` may be :func:`written_forms`.
    """
    return (_tidy(fact).where(F.col("event").isNotNull()).groupBy(F.col("event").alias("event_key"))
            .agg(F.min("sport").alias("event_sport"), F.max("sport").alias("other"))
            .where(F.col("event_sport") == F.col("other")).select("event_key", "event_sport"))


def repair_entries(fact: DataFrame, sports: DataFrame) -> DataFrame:
    """Every fact row repaired, with its former values. ``sports`` is :func:`event_sports`,
    best stored first: Spark then knows how small it is."""
    missing = F.when(F.col("sport").isNull(), F.col("event"))  # only these rows look their event up
    return (_tidy(fact).join(sports, missing == F.col("event_key"), "left")
            .withColumn("sport", F.coalesce("sport", "event_sport")).drop("event_key", "event_sport"))


def merge_repeats(repaired: DataFrame) -> DataFrame:
    """The distinct repaired rows, with ``copies``, the number of fact rows of each.

    Hashes of the telling columns show which rows may occur twice; only these
    are brought together and compared in full.
    """
    rows = repaired.select(*FACT_COLUMNS, F.xxhash64(*TELLING).alias("row_hash"))
    repeated = rows.groupBy("row_hash").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    repeats, single = split_by_partner(rows, repeated, ["row_hash"])
    merged = repeats.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return merged.unionByName(single.select(*FACT_COLUMNS, F.lit(1).cast("long").alias("copies")))


def count_repairs(repaired: DataFrame) -> DataFrame:
    """How many values of each column the repair changed: column, changed.

    Repaired :func:`written_forms` count with their ``entries``.
    """
    entries = F.col("entries") if "entries" in repaired.columns else F.lit(1)
    changed = {c: F.when(~F.col(c).eqNullSafe(F.col(f"was_{c}")), entries) for c in REPAIRED}
    counts = repaired.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(c) for c, n in changed.items()])
    return counts.unpivot([], list(REPAIRED), "column", "changed")


# Reference SQL (DuckDB).
CLEAN_RESULTS_SQL = with_fact("""
WITH t AS (
  SELECT * REPLACE (nullif(trim(name, ' '), '') AS name, nullif(trim(team, ' '), '') AS team,
                    nullif(trim(city, ' '), '') AS city, nullif(trim(sport, ' '), '') AS sport,
                    nullif(trim(event, ' '), '') AS event) FROM fact),
s AS (SELECT event, min(sport) AS only_sport FROM t WHERE event IS NOT NULL GROUP BY event HAVING count(DISTINCT sport) = 1),
r AS (
  SELECT id, name, CASE WHEN upper(sex) IN ('M', 'F') THEN upper(sex) WHEN lower(t.event) LIKE '%women%' THEN 'F'
                        WHEN lower(t.event) LIKE '%mixed%' THEN NULL WHEN lower(t.event) LIKE '% men%' THEN 'M' END AS sex,
         age, height, weight, team, noc, region, games, year, season, city, coalesce(sport, only_sport) AS sport,
         t.event, medal
  FROM t LEFT JOIN s ON t.event = s.event)
SELECT *, count(*) AS copies FROM r GROUP BY ALL
""")
