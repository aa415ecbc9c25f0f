"""Athletes as people: those with several ids, and how many a country sent over several years."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from podium.operators.components import least_connected


def _name_words(name: str) -> str:
    """The words of a name without accents, in lower case and in order."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M").lower()
    return " ".join(sorted("".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " "
                                   for c in plain).split()))


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """What two spellings of a name have in common; Spark has no Unicode decomposition of its own."""
    return names.map(_name_words, na_action="ignore")


def link_duplicate_athletes(fact: DataFrame) -> DataFrame:
    """The person behind every id: id, person_id (the person's smallest id) and ids (how many it has).

    Ids match when they share a name (the same words in any order, whatever
    the accents), have the same known sex, and birth years at most one apart.
    Chains of matches are one person. Ids are compared by (name, sex, birth
    year), so a name that thousands share costs no more than its birth years.
    """
    sex = F.upper("sex")
    people = (fact.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.min(F.col("year") - F.col("age")).alias("born"), F.min(F.when(sex.isin("M", "F"), sex)).alias("sex"),
                   F.max(F.when(sex.isin("M", "F"), sex)).alias("other_sex"), F.collect_set("name").alias("names")))
    block = ["name", "sex", "born"]
    named = (people.where(F.col("born").isNotNull() & (F.col("sex") == F.col("other_sex")))
             .select("id", "sex", "born", F.explode("names").alias("spelling"))
             .withColumn("name", name_key("spelling")).where(F.col("name") != "").select("id", *block).distinct().checkpoint())
    years = named.groupBy(*block).agg(F.min("id").alias("least"))
    by_year = Window.partitionBy("name", "sex").orderBy("born")
    apart = F.coalesce(F.col("born") - F.lag("born").over(by_year) > 1, F.lit(True))
    runs = (years.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(by_year))
            .withColumn("first", F.min("least").over(Window.partitionBy("name", "sex", "run"))))
    links = named.join(runs.select(*block, "first"), block).where("id != first").select("id", "first")
    found = (people.select("id").join(least_connected(links), "id", "left")
             .select("id", F.coalesce("least", "id").alias("person_id")))
    return found.join(found.groupBy("person_id").agg(F.count(F.lit(1)).alias("ids")), "person_id").select("id", "person_id", "ids")


#: Size of the athlete summaries: 2**14 registers give a standard error of 0.8%.
SUMMARY_BITS = 14


def athlete_summaries(fact: DataFrame) -> DataFrame:
    """One mergeable summary of athletes per country and edition: country, games, year, athletes, entries."""
    return (fact.where(F.col("year").isNotNull()).groupBy(F.col("region").alias("country"), "games", "year")
            .agg(F.hll_sketch_agg("id", F.lit(SUMMARY_BITS)).alias("athletes"), F.count(F.lit(1)).alias("entries")))


def all_spans(summaries: DataFrame) -> DataFrame:
    """Every pair of years with results, from_year <= to_year."""
    years = summaries.select("year").distinct()
    return (years.select(F.col("year").alias("from_year")).join(years.select(F.col("year").alias("to_year")),
                                                                F.col("from_year") <= F.col("to_year")))


def athletes_over_span(summaries: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """Estimated distinct athletes and exact entries of each country over spans of years.

    Reads the summaries alone. An athlete of several editions counts once.
    spans has from_year and to_year; by default all pairs of years.
    """
    spans = all_spans(summaries) if spans is None else spans.select("from_year", "to_year").distinct()
    starts = spans.groupBy("from_year").agg(F.collect_list("to_year").alias("ends"))
    # In order, since an estimate depends a little on the order of its unions.
    held = summaries.groupBy("country").agg(
        F.array_sort(F.collect_list(F.struct("year", "games", "athletes", "entries"))).alias("held"))
    held = held.repartition(summaries.sparkSession.sparkContext.defaultParallelism, "country")  # few bytes, but much work

    def add_year(sums: Column, year: Column) -> Column:
        union = F.coalesce(F.hll_union(sums["athletes"], year["athletes"]), year["athletes"])
        entries = sums["entries"] + year["entries"]
        span = lambda athletes: F.array(F.struct(year["year"].alias("year"), F.hll_sketch_estimate(athletes).alias("athletes"),
                                                 entries.alias("entries")))
        return F.transform(F.array(union), lambda athletes: F.struct(  # names the union, so that it is made once
            athletes.alias("athletes"), entries.alias("entries"), F.concat(sums["spans"], span(athletes)).alias("spans")))[0]

    # A span that ends a year later needs one more union, not one for each of its years.
    nothing = F.struct(F.lit(None).cast("binary").alias("athletes"), F.lit(0).cast("long").alias("entries"),
                       F.array().cast("array<struct<year: int, athletes: bigint, entries: bigint>>").alias("spans"))
    later = F.filter("held", lambda year: year["year"] >= F.col("from_year"))
    answers = F.aggregate(later, nothing, add_year, lambda sums: F.transform("ends", lambda end: F.struct(
        end.alias("to_year"), F.try_element_at(F.filter(sums["spans"], lambda span: span["year"] <= end), F.lit(-1)).alias("last"))))
    return (held.join(F.broadcast(starts)).select("country", "from_year", F.inline(answers)).where(F.col("last").isNotNull())
            .select("country", "from_year", "to_year", F.col("last.athletes").cast("double").alias("athletes_estimate"),
                    F.col("last.entries").alias("entries")))
