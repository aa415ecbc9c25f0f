"""The medals that revised entries have held over time.

Each period of an entry starts with a decision and ends with the next one, so a
medal table can be drawn up as it stood on any date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import MEDALS, is_medal
from podium.plans.revisions import ENTRY_KEY, apply_medal_revisions, keyed_revisions
from podium.plans.reports import medal_counts

NO_MEDAL = "NA"


def medal_history(fact: DataFrame, revisions: DataFrame) -> DataFrame:
    """One row per revised entry of the fact and period.

    Period 0 is the original result, the best medal among the entry's rows; each
    later one starts with a decision and holds its medal, NULL when the entry is
    struck. Of decisions taken at one time only the last counts. before_agrees
    tells whether a decision names the medal that it replaces.
    """
    decisions = (keyed_revisions(revisions).dropDuplicates(["revision_id"]).groupBy(*ENTRY_KEY, "decided_at")
                 .agg(F.max(F.struct("received_at", "revision_id", "medal_after", "medal_before")).alias("d"))
                 .select(*ENTRY_KEY, F.col("decided_at").alias("valid_from"), F.col("d.medal_after").alias("medal"),
                         F.col("d.revision_id").alias("revision_id"), F.col("d.medal_before").alias("medal_before")))
    revised = decisions.select(*ENTRY_KEY).distinct()
    rank = F.min(F.when(is_medal(), F.array_position(F.array(*[F.lit(m) for m in MEDALS]), F.col("medal"))))
    originals = (fact.select(*ENTRY_KEY, "medal").join(revised, list(ENTRY_KEY), "left_semi").groupBy(*ENTRY_KEY)
                 .agg(rank.alias("best"))
                 .select(*ENTRY_KEY, F.lit(None).cast("timestamp").alias("valid_from"),
                         F.coalesce(F.get(F.array(*[F.lit(m) for m in MEDALS]), F.col("best") - 1),
                                    F.lit(NO_MEDAL)).alias("medal"),
                         F.lit(None).cast("long").alias("revision_id"), F.lit(None).cast("string").alias("medal_before")))
    known = decisions.join(originals.select(*ENTRY_KEY), list(ENTRY_KEY), "left_semi")
    by_time = Window.partitionBy(*ENTRY_KEY).orderBy(F.asc_nulls_first("valid_from"))
    before = F.coalesce(F.lag("medal").over(by_time), F.lit(NO_MEDAL))
    return (originals.unionByName(known)
            .select(*ENTRY_KEY, (F.row_number().over(by_time) - 1).alias("period"), "medal", "valid_from",
                    F.lead("valid_from").over(by_time).alias("valid_to"), "revision_id",
                    F.when(F.col("revision_id").isNotNull(),
                           F.coalesce("medal_before", F.lit(NO_MEDAL)) == before).alias("before_agrees")))


def decisions_as_of(history: DataFrame, moment: str) -> DataFrame:
    """The decisions in force at a moment (a UTC timestamp), in the form in which they are applied to the fact."""
    at = F.lit(moment).cast("timestamp")
    return (history.where((F.col("period") > 0) & (F.col("valid_from") <= at)
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .select(*ENTRY_KEY, "medal", F.col("medal").isNull().alias("struck"), "revision_id"))


def medal_table_as_of(fact: DataFrame, history: DataFrame, moment: str) -> DataFrame:
    """Gold, silver, bronze and total medal rows per country and edition, as they stood at a moment."""
    return medal_counts(apply_medal_revisions(fact, decisions_as_of(history, moment)))
