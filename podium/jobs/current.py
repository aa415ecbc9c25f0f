"""Stored tables that follow their input files.

The first analysis of a folder stores the typed fact; later ones scan the stored
table. A stamp of the input files (names, sizes, times) is kept with it, so a
changed input gives a new table and an unchanged one is never read twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from podium.plans import reports, storage
from podium.plans.inputs import StudyInputs
from podium.sources import raw
from podium.sources.catalog import Workspace

NAMESPACE = "podium"
FACT_SOURCES = ("athlete_events", "noc_regions")


def current_table(spark: SparkSession, source_dir: str, name: str, sources: Sequence[str],
                  make: Callable[[], DataFrame]) -> DataFrame:
    """Table ``name`` of the inputs in ``source_dir``, made again if files of ``sources`` have changed.

    Each folder has a table of its own. Without a shared folder
    (``spark.checkpoint.dir``) nothing is stored, and the result is computed.
    """
    if not spark.conf.get("spark.checkpoint.dir", None):
        return make()
    ws = Workspace(spark, NAMESPACE)
    stored = f"{name}_of_{hashlib.sha256(source_dir.rstrip('/').encode()).hexdigest()[:12]}"
    stamp = ws.files_stamp([raw.table_path(source_dir, s) for s in sources])
    if not ws.exists(stored) or ws.property(stored, "input_stamp") != stamp:
        ws.save(make(), stored)
        ws.set_property(stored, "input_stamp", stamp)
    return ws.table(stored)


def current_inputs(spark: SparkSession, source_dir: str) -> StudyInputs:
    """The inputs of a folder, with the stored fact."""
    inputs = StudyInputs.from_folder(spark, source_dir)
    inputs.fact = current_table(spark, source_dir, "fact", FACT_SOURCES,
                                lambda: storage.conform_to_fact(inputs.fact))
    return inputs


def current_leaderboard(spark: SparkSession, source_dir: str, name: str,
                        rank: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """A stored table that ``rank`` makes from the fact and hosts of a folder."""

    def make() -> DataFrame:
        inputs = current_inputs(spark, source_dir)
        return rank(inputs.fact, inputs.hosts)

    return current_table(spark, source_dir, name, [*FACT_SOURCES, "host_games"], make)


def current_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored country-edition mart of a folder."""
    return current_leaderboard(spark, source_dir, "country_edition_mart", reports.country_edition_mart)
