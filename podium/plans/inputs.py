"""The inputs of one study, with the fact and dimensions prepared once."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.plans.fact import DEFAULT_OVERRIDES, build_fact
from podium.sources import raw


class StudyInputs:
    """Raw results, both dimensions and the revision feed of one study.

    ``fact`` and ``hosts`` are lazy DataFrames: nothing is read until an
    analysis runs, and Spark prunes each scan to the columns that analysis
    uses.
    """

    def __init__(self, spark: SparkSession, events: DataFrame | None = None, noc_regions: DataFrame | None = None,
                 host_games: DataFrame | None = None, medal_revisions: DataFrame | None = None,
                 overrides: Mapping[str, str] = DEFAULT_OVERRIDES, folder: str | None = None, fmt: str = "parquet"):
        self.spark = spark
        self._given = {"events": events, "noc_regions": noc_regions, "host_games": host_games,
                       "medal_revisions": medal_revisions}
        self._folder, self._fmt = folder, fmt
        self.overrides = dict(overrides)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet",
                    overrides: Mapping[str, str] = DEFAULT_OVERRIDES) -> StudyInputs:
        """Inputs read from ``<folder>/<table>.<fmt>``, each only when first used."""
        return cls(spark, overrides=overrides, folder=folder, fmt=fmt)

    def _input(self, name: str, reader) -> DataFrame:
        if self._given[name] is None:
            if self._folder is None:
                raise ValueError(f"input {name} was neither given nor can be read from a folder")
            self._given[name] = reader(self.spark, self._folder, self._fmt)
        return self._given[name]

    @property
    def events(self) -> DataFrame:
        return self._input("events", raw.read_events)

    @property
    def noc_regions(self) -> DataFrame:
        return self._input("noc_regions", raw.read_noc_regions)

    @property
    def host_games(self) -> DataFrame:
        return self._input("host_games", raw.read_host_games)

    @property
    def medal_revisions(self) -> DataFrame:
        return self._input("medal_revisions", raw.read_medal_revisions)

    @cached_property
    def fact(self) -> DataFrame:
        """The typed fact, built lazily from the raw rows."""
        return build_fact(self.events, self.noc_regions, self.overrides)

    @cached_property
    def hosts(self) -> DataFrame:
        """``(game, host_country)`` of every host row, broadcast when small."""
        return self.host_games.select(F.col("game"), F.col("host_country"))
