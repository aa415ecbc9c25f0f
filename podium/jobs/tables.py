"""Jobs that load, store, update or export tables.

Each takes ``(spark, source_dir)`` and returns the stored result read back
from the catalog. Tables go to the ``podium`` namespace; their files go to a
fresh folder of the run below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.jobs.current import current_inputs, current_mart
from podium.plans import (fact as fact_plans, forecast, history, hosting, leaderboards, measurements, people, repair,
                          reports, revisions, storage)
from podium.plans.inputs import StudyInputs
from podium.plans.study import run_study as run_whole_study
from podium.sources import raw
from podium.sources.catalog import Workspace, checkpoint_to_shared_folder, replace_view

NAMESPACE = "podium"


def load_athlete_events(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, NAMESPACE)
    return storage.load_athlete_events(ws, raw.table_path(source_dir, "athlete_events"))


def load_noc_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, NAMESPACE)
    return storage.load_noc_regions(ws, raw.table_path(source_dir, "noc_regions"))


def load_host_games(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, NAMESPACE)
    return storage.load_host_games(ws, raw.table_path(source_dir, "host_games"))


def build_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the typed fact (override applied in the same projection)."""
    ws = Workspace(spark, NAMESPACE)
    i = StudyInputs.from_folder(spark, source_dir)
    return storage.store_fact(ws, i.events, i.noc_regions)


def override_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact without overrides, then correct it in place."""
    ws = Workspace(spark, NAMESPACE)
    i = StudyInputs.from_folder(spark, source_dir)
    storage.store_fact(ws, i.events, i.noc_regions, overrides={})
    return storage.override_stored_region(ws)


def describe_fact_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the stored fact, which is built first where there is none."""
    ws = Workspace(spark, NAMESPACE)
    if not ws.exists("fact"):
        build_fact(spark, source_dir)
    return ws.describe("fact").select("col_name", "data_type", "comment")


def top5_athletes(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, NAMESPACE)
    i = current_inputs(spark, source_dir)
    return ws.save(leaderboards.top5_athletes(i.fact, i.hosts), "top5_athletes")


def top5_medals(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, NAMESPACE)
    i = current_inputs(spark, source_dir)
    return ws.save(leaderboards.top5_medals(i.fact, i.hosts), "top5_medals")


def validate_raw_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store failing raw rows in a quarantine table and their counts per reason."""
    ws = Workspace(spark, NAMESPACE)
    i = StudyInputs.from_folder(spark, source_dir)
    stored = ws.save(fact_plans.validate_raw_entries(i.events, i.noc_regions), "quarantine")
    ws.save(fact_plans.reason_counts(stored), "quarantine_reasons")
    return stored


def country_edition_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the country-edition mart partitioned by edition."""
    ws = Workspace(spark, NAMESPACE)
    i = current_inputs(spark, source_dir)
    mart = reports.country_edition_mart(i.fact, i.hosts).repartition("games")
    stored = ws.save(mart, "country_edition_mart", partition_by=["games"])
    return stored.select("country", "games", "entries", "athletes", "medal_rows", "gold", "silver",
                         "bronze", "score", "is_host")


def fact_by_edition_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the fact by season and edition; rows per folder, read back from the files."""
    ws = Workspace(spark, NAMESPACE)
    i = current_inputs(spark, source_dir)
    path = ws.subfolder("fact_by_edition")
    storage.export_fact_by_edition(storage.conform_to_fact(i.fact), path)
    return storage.rows_per_folder(storage.read_fact_export(spark, path))


def append_edition_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact without the two latest editions, then append them."""
    ws = Workspace(spark, NAMESPACE)
    i = StudyInputs.from_folder(spark, source_dir)
    return storage.append_edition_results(ws, i.events, i.noc_regions, storage.latest_editions(i.events))


def apply_medal_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the current decisions into the stored fact; list unmatched decisions."""
    ws = Workspace(spark, NAMESPACE)
    i = current_inputs(spark, source_dir)
    decisions = ws.save(revisions.current_medal_decisions(i.medal_revisions), "current_medal_decisions")
    ws.save(revisions.unmatched_decisions(i.fact, decisions), "unmatched_decisions")
    revised = ws.save(revisions.apply_medal_revisions(i.fact, decisions), "revised_entries")
    ws.save(storage.conform_to_fact(revised), "fact")  # without revision_id, so that later appends fit
    return revised


def hosting_impact_athletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The athlete hosting comparison, registered as view athletes_avg_comparison."""
    i = current_inputs(spark, source_dir)
    return replace_view(hosting.hosting_impact_athletes(i.fact, i.hosts), "athletes_avg_comparison")


def hosting_impact_medals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The medal hosting comparison, registered as view medals_avg_comparison."""
    i = current_inputs(spark, source_dir)
    return replace_view(hosting.hosting_impact_medals(i.fact, i.hosts), "medals_avg_comparison")


def run_study(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_whole_study(spark, source_dir, namespace=NAMESPACE)



def medal_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every medal that revised entries have held, and when."""
    ws = Workspace(spark, NAMESPACE)
    i = current_inputs(spark, source_dir)
    return ws.save(history.medal_history(i.fact, i.medal_revisions), "medal_history")


def clean_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the repaired fact beside the fact, and the number of repairs per column."""
    ws = Workspace(spark, NAMESPACE)
    fact = current_inputs(spark, source_dir).fact
    forms = ws.save(repair.written_forms(fact), "written_forms")
    sports = ws.save(repair.event_sports(forms), "event_sports")
    ws.save(repair.count_repairs(repair.repair_entries(forms, sports)), "repair_counts")
    return ws.save(repair.merge_repeats(repair.repair_entries(fact, sports)), "clean_results")


def forecast_country_medals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the forecasts, and their errors beside those of the edition before."""
    ws = Workspace(spark, NAMESPACE)
    i = current_inputs(spark, source_dir)
    forecasts = ws.save(forecast.forecast_country_medals(i.fact, current_mart(spark, source_dir)), "medal_forecasts")
    ws.save(forecast.forecast_errors(forecasts), "medal_forecast_errors")
    return forecasts


def link_duplicate_athletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the map from athlete ids to people, for analyses that count people."""
    ws = Workspace(spark, NAMESPACE)
    checkpoint_to_shared_folder(spark)
    return ws.save(people.link_duplicate_athletes(current_inputs(spark, source_dir).fact), "athlete_people")


def athletes_over_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store one summary per country and edition, and answer every span of years from these."""
    ws = Workspace(spark, NAMESPACE)
    summaries = ws.save(people.athlete_summaries(current_inputs(spark, source_dir).fact), "athlete_summaries")
    return people.athletes_over_span(summaries)


def fill_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the estimates, their errors beside those of the mean, and the fact with its gaps filled."""
    ws = Workspace(spark, NAMESPACE)
    fact = current_inputs(spark, source_dir).fact
    estimates = ws.save(measurements.estimate_measurements(fact), "measurement_estimates")
    ws.save(measurements.estimate_errors(estimates), "measurement_errors")
    ws.save(measurements.fill_entries(fact, estimates), "filled_results")
    return estimates
