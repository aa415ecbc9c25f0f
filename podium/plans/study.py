"""The whole study as one repeatable job.

Loads the three raw tables, stores the fact once, stores both leaderboards,
registers the named views, and computes every analysis from the stored
tables into a table of its own, result_<name>. The result lists each analysis
with its stored row count. A step that
fails stops the run and names the step.

The analyses are independent Spark jobs over the stored fact, so a few of
them are submitted at a time from driver threads; the scheduler then fills
executors that one job's small final stages would leave idle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from podium.functions.columns import is_mixed_event
from podium.plans import countries, hosting, leaderboards, participation, samples, sports, storage
from podium.plans.fact import DEFAULT_OVERRIDES
from podium.plans.samples import SAMPLE_EDITIONS
from podium.sources import raw
from podium.sources.catalog import Workspace, replace_view


class StudyStepError(RuntimeError):
    """A step of the study failed; ``step`` names it."""

    def __init__(self, step: str, cause: BaseException):
        super().__init__(f"study step '{step}' failed: {cause}")
        self.step = step


# Analyses whose jobs run at the same time.
CONCURRENT_RESULTS = 4

T = TypeVar("T")


def _step(name: str, fn: Callable[[], T]) -> T:
    try:
        return fn()
    except Exception as exc:
        raise StudyStepError(name, exc) from exc


def run_study(spark: SparkSession, source_dir: str, namespace: str = "podium", fmt: str = "parquet",
              editions: Sequence[str] = SAMPLE_EDITIONS, sample_countries: Sequence[str] | None = None,
              overrides: Mapping[str, str] = DEFAULT_OVERRIDES, root: str | None = None,
              concurrency: int = CONCURRENT_RESULTS) -> DataFrame:
    """Run the study from ``source_dir`` into ``namespace``; one row per result.

    ``sample_countries`` defaults to the host countries of ``editions``.
    Rerunning stores the same tables again under fresh files and gives the
    same output. ``concurrency`` bounds how many analyses run at once (1 runs
    them one after another).
    """
    ws = Workspace(spark, namespace, root)
    events = _step("load_athlete_events", lambda: storage.load_athlete_events(
        ws, raw.table_path(source_dir, "athlete_events", fmt), fmt))
    noc = _step("load_noc_regions", lambda: storage.load_noc_regions(
        ws, raw.table_path(source_dir, "noc_regions", fmt), fmt))
    host_games = _step("load_host_games", lambda: storage.load_host_games(
        ws, raw.table_path(source_dir, "host_games", fmt), fmt))
    fact = _step("build_fact", lambda: storage.store_fact(ws, events, noc, overrides))
    hosts = _step("hosts", lambda: host_games.select("game", "host_country"))
    # What countries did at each edition is counted once, for all results that need no more than that.
    editions_of = _step("country_editions", lambda: ws.save(leaderboards.country_editions(fact), "country_editions"))
    top_a = _step("top5_athletes", lambda: ws.save(
        leaderboards.rank_countries(editions_of, hosts, "athletes"), "top5_athletes"))
    top_m = _step("top5_medals", lambda: ws.save(
        leaderboards.rank_countries(editions_of.where("medals > 0"), hosts, "medals"), "top5_medals"))
    known = editions_of.where("region is not null")
    means = _step("hosting_means", lambda: ws.save(
        hosting.arm_means(hosting.edition_arms(known, hosts)), "hosting_means"))
    averages = _step("country_averages", lambda: ws.save(
        countries.edition_means(known.withColumnRenamed("entries", "athlete_rows")), "country_averages"))
    # Both reports on individual events, and both on sports, need the same counts with other sports left out.
    solo = _step("individual_editions", lambda: ws.save(countries.individual_editions(fact), "individual_editions"))
    sport_counts = _step("sport_editions", lambda: ws.save(sports.sport_editions(fact), "sport_editions"))
    # Few entries are in mixed events; the results about these read no others.
    mixed = _step("mixed_entries", lambda: ws.save(
        fact.where(is_mixed_event()).select("id", "sex", "games", "sport", "event", "medal"), "mixed_entries"))

    views = {
        "athletes_mixed_events": lambda: participation.mixed_athletes(fact),
        "medals_mixed_events": lambda: participation.mixed_medals(fact),
        "gold_medals_mixed_events": lambda: participation.mixed_gold_medals(fact),
        "score_mixed_events": lambda: participation.mixed_score(fact),
        "athletes_avg_comparison": lambda: hosting.athletes_impact(means),
        "medals_avg_comparison": lambda: hosting.medals_impact(means),
    }
    for name, make in views.items():
        _step(name, lambda make=make, name=name: replace_view(make(), name))

    countries_list: DataFrame | Sequence[str] = (
        list(sample_countries) if sample_countries is not None else samples.sample_countries(hosts, editions))
    results: dict[str, Callable[[], DataFrame]] = {
        "athletes_by_sex": lambda: participation.athletes_by_sex(fact),
        "medals_by_sex": lambda: participation.medals_by_sex(fact),
        "summer_participation": lambda: participation.summer_participation(fact),
        "winter_participation": lambda: participation.winter_participation(fact),
        "mixed_mean_id_by_sport": lambda: participation.mixed_mean_id_by_sport(mixed),
        "athletes_by_event_type": lambda: participation.athletes_by_event_type(fact),
        "mixed_medal_ratio": lambda: participation.mixed_medal_ratio(mixed),
        "mixed_gold_ratio": lambda: participation.mixed_gold_ratio(mixed),
        "mixed_score_ratio": lambda: participation.mixed_score_ratio(mixed),
        "sample_medals": lambda: samples.sample_medals(fact, editions, editions_of),
        "sample_country_entries": lambda: samples.sample_country_entries(fact, countries_list, editions, editions_of),
        "sample_country_medals": lambda: samples.sample_country_medals(fact, countries_list, editions, editions_of),
        "top5_athletes": lambda: top_a,
        "top5_medals": lambda: top_m,
        "host_first_athletes": lambda: leaderboards.host_first_athletes(top_a),
        "host_top5_athletes": lambda: leaderboards.host_top5_athletes(top_a),
        "host_first_athletes_by_country": lambda: leaderboards.host_first_athletes_by_country(top_a),
        "host_top5_athletes_by_country": lambda: leaderboards.host_top5_athletes_by_country(top_a),
        "hosting_impact_athletes": lambda: spark.table("athletes_avg_comparison"),
        "hosting_impact_athletes_stats": lambda: hosting.impact_stats(spark.table("athletes_avg_comparison")),
        "host_first_medals": lambda: leaderboards.host_first_medals(top_m),
        "host_top5_medals": lambda: leaderboards.host_top5_medals(top_m),
        "host_first_medals_by_country": lambda: leaderboards.host_first_medals_by_country(top_m),
        "host_top5_medals_by_country": lambda: leaderboards.host_top5_medals_by_country(top_m),
        "hosting_impact_medals": lambda: spark.table("medals_avg_comparison"),
        "hosting_impact_medals_stats": lambda: hosting.impact_stats(spark.table("medals_avg_comparison")),
        "hosting_impact_side_by_side": lambda: hosting.impacts_side_by_side(means),
        "hosting_averages_side_by_side": lambda: hosting.averages_side_by_side(means),
        "hosting_correlation": lambda: hosting.averages_correlation(hosting.averages_side_by_side(means)),
        "hosting_ab_totals": lambda: hosting.averages_totals(hosting.averages_side_by_side(means)),
        "country_averages": lambda: averages,
        "country_correlation": lambda: countries.correlation_of_means(averages),
        "country_averages_individual": lambda: countries.country_averages_individual(fact, counted=solo),
        "country_correlation_individual": lambda: countries.country_correlation_individual(fact, solo),
        "sport_medal_ratio": lambda: sports.sport_medal_ratio(fact, sport_counts),
        "sport_medal_ratio_individual": lambda: sports.sport_medal_ratio_individual(fact, counted=sport_counts),
    }
    def count(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, int]:
        name, make = item
        return name, _step(name, lambda: ws.save(make(), f"result_{name}").count())

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        counts = list(pool.map(count, results.items()))
    schema = StructType([StructField("result", StringType()), StructField("rows", LongType())])
    return spark.createDataFrame(counts, schema)
