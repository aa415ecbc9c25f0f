"""Jobs that store, update, load and export tables: compared with reference SQL
and read back from the written files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from podium.jobs import analyses, tables
from podium.plans import fact, reports
from podium.plans.fact import FACT_SCHEMA
from podium.plans.study import StudyStepError, run_study
from tests.compare import assert_same_rows, bag, duck_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", [tables.build_fact, tables.override_region, tables.append_edition_results],
                         ids=["build_fact", "override_region", "append_edition_results"])
def test_stored_fact_equals_reference(spark, data_root, folder, job):
    src = f"{data_root}/{folder}"
    stored = job(spark, src)
    assert stored.schema == FACT_SCHEMA
    assert_same_rows(stored, src, fact.BUILD_FACT_SQL)


def test_rerun_replaces_fact(spark, data_root):
    src = f"{data_root}/sf0.001"
    first = tables.build_fact(spark, src).count()
    again = tables.build_fact(spark, src).count()
    assert first == again == spark.table("podium.fact").count()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", [(tables.validate_raw_entries, fact.VALIDATE_RAW_ENTRIES_SQL),
                                     (tables.country_edition_mart, reports.COUNTRY_EDITION_MART_SQL)],
                         ids=["validate_raw_entries", "country_edition_mart"])
def test_stored_results_match_reference(spark, data_root, folder, job, sql):
    src = f"{data_root}/{folder}"
    assert_same_rows(job(spark, src), src, sql)


def test_describe_fact_schema(spark, sf0001):
    rows = [tuple(r) for r in tables.describe_fact_schema(spark, sf0001).collect()]
    assert rows == [(f.name, f.dataType.simpleString(), None) for f in FACT_SCHEMA.fields]


@pytest.mark.parametrize("name,job", [("athlete_events", tables.load_athlete_events),
                                      ("noc_regions", tables.load_noc_regions),
                                      ("host_games", tables.load_host_games)])
def test_loads_keep_every_row_unchanged(spark, odd_dir, name, job):
    loaded = job(spark, odd_dir)
    again = job(spark, odd_dir)
    cols = ", ".join(loaded.columns)
    _, expected = duck_rows(odd_dir, f"SELECT {cols} FROM {name}")
    assert bag(again.collect()) == bag(expected)
    assert all(t == "string" for _, t in loaded.dtypes)


def test_export_round_trip(spark, odd_dir):
    counts = tables.fact_by_edition_export(spark, odd_dir)
    _, expected = duck_rows(odd_dir, fact.with_fact("SELECT season, games, count(*) FROM fact GROUP BY 1, 2"))
    assert bag(counts.collect()) == bag(expected)


def test_export_reads_back_the_fact(spark, odd_dir, tmp_path):
    from podium.plans import storage
    from podium.plans.inputs import StudyInputs

    fact_df = storage.conform_to_fact(StudyInputs.from_folder(spark, odd_dir).fact)
    path = str(tmp_path / "export")
    storage.export_fact_by_edition(fact_df, path)
    back = storage.read_fact_export(spark, path)
    assert back.schema == FACT_SCHEMA
    assert bag(back.collect()) == bag(fact_df.collect())


def test_run_study_counts_match_single_queries(spark, sf0001):
    out = {r["result"]: r["rows"] for r in tables.run_study(spark, sf0001).collect()}
    assert len(out) == 36
    assert out["athletes_by_sex"] == analyses.athletes_by_sex(spark, sf0001).count()
    assert out["hosting_impact_athletes"] == analyses.hosting_impact_athletes(spark, sf0001).count()
    assert out["sport_medal_ratio_individual"] == analyses.sport_medal_ratio_individual(spark, sf0001).count()
    for view in ("athletes_mixed_events", "medals_mixed_events", "gold_medals_mixed_events",
                 "score_mixed_events", "athletes_avg_comparison", "medals_avg_comparison"):
        assert spark.catalog.tableExists(view)
    # Run again with the analyses one at a time: same tables, same counts.
    again = {r["result"]: r["rows"] for r in run_study(spark, sf0001, namespace="podium", concurrency=1).collect()}
    assert again == out
    assert spark.table("podium.top5_athletes").where(F.col("ranking") > 5).count() == 0


def test_study_stores_what_single_queries_give(spark, sf0001):
    tables.run_study(spark, sf0001)
    assert not spark.table("podium.country_editions").isEmpty()  # counted once for most of these
    for name in ("hosting_correlation", "hosting_ab_totals", "hosting_impact_medals", "country_averages", "country_correlation",
                 "host_top5_medals_by_country", "athletes_by_sex", "sample_medals", "sample_country_entries",
                 "sample_country_medals", "mixed_mean_id_by_sport", "mixed_medal_ratio", "mixed_gold_ratio", "mixed_score_ratio",
                 "country_averages_individual", "country_correlation_individual", "sport_medal_ratio",
                 "sport_medal_ratio_individual"):
        assert bag(spark.table(f"podium.result_{name}").collect()) == bag(getattr(analyses, name)(spark, sf0001).collect())


def test_describing_and_appending_keep_a_revised_fact(spark, sf0001):
    tables.apply_medal_revisions(spark, sf0001)
    revised = bag(spark.table("podium.fact").collect())
    tables.describe_fact_schema(spark, sf0001)
    assert bag(spark.table("podium.fact").collect()) == revised
    more = spark.table("podium.fact").limit(3).collect()
    spark.createDataFrame(more, FACT_SCHEMA).write.insertInto("podium.fact")
    assert spark.table("podium.fact").count() == sum(revised.values()) + 3


def test_run_study_names_the_failing_step(spark, tmp_path):
    with pytest.raises(StudyStepError) as err:
        run_study(spark, str(tmp_path / "missing"), namespace="podium_missing")
    assert err.value.step == "load_athlete_events"
