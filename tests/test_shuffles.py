"""Joins and groupings that move few rows of a large table, seen in the bytes that their plans shuffle."""

from __future__ import annotations

import pytest
from podium.plans import measurements, people, repair
from tests.test_entries import entries

ROWS = 3000


def shuffled_bytes(df) -> int:
    """Runs a query; the size of all rows that it dealt out anew."""
    df.collect()

    def walk(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return walk(node.plan())
        own = node.metrics().apply("dataSize").value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(walk(node.children().apply(i)) for i in range(node.children().size()))

    return walk(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def fact(spark, tmp_path):
    """Made-up entries; the last one comes twice."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [{"id": i, "name": f"Athlete number {i}", "games": "2000 Summer", "year": 2000, "event": "Rowing Eights", "sport": "Rowing",
             "sex": "M", "age": 20, "height": 180, "weight": None if i % 100 == 0 else 80, "medal": "Gold"} for i in range(ROWS)]
    entries(spark, [*rows, rows[-1]]).write.parquet(f"{tmp_path}/fact")
    yield spark.read.parquet(f"{tmp_path}/fact")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def decisions(spark):
    rows = [(i, "2000 Summer", "Rowing Eights", None if i % 2 else "Silver", bool(i % 2), i) for i in (1, 2, 3, ROWS + 5)]
    return spark.createDataFrame(rows, "id int, games string, event string, medal string, struck boolean, revision_id long")


def test_single_rows_are_not_brought_together(fact):
    merged = repair.merge_repeats(fact)
    assert shuffled_bytes(merged) < 100 * ROWS
    assert merged.count() == ROWS and [tuple(r) for r in merged.where("copies > 1").select("id", "copies").collect()] == [(ROWS - 1, 2)]


def test_complete_entries_need_no_estimate(spark, fact):
    estimates = spark.createDataFrame([(0, "2000 Summer", 20, 180, None, 21.0, 181.0, 79.0)],
                                      "id int, games string, age int, height int, weight int, "
                                      "age_expected double, height_expected double, weight_expected double")
    filled = measurements.fill_entries(fact, estimates)
    assert shuffled_bytes(filled) < 20 * ROWS and filled.count() == ROWS + 1
    assert filled.where("weight_estimated").select("id", "weight").collect() == [(0, 79)]


def test_spans_share_the_summaries_of_their_years(spark):
    # Made-up athletes, each at one edition: 40 years have 820 spans.
    rows = entries(spark, [{"id": i, "games": f"{1900 + i % 40}", "year": 1900 + i % 40, "region": "Alder"} for i in range(4000)])
    summaries = people.athlete_summaries(rows).localCheckpoint()
    found = people.athletes_over_span(summaries)
    held = summaries.selectExpr("sum(length(athletes))").first()[0]
    assert shuffled_bytes(found) < 5 * held + 100_000
    assert found.count() == 820 and found.where("entries != 100 * (to_year - from_year + 1)").count() == 0
