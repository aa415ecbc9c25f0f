"""Awards, repairs, medal history, forecasts and medal factors against SQL and brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.jobs import analyses, tables
from podium.plans import awards, factors, forecast, history, repair, reports
from podium.plans.fact import FACT_COLUMNS, FACT_SCHEMA
from podium.plans.inputs import StudyInputs
from tests.compare import assert_same_rows, bag

FOLDERS = ["sf0.01", "odd"]


def entries(spark, rows):
    """A fact from dictionaries that name only the columns that matter."""
    return spark.createDataFrame([tuple(r.get(c) for c in FACT_COLUMNS) for r in rows], FACT_SCHEMA)


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_results_equal_reference(spark, data_root, folder):
    assert_same_rows(tables.clean_results(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}",
                     repair.CLEAN_RESULTS_SQL)


def test_repairing_again_changes_nothing(spark, odd_dir):
    once = tables.clean_results(spark, odd_dir)
    fact = analyses.fact_plans.build_fact(*(getattr(StudyInputs.from_folder(spark, odd_dir), n) for n in ("events", "noc_regions")))
    assert once.agg(F.sum("copies")).first()[0] == fact.count()
    again = repair.repair_entries(once, repair.event_sports(once))
    assert repair.count_repairs(again).agg(F.sum("changed")).first()[0] == 0
    assert bag(repair.merge_repeats(again).drop("copies").collect()) == bag(once.drop("copies").collect())


@pytest.fixture(scope="module")
def untidy(spark):
    """Made-up entries with blanks, unknown values and repeated rows."""
    draw = random.Random(3)
    values = {"id": [1, 2, None], "name": ["Ann", " Ann", "", None], "sex": ["F", "m", "x", None], "team": ["Alder", "Alder ", None],
              "city": ["Oslo", "  ", None], "sport": ["Rowing", " Rowing", "Sailing", None],
              "event": ["Rowing Women's Eights", "Rowing Men's Eights ", "Sailing Mixed Open", " ", None], "medal": ["Gold", None]}
    return entries(spark, [{c: draw.choice(v) for c, v in values.items()} for _ in range(900)] * 2).localCheckpoint()


def test_few_written_forms_stand_for_all_entries(untidy):
    forms = repair.written_forms(untidy)
    assert forms.agg(F.sum("entries")).first()[0] == untidy.count() > 2 * forms.count()
    sports = repair.event_sports(untidy)
    assert bag(repair.event_sports(forms).collect()) == bag(sports.collect())
    repaired = repair.repair_entries(untidy, sports)
    expected = {c: sum(r[c] != r[f"was_{c}"] for r in repaired.collect()) for c in repair.REPAIRED}
    assert all(expected.values())
    for rows in (forms, untidy):
        assert dict(map(tuple, repair.count_repairs(repair.repair_entries(rows, sports)).collect())) == expected


def test_repairs_of_no_entries_are_none(untidy):
    none = repair.written_forms(untidy.limit(0))
    assert {r.changed for r in repair.count_repairs(repair.repair_entries(none, repair.event_sports(none))).collect()} == {0}


def test_only_equal_rows_are_merged(spark, untidy):
    repaired = repair.repair_entries(untidy, repair.event_sports(untidy))
    expected = Counter(tuple(r) for r in repaired.select(*FACT_COLUMNS).collect())
    assert {tuple(r)[:-1]: r.copies for r in repair.merge_repeats(repaired).collect()} == expected
    row = {"id": 1, "name": "Ann", "games": "2000 Summer", "event": "Foil"}  # the same entry for two teams stays two rows
    two = entries(spark, [row | {"team": "Alder"}, row | {"team": "Birch"}, row | {"team": "Birch"}])
    merged = repair.merge_repeats(repair.repair_entries(two, repair.event_sports(two)))
    assert sorted((r.team, r.copies) for r in merged.collect()) == [("Alder", 1), ("Birch", 2)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_medal_awards_equal_brute_force(spark, data_root, folder):
    found, expected = analyses.medal_awards(spark, f"{data_root}/{folder}").collect(), defaultdict(lambda: [set(), set(), set()])
    for r in StudyInputs.from_folder(spark, f"{data_root}/{folder}").fact.collect():
        if r.medal in ("Gold", "Silver", "Bronze") and r.event is not None:
            award = expected[r.games, r.event, r.noc, r.team and r.team.strip(" "), r.medal]
            for values, value in zip(award, (r.region, r.sport, r.id)):
                values.update({value} - {None})
    assert len(found) == len(expected)
    for a in found:
        regions, sports, ids = expected[a.games, a.event, a.noc, a.team, a.medal]
        assert (a.country, a.sport) == (min(regions, default=None), min(sports, default=None))
        assert (a.athletes, a.members) == (sorted(ids), len(ids))


def test_a_team_medal_is_one_award(spark):
    row = {"games": "2000 Summer", "event": "Rowing Eights", "noc": "AAA", "region": "Alder", "medal": "Gold"}
    rows = [row | {"id": 2, "team": "Alder "}, row | {"id": 1, "team": "Alder"}, row | {"id": 1, "team": "Alder"},
            row | {"id": 3, "team": "Alder-2"}, row | {"team": None}]
    found = awards.medal_awards(entries(spark, rows))
    assert {(a.team, tuple(a.athletes), a.members) for a in found.collect()} == {("Alder", (1, 2), 2), ("Alder-2", (3,), 1), (None, (), 0)}
    assert awards.awards_by_country(found).select("gold", "total").collect() == [(3, 3)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_medal_history_equals_brute_force(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    inputs = StudyInputs.from_folder(spark, source)
    best, order = {}, ["Gold", "Silver", "Bronze", "NA"]
    for r in inputs.fact.select("id", "games", "event", "medal").collect():
        if None not in r[:3]:
            key, medal = tuple(r[:3]), r.medal if r.medal in order else "NA"
            best[key] = min(best.get(key, "NA"), medal, key=order.index)
    periods = defaultdict(dict)
    for r in sorted({(r.decided_at, r.received_at, r.revision_id, r.id.strip(), r.games, r.event, r.medal_before, r.medal_after)
                     for r in inputs.medal_revisions.collect()}, key=lambda r: r[:3]):
        if r[3].isdigit() and (int(r[3]), *r[4:6]) in best:
            periods[int(r[3]), *r[4:6]][r[0]] = r
    expected = []
    for key, decided in periods.items():
        times = [None, *sorted(decided), None]
        expected.append((*key, 0, best[key], None, times[1], None, None))
        before = best[key]
        for i, at in enumerate(times[1:-1], 1):
            _, _, revision, *_, named, after = decided[at]
            expected.append((*key, i, after, at, times[i + 1], revision, (named or "NA") == (before or "NA")))
            before = after
    found = tables.medal_history(spark, source)
    assert bag(found.collect()) == bag(expected)

    last = found.where("period > 0 and valid_to is null").select("id", "games", "event", "medal", "revision_id")
    current = analyses.current_medal_decisions(spark, source).select(last.columns)
    assert last.exceptAll(current).count() == 0
    final = history.medal_table_as_of(inputs.fact, found, "2100-01-01T00:00:00Z")
    revised = reports.medal_counts(analyses.apply_medal_revisions(spark, source))
    assert bag(final.collect()) == bag(revised.collect())
    first = history.medal_table_as_of(inputs.fact, found, "1900-01-01T00:00:00Z")
    assert bag(first.collect()) == bag(reports.medal_counts(inputs.fact).collect())


def test_medal_table_as_of_a_day_between_two_decisions(spark):
    key = {"id": 1, "games": "2000 Summer", "event": "Luge"}
    fact = entries(spark, [key | {"region": "Alder", "medal": "Gold"}])
    feed = spark.createDataFrame([(1, "1", "2000 Summer", "Luge", "Gold", None, "2001-01-01", "2001-01-02"),
                                  (2, "1", "2000 Summer", "Luge", "NA", "Silver", "2003-01-01", "2003-01-02")],
                                 "revision_id long, id string, games string, event string, medal_before string, "
                                 "medal_after string, decided_at string, received_at string")
    feed = feed.withColumns({c: F.col(c).cast("timestamp") for c in ("decided_at", "received_at")})
    held = history.medal_history(fact, feed)
    count = lambda day: [tuple(r)[2:] for r in history.medal_table_as_of(fact, held, day).collect()]
    assert (count("2000-06-01"), count("2002-06-01"), count("2004-06-01")) == ([(1, 0, 0, 1)], [], [(0, 1, 0, 1)])


@pytest.mark.parametrize("folder", FOLDERS)
def test_forecasts_beat_the_edition_before(spark, data_root, folder):
    forecasts = tables.forecast_country_medals(spark, f"{data_root}/{folder}")
    errors = {r.forecast: r for r in spark.table("podium.medal_forecast_errors").collect()}
    assert errors["predicted"].mae < errors["medals_last"].mae
    assert errors["predicted"].rmse <= 0.9 * errors["medals_last"].rmse
    assert forecasts.where("predicted < 0 or predicted is null or isnan(predicted) or medals_last is null").count() == 0


def test_forecasts_use_no_later_medals(spark, sf0001):
    inputs = StudyInputs.from_folder(spark, sf0001)
    latest = inputs.fact.agg(F.max("year")).first()[0]
    changed = inputs.fact.withColumn("medal", F.when(F.col("year") == latest, "Gold").otherwise(F.col("medal")))
    a, b = (forecast.forecast_country_medals(f, reports.country_edition_mart(f, inputs.hosts)) for f in (inputs.fact, changed))
    assert bag(a.select("country", "games", "medals_last", "predicted").collect()) == bag(
        b.select("country", "games", "medals_last", "predicted").collect())
    assert a.agg(F.sum("medals")).first() != b.agg(F.sum("medals")).first()


def dense_factors(rows, hosts):
    """Ordinary least squares with every constant as a column, by singular values."""
    teams = defaultdict(set)
    for r in rows:
        teams[r["region"], r["games"]].add(r["id"])
    used = [r for r in rows if r["sex"] in ("M", "F")]
    earlier = [[e for e in rows if e["id"] == r["id"] and e["year"] < r["year"]] for r in used]
    columns = [[((r["games"], r["region"]) in hosts) for r in used], [len(teams[r["region"], r["games"]]) for r in used],
               [r["age"] for r in used], [r["sex"] == "F" for r in used], [len({e["games"] for e in es}) for es in earlier],
               [any(e["medal"] == "Gold" for e in es) for es in earlier]]
    for c in ("region", "sport", "games"):
        columns += [[r[c] == v for r in used] for v in sorted({r[c] for r in used})]
    x, y = np.array(columns, float).T, np.array([r["medal"] == "Gold" for r in used], float)
    _, values, axes = np.linalg.svd(x, full_matrices=True)
    rank = int((values > 1e-9 * values[0]).sum())
    free = np.abs(axes[rank:, :6]).max(axis=0, initial=0) > 1e-7
    inverse = np.linalg.pinv(x, rcond=1e-9)
    beta = inverse @ y
    variance = ((y - x @ beta) ** 2).sum() / (len(y) - rank)
    error = np.sqrt(variance * np.diag(inverse @ inverse.T))
    return [(None, None) if free[i] else (beta[i], error[i]) for i in range(6)], len(used)


@pytest.mark.parametrize("sex_by_sport", [False, True], ids=["full", "sex follows from sport"])
def test_medal_factors_equal_a_dense_solve(spark, sex_by_sport):
    draw, rows = random.Random(3), []
    for i in range(400):
        year, sport, person = draw.choice([2000, 2004, 2008, 2012]), draw.choice("XYZ"), draw.randrange(90)
        sex = ("F" if sport == "X" else "M") if sex_by_sport else draw.choice(["F", "M", "M", None])
        rows.append({"id": person, "region": "ABCDE"[person % 5], "sport": sport, "games": f"{year} Summer", "year": year,
                     "age": draw.randrange(16, 40), "sex": sex, "medal": draw.choice(["Gold", "NA", "NA"])})
    hosts = {("2000 Summer", "A"), ("2004 Summer", "B"), ("2012 Summer", "A")}
    fact = entries(spark, rows)
    mart = reports.country_edition_mart(fact, spark.createDataFrame(sorted(hosts), "game string, host_country string"))
    expected, used = dense_factors(rows, hosts)
    found = factors.medal_factors(fact, mart).collect()
    assert [r.factor for r in found] == list(factors.FACTORS) and {r.entries for r in found} == {used}
    for row, (coefficient, error) in zip(found, expected):
        if coefficient is None:
            assert row.coefficient is None and row.std_error is None
        else:
            assert row.coefficient == pytest.approx(coefficient, abs=1e-9) and row.std_error == pytest.approx(error, rel=1e-6)
    assert (found[3].coefficient is None) == sex_by_sport


def test_medal_factors_without_entries(spark):
    fact = entries(spark, [])
    mart = reports.country_edition_mart(fact, spark.createDataFrame([], "game string, host_country string"))
    assert {tuple(r)[1:] for r in factors.medal_factors(fact, mart).collect()} == {(None, None, 0)}
