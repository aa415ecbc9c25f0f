"""Country strengths and estimated measurements against brute force and their error limits."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from podium.jobs import analyses, tables
from podium.plans import gains, measurements, reports, strength
from podium.plans.inputs import StudyInputs
from tests.compare import bag
from tests.test_entries import entries

FOLDERS = ["sf0.01", "odd"]


def check_strengths(rows, found):
    """Contests counted pair by pair; at the maximum, the likelihood has no slope in any strength."""
    results = defaultdict(dict)
    for r in rows:
        if r["region"] is not None and r["event"] is not None:
            best = results[r["games"], r["event"]]
            best[r["region"]] = max(best.get(r["region"], 0), {"Gold": 3, "Silver": 2, "Bronze": 1}.get(r["medal"], 0))
    beaten = Counter((a, b) for best in results.values() for a in best for b in best if best[a] > best[b])
    wins, losses = Counter(), Counter()
    for (a, b), times in beaten.items():
        wins[a] += times
        losses[b] += times
    assert bag((r.country, r.wins, r.losses) for r in found) == bag(
        (c, wins[c], losses[c]) for c in {c for best in results.values() for c in best})
    s = {r.country: math.log(r.win_chance / (1 - r.win_chance)) for r in found}
    slope = {c: -v for c, v in s.items()}
    for (a, b), times in beaten.items():
        surprise = times / (1 + math.exp(s[a] - s[b]))
        slope[a] += surprise
        slope[b] -= surprise
    assert max(map(abs, slope.values()), default=0) < 1e-4


@pytest.mark.parametrize("folder", FOLDERS)
def test_strengths_are_the_most_likely(spark, data_root, folder):
    rows = StudyInputs.from_folder(spark, f"{data_root}/{folder}").fact.select("region", "event", "games", "medal").collect()
    check_strengths(rows, analyses.country_strength(spark, f"{data_root}/{folder}").collect())


def test_strengths_of_odd_entries(spark):
    rows = [{"region": r, "event": e, "games": "A", "medal": m} for r, e, m in [
        ("X", "run", "Gold"), ("X", "run", "Gold"), ("X", "run", None), ("Y", "run", "Bronze"), ("Z", "run", "gold"),
        ("Y", "jump", "Gold"), ("X", "jump", "Gold"), ("W", "swim", None), ("V", None, "Gold"), (None, "swim", "Gold")]]
    found = strength.country_strength(entries(spark, rows)).collect()
    check_strengths(rows, found)
    assert {r.country: r.win_chance for r in found}["W"] == 0.5
    assert strength.country_strength(entries(spark, [])).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_estimates_beat_the_mean(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    found = tables.fill_measurements(spark, source)
    fact = StudyInputs.from_folder(spark, source).fact
    smallest = fact.where("id is not null").groupBy("id", "games").agg(F.min("age"), F.min("height"), F.min("weight"))
    assert bag(found.select("id", "games", "age", "height", "weight").collect()) == bag(smallest.collect())
    errors = spark.table("podium.measurement_errors").collect()
    assert len(errors) == 3 and all(r.rmse <= 0.7 * r.rmse_of_mean for r in errors)
    filled = spark.table("podium.filled_results")
    assert filled.count() == fact.count()
    assert filled.where("id is not null and (age is null or height is null or weight is null)").count() == 0
    assert filled.where("height_estimated").count() > 0


def test_an_estimate_ignores_the_value_it_estimates(spark):
    draw = random.Random(3)
    rows = [{"id": draw.randrange(40), "games": str(year), "year": year, "sex": draw.choice(["M", "F", None]),
             "sport": draw.choice(["Judo", "Golf", None]), "age": draw.choice([None, 20, 31]),
             "height": draw.choice([None, 160, 190]), "weight": draw.choice([None, 55, 90])}
            for year in (1900, 1996, 2000) for _ in range(40)]
    rows = list({(r["id"], r["games"]): r for r in rows}.values())
    before = {r[:2]: r for r in measurements.estimate_measurements(entries(spark, rows)).collect()}
    for measurement in measurements.MEASUREMENTS:
        row = draw.choice([r for r in rows if r[measurement] is not None])
        for value in (None, 7, 100_000):
            changed = [{**r, measurement: value} if r is row else r for r in rows]
            after = {r[:2]: r for r in measurements.estimate_measurements(entries(spark, changed)).collect()}
            key, name = (row["id"], row["games"]), f"{measurement}_expected"
            assert after[key][name] == before[key][name]
            assert all(r[name] >= 1 for r in after.values())


def test_estimates_need_another_row(spark):
    alone = measurements.estimate_measurements(entries(spark, [{"id": 1, "games": "A", "year": 1900, "height": 170}, {"games": "A", "height": 150}]))
    assert [tuple(r) for r in alone.collect()] == [(1, "A", None, 170, None, None, None, None)]
    assert measurements.estimate_measurements(entries(spark, [])).count() == 0


def test_host_gains_add_up(spark):
    def sent(games, year, sport, n, medals):
        return [{"region": "X", "games": games, "year": year, "season": "Summer", "sport": sport,
                 "medal": "Gold" if i < medals else None} for i in range(n)]

    fact = entries(spark, [*sent("A", 1900, "Golf", 2, 1), *sent("A", 1900, "Judo", 1, 1), *sent("B", 1904, "Golf", 4, 3),
                           *sent("B", 1904, None, 2, 2), *sent("C", 1908, "Golf", 4, 1)])
    hosts = spark.createDataFrame([("B", "X"), ("B", "X"), ("C", "Y")], "game string, host_country string")
    row = gains.host_medal_gain_sources(fact, reports.country_edition_mart(fact, hosts)).collect()
    # Golf: 3 entries and 1 medal elsewhere on average, 4 and 3 at home. Judo: half a medal is gone.
    assert [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in row] == [
        ("X", "B", 5, 1.5, 2.0, round((3 / 4 + 1 / 3) / 2 - 0.5, 9), round((3 / 4 - 1 / 3) * 7 / 2, 9))]
