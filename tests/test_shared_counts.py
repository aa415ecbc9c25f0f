"""Reports that share stored counts give the same as from all entries, and read no entries."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from podium.functions.columns import TEAM_SPORTS, TEAM_SPORTS_WITH_CRICKET
from podium.plans import countries, leaderboards, samples, sports
from tests.compare import bag
from tests.test_entries import entries


@pytest.fixture(scope="module")
def rows():
    """Made-up entries: few athletes who return in other events, unknown values in every column, repeated rows."""
    draw = random.Random(7)
    values = {"id": [*range(25), None], "region": ["Alder", "Birch", "Cedar", None], "games": ["2000 Summer", "2004 Summer", None],
              "sport": ["Athletics", "Cricket", "Hockey", "Fencing", None], "event": ["100 metres", "Relay Team", "Foil", None],
              "medal": ["Gold", "Silver", "NA", None]}
    found = [{c: draw.choice(v) for c, v in values.items()} for _ in range(600)]
    return found + found[:50]


@pytest.fixture(scope="module")
def fact(spark, rows):
    return entries(spark, rows).localCheckpoint()


def test_reports_from_counts_read_no_entries(fact):
    none, solo = fact.limit(0), countries.individual_editions(fact)
    by_sport, by_country = sports.sport_editions(fact), leaderboards.country_editions(fact)
    editions, named = ["2000 Summer", "1996 Summer"], ["Alder", "Cedar"]
    for report, counted, given in ((countries.country_averages_individual, solo, {}), (countries.country_correlation_individual, solo, {}),
                                   (sports.sport_medal_ratio, by_sport, {}), (sports.sport_medal_ratio_individual, by_sport, {}),
                                   (samples.sample_medals, by_country, {"editions": editions}),
                                   (samples.sample_country_entries, by_country, {"editions": editions, "countries": named}),
                                   (samples.sample_country_medals, by_country, {"editions": editions, "countries": named})):
        expected = report(fact, **given).collect()
        assert expected and bag(report(none, counted=counted, **given).collect()) == bag(expected), report.__name__


def test_individual_editions_equal_brute_force(fact, rows):
    expected = defaultdict(lambda: [set(), 0, 0, set(), 0, 0])
    for r in rows:
        if None in (r["region"], r["sport"], r["event"]) or r["event"].lower().endswith("team"):
            continue
        for i, excluded in enumerate(sorted([TEAM_SPORTS, TEAM_SPORTS_WITH_CRICKET])):
            if r["sport"] not in excluded:
                group = expected[r["region"], r["games"]]
                group[3 * i] |= {r["id"]} - {None}
                group[3 * i + 1] += 1
                group[3 * i + 2] += r["medal"] in ("Gold", "Silver")
    found = {(r.region, r.games): [r.athletes_0, r.athlete_rows_0, r.medals_0, r.athletes_1, r.athlete_rows_1, r.medals_1]
             for r in countries.individual_editions(fact).collect()}
    assert found == {k: [len(a), b, c, len(d), e, f] for k, (a, b, c, d, e, f) in expected.items()}


def test_no_entries_give_no_counts(fact):
    none = fact.limit(0)
    assert countries.individual_editions(none).count() == sports.sport_editions(none).count() == 0
