"""A 20-entry study small enough to check by hand.

Three countries (Alder, Birch, Cedar) compete in three editions, each hosted
by one of them; code ZZZ is unknown and its entry is dropped. The expected
values below were worked out by hand from the definitions.
"""

from __future__ import annotations

import pytest

from podium.plans import countries, leaderboards, reports, samples, sports, trends
from podium.plans.inputs import StudyInputs

# Made-up entries for the test: id, sex, code, edition, sport, event, medal.
ENTRIES = """\
1,F,AAA,2000 Summer,Athletics,Athletics Women 100m,Gold
1,F,AAA,2000 Summer,Athletics,Athletics Women 200m,Silver
2,M,AAA,2000 Summer,Sailing,Sailing Mixed Dinghy,Gold
3,F,AAA,2000 Summer,Sailing,Sailing Mixed Dinghy,Gold
4,M,BBB,2000 Summer,Sailing,Sailing Mixed Dinghy,Bronze
7,M,CCC,2000 Summer,Cricket,Cricket Men Cricket,Silver
8,M,CCC,2000 Summer,Athletics,Athletics Men 100m,NA
1,F,AAA,2004 Summer,Athletics,Athletics Women 100m,Bronze
4,M,BBB,2004 Summer,Sailing,Sailing Mixed Dinghy,Silver
5,F,BBB,2004 Summer,Fencing,Fencing Women Foil Team,Gold
6,M,BBB,2004 Summer,Hockey,Hockey Men Hockey,NA
10,M,BBB,2004 Summer,Hockey,Hockey Men Hockey,NA
8,M,CCC,2004 Summer,Athletics,Athletics Men 100m,Gold
8,M,CCC,2004 Summer,Athletics,Athletics Men 200m,Bronze
2,M,AAA,2006 Winter,Luge,Luge Mixed Doubles,NA
3,F,AAA,2006 Winter,Luge,Luge Mixed Doubles,NA
5,F,BBB,2006 Winter,Luge,Luge Open Singles,NA
9,F,CCC,2006 Winter,Luge,Luge Women Team Sprint,Gold
12,F,CCC,2006 Winter,Luge,Luge Women Singles,NA
11,M,ZZZ,2006 Winter,Luge,Luge Men Singles,Gold
"""


@pytest.fixture(scope="module")
def study(spark):
    rows = []
    for line in ENTRIES.splitlines():
        i, sex, noc, games, sport, event, medal = line.split(",")
        year, season = games.split(" ")
        rows.append((i, f"Athlete {i}", sex, "NA", "NA", "NA", "NA", noc, games, year, season, "NA",
                     sport, event, medal))
    cols = "id,name,sex,age,height,weight,team,noc,games,year,season,city,sport,event,medal".split(",")
    events = spark.createDataFrame(rows, ",".join(f"{c} string" for c in cols))
    noc = spark.createDataFrame([("AAA", "Alder", None), ("BBB", "Birch", None), ("CCC", "Cedar", None)],
                                "noc string, region string, notes string")
    hosts = spark.createDataFrame([("2000 Summer", "City A", "Alder"), ("2004 Summer", "City B", "Birch"),
                                   ("2006 Winter", "City C", "Cedar")],
                                  "game string, host_city string, host_country string")
    return StudyInputs(spark, events, noc, hosts)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, v) for v in r))


def test_fact_drops_unknown_code(study):
    assert study.fact.count() == 19


@pytest.mark.parametrize("fn,expected", [
    (countries.country_averages, [("Alder", 2.0, 2.5), ("Birch", 2.0, 1.5), ("Cedar", 1.67, 1.33)]),
    (countries.country_correlation, [(0.61,)]),
    (countries.country_averages_individual, [("Alder", 2.0, 2.5), ("Birch", 1.0, 1.0), ("Cedar", 1.67, 1.5)]),
    (countries.country_correlation_individual, [(0.99,)]),
    (sports.sport_medal_ratio, [("Athletics", 1.71, 2.57, 1.5), ("Cricket", 2.0, 1.0, 0.5), ("Fencing", 1.5, 1.0, 0.67),
                                ("Luge", 5.0, 1.0, 0.2), ("Sailing", 1.71, 1.86, 1.08)]),
    (sports.sport_medal_ratio_individual, [("Athletics", 1.8, 2.4, 1.33), ("Luge", 5.0, 1.0, 0.2),
                                           ("Sailing", 1.8, 2.2, 1.22)]),
    (sports.sport_medal_ratio_matched, [("Athletics", 2.0, 2.5, 1.25), ("Cricket", 1.0, 1.0, 1.0),
                                        ("Fencing", 1.0, 1.0, 1.0), ("Luge", 5.0, 1.0, 0.2), ("Sailing", 2.0, 2.0, 1.0)]),
])
def test_fact_analyses(study, fn, expected):
    assert rows(fn(study.fact)) == expected


def test_leaderboards_and_placings(study):
    top_a = leaderboards.top5_athletes(study.fact, study.hosts)
    got = {(r["games"], r["ranking"]): (r["country"], r["athletes"]) for r in top_a.collect()}
    assert got == {("2000 Summer", 1): ("Alder", 3), ("2000 Summer", 2): ("Cedar", 2), ("2000 Summer", 3): ("Birch", 1),
                   ("2004 Summer", 1): ("Birch", 4), ("2004 Summer", 2): ("Alder", 1), ("2004 Summer", 3): ("Cedar", 1),
                   ("2006 Winter", 1): ("Alder", 2), ("2006 Winter", 2): ("Cedar", 2), ("2006 Winter", 3): ("Birch", 1)}
    top_m = leaderboards.top5_medals(study.fact, study.hosts)
    got = {(r["games"], r["ranking"]): (r["country"], r["medals"]) for r in top_m.collect()}
    assert got == {("2000 Summer", 1): ("Alder", 4), ("2000 Summer", 2): ("Birch", 1), ("2000 Summer", 3): ("Cedar", 1),
                   ("2004 Summer", 1): ("Birch", 2), ("2004 Summer", 2): ("Cedar", 2), ("2004 Summer", 3): ("Alder", 1),
                   ("2006 Winter", 1): ("Cedar", 1)}
    assert rows(leaderboards.host_first_athletes(top_a)) == [(2,)]
    assert rows(leaderboards.host_top5_athletes(top_a)) == [(3,)]
    assert rows(leaderboards.host_first_medals(top_m)) == [(3,)]
    assert rows(leaderboards.host_top5_medals(top_m)) == [(3,)]
    assert rows(leaderboards.host_first_athletes_by_country(top_a)) == [("Alder", 1), ("Birch", 1)]
    for by_country in (leaderboards.host_top5_athletes_by_country(top_a),
                       leaderboards.host_first_medals_by_country(top_m),
                       leaderboards.host_top5_medals_by_country(top_m)):
        assert rows(by_country) == [("Alder", 1), ("Birch", 1), ("Cedar", 1)]


def test_samples(study):
    editions = ["2000 Summer", "2004 Summer"]
    assert rows(samples.sample_medals(study.fact, ["2000 Summer"])) == [
        ("Alder", "2000 Summer", 4), ("Birch", "2000 Summer", 1), ("Cedar", "2000 Summer", 1)]
    assert rows(samples.sample_country_entries(study.fact, ["Cedar"], editions)) == [
        ("Cedar", "2000 Summer", 2), ("Cedar", "2004 Summer", 2)]
    medals = samples.sample_country_medals(study.fact, ["Cedar"], editions)
    assert [tuple(r) for r in medals.collect()] == [("Cedar", "2004 Summer", 2), ("Cedar", "2000 Summer", 1)]


def test_edition_growth(study):
    got = rows(trends.edition_growth(study.fact))
    assert got == [
        ("2000 Summer", "Summer", 2000, 7, 6, 3, 5, None, None, None, None, None, None),
        ("2004 Summer", "Summer", 2004, 7, 6, 3, 6, "2000 Summer", 0, 0, 0, 1, 0.0),
        ("2006 Winter", "Winter", 2006, 5, 5, 3, 4, None, None, None, None, None, None),
    ]


def test_athlete_repeat_medal_rate(study):
    got = rows(trends.athlete_repeat_medal_rate(study.fact))
    assert got == [
        ("Athletics", "F", 1, 2, 1, 1, 1.0),
        ("Athletics", "M", 1, 1, 0, 0, None),
        ("Cricket", "M", 1, 1, 0, 0, None),
        ("Fencing", "F", 1, 1, 0, 0, None),
        ("Luge", "F", 1, 1, 0, 0, None),
        ("Sailing", "F", 1, 1, 0, 0, None),
        ("Sailing", "M", 2, 3, 1, 1, 1.0),
    ]


def test_athlete_repeat_medal_rate_odd_rows(spark):
    # Made-up careers: a repeated row, a medal followed by no medal, an
    # edition with an unknown year (sorted last) and a row without an id.
    fact = spark.createDataFrame([
        (1, "M", "Rowing", "1990 Summer", 1990, "Gold"),
        (1, "M", "Rowing", "1990 Summer", 1990, "Gold"),
        (1, "M", "Rowing", "1994 Summer", 1994, None),
        (1, "M", "Rowing", "1998 Summer", 1998, "Silver"),
        (2, "M", "Rowing", "1990 Summer", 1990, "Bronze"),
        (2, "M", "Rowing", "1994 Summer", None, "Gold"),
        (None, "M", "Rowing", "1990 Summer", 1990, "Gold"),
    ], "id int, sex string, sport string, games string, year int, medal string")
    assert rows(trends.athlete_repeat_medal_rate(fact)) == [("Rowing", "M", 2, 4, 2, 1, 0.5)]


def test_host_medal_rate_by_offset(study):
    # Summer editions are numbered 2000 -> 1, 2004 -> 2; Winter 2006 -> 1.
    # Alder (2000) is seen at offsets 0 and +1, Birch (2004) at -1 and 0,
    # Cedar (2006) at 0 only. Medal rows per edition: 6, 5 and 1.
    got = rows(trends.host_medal_rate_by_offset(study.fact, study.hosts))
    assert got == [
        (-1, 1, 1, 1, 1.0, pytest.approx(1 / 6)),
        (0, 3, 10, 7, 0.7, pytest.approx(7 / 12)),
        (1, 1, 1, 1, 1.0, pytest.approx(1 / 5)),
    ]


def test_medal_concentration_by_edition(study):
    # Medal rows per country: 2000 Alder 4, Birch 1, Cedar 1; 2004 Alder 1,
    # Birch 2, Cedar 2 (a tie for first); 2006 Cedar 1 (ZZZ is dropped).
    got = rows(reports.medal_concentration_by_edition(study.fact))
    assert got == [
        ("2000 Summer", "Summer", 2000, 6, 3, 6, 1.0, pytest.approx(18 / 36)),
        ("2004 Summer", "Summer", 2004, 5, 3, 5, 1.0, pytest.approx(9 / 25)),
        ("2006 Winter", "Winter", 2006, 1, 1, 1, 1.0, 1.0),
    ]
    leaders = {r["games"]: (r["top_medals"], r["top_share"])
               for r in reports.medal_concentration_by_edition(study.fact, top=1).collect()}
    assert leaders == {"2000 Summer": (4, pytest.approx(4 / 6)), "2004 Summer": (2, 0.4), "2006 Winter": (1, 1.0)}
