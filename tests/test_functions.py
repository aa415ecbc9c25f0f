"""Edge cases of the column expressions, the proportion test and empty inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from podium.functions.columns import event_type, lenient_int, percent_change, round2, safe_corr
from podium.plans.fact import audit_id_name_gap, build_fact
from podium.plans.inputs import StudyInputs
from podium.sources import raw


@pytest.mark.parametrize("text,expected", [
    ("NA", None), ("", None), ("1e2", None), ("99999999999", None), ("-", None), ("+.", None), (None, None),
    ("72.5", 72), ("-3.9", -3), (".5", 0), ("+8", 8), ("  24  ", 24), ("1996.0", 1996), ("007", 7),
    ("2147483647", 2147483647), ("2147483648", None), ("-2147483648.7", -2147483648),
])
def test_lenient_int(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(lenient_int("s")).first()[0] == expected


def test_event_type_first_rule_wins(spark):
    df = spark.createDataFrame([("Swimming Women's Mixed Relay",), ("Sailing Mixed Dinghy",),
                                ("Athletics Men's 100m",), ("Womenswear",), ("Sailing Open",), (None,)], "e string")
    assert [r[0] for r in df.select(event_type("e")).collect()] == ["Women", "Mixed", "Men", "Women", None, None]


def test_percent_change_rounds_exact_halves_up(spark):
    df = spark.createDataFrame([(8.01, 8.0), (204.69, 200.0), (7.5, 0.0), (1.0, None)], "v double, b double")
    assert [r[0] for r in df.select(percent_change("v", "b")).collect()] == [0.13, 2.35, None, None]


def test_round_half_up(spark):
    df = spark.createDataFrame([(201, 200), (1, 3), (-201, 200)], "a long, b long")
    assert [r[0] for r in df.select(round2(F.col("a") / F.col("b"))).collect()] == [1.01, 0.33, -1.01]


def test_safe_corr_constant_and_single_pair(spark):
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double")
    single = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    line = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.5), (None, 1.0)], "x double, y double")
    assert const.agg(safe_corr("x", "y")).first()[0] is None
    assert single.agg(safe_corr("x", "y")).first()[0] is None
    # Brute force over the complete pairs: the row with a NULL x is left out.
    xs, ys = [1.0, 2.0, 3.0], [2.0, 4.0, 6.5]
    mx, my = sum(xs) / 3, sum(ys) / 3
    sxy = sum((a - mx) * (b - my) for a, b in zip(xs, ys))
    expected = sxy / (sum((a - mx) ** 2 for a in xs) * sum((b - my) ** 2 for b in ys)) ** 0.5
    assert line.agg(safe_corr("x", "y")).first()[0] == pytest.approx(expected, rel=1e-12)


def test_csv_doubled_quotes_stay_one_value(spark, tmp_path):
    # Made-up names for the test, one with a quoted nickname and a comma.
    path = tmp_path / "athlete_events.csv"
    path.write_text('ID,Name,Sex\n1,"Al ""Bo"", Jr.",M\n2,Plain,F\n')
    df = raw.read_source(spark, str(path), "csv")
    assert df.columns == ["id", "name", "sex"]
    assert [tuple(r) for r in df.collect()] == [("1", 'Al "Bo", Jr.', "M"), ("2", "Plain", "F")]


@pytest.fixture
def empty_study(spark):
    events = spark.createDataFrame([], ", ".join(f"{c} string" for c in raw.EVENT_COLUMNS))
    noc = spark.createDataFrame([("AAA", "Alder", None)], "noc string, region string, notes string")
    hosts = spark.createDataFrame([("2000 Summer", "C", "Alder")], "game string, host_city string, host_country string")
    return StudyInputs(spark, events, noc, hosts)


def test_override_only_touches_mapped_code(spark):
    cols = ", ".join(f"{c} string" for c in raw.EVENT_COLUMNS)
    base = ("1", "A", "M", "20", "180", "70", "T", None, "2000 Summer", "2000", "Summer", "C", "S", "E", "NA")
    events = spark.createDataFrame([base[:7] + ("YUG",) + base[8:], base[:7] + ("SRB",) + base[8:],
                                    base[:7] + (None,) + base[8:]], cols)
    noc = spark.createDataFrame([("YUG", "Serbia", None), ("SRB", "Serbia", None)], "noc string, region string, notes string")
    got = {r["noc"]: r["region"] for r in build_fact(events, noc).collect()}
    assert got == {"YUG": "Yugoslavia", "SRB": "Serbia"}
