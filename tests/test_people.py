"""People behind athlete ids, and athletes over spans of years, against brute force."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from podium.jobs import tables
from podium.plans import people
from podium.plans.inputs import StudyInputs
from tests.compare import bag
from tests.test_entries import entries


def brute_people(rows):
    names, sexes, born = defaultdict(set), defaultdict(set), {}
    for r in rows:
        i = r["id"]
        if i is None:
            continue
        plain = "".join(c for c in unicodedata.normalize("NFD", r.get("name") or "") if not unicodedata.combining(c)).lower()
        names[i].add(tuple(sorted(re.findall(r"[^\W_]+", plain))))
        sexes[i].update({(r.get("sex") or "").upper()} & {"M", "F"})
        if r.get("year") is not None and r.get("age") is not None:
            born[i] = min(born.get(i, 9999), r["year"] - r["age"])
    groups = {i: {i} for i in names}
    known = [i for i in names if len(sexes[i]) == 1 and i in born]
    shared = defaultdict(list)
    for i in known:
        for name in names[i] - {()}:
            shared[name, *sexes[i]].append(i)
    for ids in shared.values():
        for a in ids:
            for b in ids:
                if abs(born[a] - born[b]) <= 1 and groups[a] is not groups[b]:
                    groups[a] |= groups[b]
                    for c in groups[b]:
                        groups[c] = groups[a]
    return bag((i, min(g), len(g)) for i, g in groups.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_linked_ids_equal_brute_force(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    rows = [r.asDict() for r in StudyInputs.from_folder(spark, source).fact.collect()]
    assert bag(tables.link_duplicate_athletes(spark, source).collect()) == brute_people(rows)


def test_planted_duplicates_and_namesakes(spark):
    draw, rows = random.Random(1), []
    # Made-up athletes: few names in many spellings, so that chains and namesakes are common.
    spellings = [["José Núñez", "Nunez, Jose", "JOSE nuñez"], ["Ann Lee", "Lee Ann", "Ann-Lee"], ["Åsa Berg"], [None], ["--"]]
    for i in range(120):
        for _ in range(draw.choice([1, 1, 2])):
            rows.append({"id": draw.choice([i, i, None]), "name": draw.choice(draw.choice(spellings)), "year": 2000,
                         "sex": draw.choice("MMFfm") if draw.random() < 0.9 else None, "age": draw.choice([None, *range(15, 60)])})
    found = people.link_duplicate_athletes(entries(spark, rows))
    assert bag(found.collect()) == brute_people(rows)
    assert found.where("ids > 1").count() > 10
    assert people.link_duplicate_athletes(entries(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_over_spans(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    found = {tuple(r)[:3]: tuple(r)[3:] for r in tables.athletes_over_span(spark, source).collect()}
    fact = StudyInputs.from_folder(spark, source).fact.select("region", "year", "id").collect()
    years = sorted({r.year for r in fact if r.year is not None})
    draw = random.Random(4)
    for start, end in [(years[0], years[-1]), *(sorted(draw.choices(years, k=2)) for _ in range(30))]:
        ids, sizes = defaultdict(set), defaultdict(int)
        for r in fact:
            if r.year is not None and start <= r.year <= end:
                ids[r.region].update({r.id} - {None})
                sizes[r.region] += 1
        assert {k[0] for k in found if k[1:] == (start, end)} == set(sizes)
        for country, size in sizes.items():
            estimate, entered = found[country, start, end]
            assert entered == size and abs(estimate - len(ids[country])) <= 0.05 * len(ids[country])
    some = people.athletes_over_span(spark.table("podium.athlete_summaries"),
                                     spark.createDataFrame([(years[1], years[5])], "from_year int, to_year int"))
    assert all(found[tuple(r)[:3]] == tuple(r)[3:] for r in some.collect()) and not some.isEmpty()
