"""Training-text operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter
from hashlib import sha256
from math import log10

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from podium.llm import (decontamination, html_extraction, language_model, licenses, mixing, quality_classifier,
                        quality_rules, simhash, substring_dedup, url_filters)
from podium.llm.html_blocks import page_blocks
from podium.llm.repeats import maximal_repeats
from podium.llm.tables import is_local

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, part string, row string"


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, shared passages, odd rows and repeated ids."""
    draw = random.Random(5)
    words = ["river", "Stone", "of", "the", "été", "walks", "green.", "house,", "under", "9", "moon", "quiet"]
    prose = lambda n: " ".join(draw.choice(words) + draw.choice(["", "", "s"]) for _ in range(n))
    shared = prose(30)
    rows = [(i, prose(draw.randint(1, 120)) + "\n" + prose(25)) for i in range(60)]
    rows += [(60 + i, prose(10) + "\n" + shared + "\n" + prose(10)) for i in range(6)]
    rows += [(70 + i, rows[3][1]) for i in range(4)] + [(80, rows[5][1].replace("river", "lake", 1))]
    rows += [(90, None), (91, ""), (92, " \n\t"), (93, "one"), (None, rows[7][1]), (None, None), rows[8], rows[8],
             (94, "|".join(["Home", "About"] * 30)), (95, "wow " * 40), (96, "Under the MIT License. mit license\ncc by")]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", None if k % 9 == 0 else f"s{k % 3}", len(t or ""), "x", "y", "z") for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def bag(rows) -> Counter:
    return Counter(map(tuple, rows))


def test_quality_counts(documents, texts, nothing):
    def count(text):
        words, seen, again, places = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set(), 0, set()
        for line in (text or "").split("\n"):
            if line.strip():
                again += line in seen
                seen.add(line)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        for i in range(len(words) - 7):
            if windows[tuple(words[i:i + 8])] > 1:
                places.update(range(i, i + 8))
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), again, len(places)

    judged = quality_rules.judge_documents(documents)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert bag(judged.select(columns).collect()) == bag((i, *count(t)) for i, t in texts)
    assert not judged.where("doc_id in (94, 95) and kept").count()
    assert quality_rules.clean_documents(documents).schema == documents.schema
    assert quality_rules.judge_documents(nothing).count() == 0


def test_failed_lines_go(spark):
    prose = "The river walks under a quiet moon and nobody minds the stones along its green banks today at all."
    rows = spark.createDataFrame([(1, f"{prose}\nHome | News | Sport | Shop | Help\n{prose[::-1]}", 0)],
                                 "doc_id long, text string, n_chars int")
    cleaned = quality_rules.clean_documents(rows).first()
    assert cleaned.text == f"{prose}\n{prose[::-1]}" and cleaned.n_chars == len(cleaned.text)


def test_fingerprints_and_components(documents, texts, nothing):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for _, t in texts]
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((texts[k][0] for k in range(len(texts)) if group[k] == g and texts[k][0] is not None), default=None)
             for g in group}
    found = simhash.near_duplicate_components(documents).collect()
    assert bag((r.doc_id, r.print % (1 << 64), r.component_id) for r in found) == bag(
        (i, p, least[g]) for (i, _), p, g in zip(texts, prints, group))
    assert simhash.near_duplicate_components(nothing).count() == 0
    kept = simhash.keep_one_of_each(documents).where("doc_id is not null").collect()
    assert sorted(r.doc_id for r in kept) == sorted({x for x in least.values() if x is not None})


def test_large_group_of_near_fingerprints_links_without_pairs():
    members = np.array([1 << 40 | 1 << b for b in range(16)] + [1 << 40], np.int64)
    assert len(simhash._group_links(0, members)) == len(members) - 1


def test_pairs_link_by_all_64_bits():
    for bits, linked in [*(((63, b), 1) for b in range(63)), (range(56, 64), 0)]:
        choice = next(k for k, free in enumerate(simhash._FREE_BYTES) if {b // 8 for b in bits} <= set(free))
        pair = np.array([0, sum(1 << b for b in bits)], np.uint64).view(np.int64)
        assert len(simhash._group_links(choice, pair)) == linked


def test_repeated_passages(documents, texts, nothing):
    first = {}
    for i, text in texts:
        data = (text or "").encode()
        for s in range(len(data) - 49 if i is not None else 0):
            first[data[s:s + 50]] = min(first.get(data[s:s + 50], i), i)
    expected = []
    for i, text in texts:
        data = (text or "").encode()
        mark = bytearray(len(data))
        for s in range(len(data) - 49 if i is not None else 0):
            if first[data[s:s + 50]] < i:
                mark[s:s + 50] = b"\1" * 50
        kept = bytes(b for b, m in zip(data, mark) if not m)
        expected.append((i, len(data), sum(mark), len(re.findall(b"\1+", bytes(mark))), sha256(kept).hexdigest()))
    assert bag(substring_dedup.measure_repeats(documents).collect()) == bag(expected)
    assert substring_dedup.remove_repeats(documents).schema == documents.schema
    assert substring_dedup.measure_repeats(nothing).count() == 0


@pytest.mark.parametrize("size", [12, 300])
def test_maximal_repeats_cover_all_repeats(size):
    draw = random.Random(size)
    strings = ["".join(draw.choice("ab") for _ in range(size)).encode() for _ in range(6)]
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in strings])])
    data = np.frombuffer(b"".join(strings), np.uint8)
    found = maximal_repeats(data, offsets, 9)
    covered = set()
    for length, a, b in zip(found.length, found.first, found.last):
        places = found.places[a:b + 1]
        assert len({data[p:p + length].tobytes() for p in places}) == 1
        covered |= {(int(p) + k, data[p + k:p + k + 9].tobytes()) for p in places for k in range(length - 8)}
    runs = [(int(o) + k, s[k:k + 9]) for o, s in zip(offsets, strings) for k in range(len(s) - 8)]
    often = Counter(r for _, r in runs)
    assert covered == {(p, r) for p, r in runs if often[r] > 1}


def test_license_phrases(documents, texts, nothing):
    row = licenses.scan_licenses(documents).where("doc_id = 96").first()
    assert row[1:7] == (8, 3, 2, 6, "cc-by,mit", "cc-by,mit")
    assert licenses.scan_licenses(documents).count() == len(texts)
    assert licenses.scan_licenses(nothing).count() == 0


def test_reworded_notice_is_found(spark):
    notice = "Hereby permission is granted free of charge to any person who obtains a copy of this software and " \
             "associated documentation files to deal in the software without restriction"
    rows = spark.createDataFrame([(1, f"Intro\n{notice}"), (2, "free of charge"), (3, None)], "doc_id long, text string")
    assert [tuple(r) for r in licenses.scan_licenses(rows).orderBy("doc_id").select("doc_id", "labels").collect()] == [
        (1, "mit"), (2, ""), (3, "")]


def test_wrapped_notices_are_found(spark):
    notices = {n.label: n.text for n in licenses.NOTICES}
    wrapped = {k: "Intro\n\n# " + "\n# ".join(textwrap.wrap(notices[k], 40)) + "\n\nand more" for k in notices}
    rows = spark.createDataFrame(list(wrapped.items()), "doc_id string, text string")
    assert {r.doc_id: r.label for r in licenses.match_notices(rows).collect()} == {k: k for k in notices}


def test_all_notices_of_a_line_are_found(spark):
    notices = {n.label: n.text for n in licenses.NOTICES}
    lines = [("mit", "bsd"), ("cc-by", "cc-by-sa"), ("gpl", "lgpl"), ("cc-by-sa",), ("lgpl",)]
    rows = spark.createDataFrame([(i, ". ".join(notices[k] for k in line)) for i, line in enumerate(lines)],
                                 "doc_id long, text string")
    assert bag(r[::2] for r in licenses.match_notices(rows).select("doc_id", "text_key", "label").collect()) == bag(
        (i, k) for i, line in enumerate(lines) for k in line)


def test_language_model(documents, texts, nothing):
    training = documents.where("doc_id < 60")
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for i, t in texts if i is not None and i < 60 for w in tokens(t))
    total = sum(counts.values())
    expected = {(i, len(tokens(t)), sum(w in counts for w in tokens(t)), total,
                 round(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(t)), 4)) for i, t in texts}
    found = language_model.score_texts(documents, training).collect()
    assert len(found) == len(texts) and {(*r[:4], round(r.base_score, 4)) for r in found} == expected
    assert all(r.score < 0 for r in found)
    assert language_model.score_texts(nothing, nothing).count() == 0


def test_words_before_help_on_held_out_text(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out, training = (table.where(f"coalesce(crc32(cast(doc_id as string)) % 7 = 2, false) = {x}") for x in ("true", "false"))
    blind, one = (language_model.score_texts(held_out, training, updates=n).agg(F.sum("score"), F.sum("n_tokens")).first()
                  for n in (0, 1))
    assert one[1] == blind[1] and (one[0] - blind[0]) / one[1] > 0.05


def test_training_lasts_until_the_likelihood_settles(spark, data_root, monkeypatch):
    texts = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    mean = lambda updates: language_model.score_texts(texts, texts, updates).agg(F.sum("score") / F.sum("n_tokens")).first()[0]
    one, trained = mean(1), mean(None)
    monkeypatch.setattr(language_model, "SETTLED", -1)  # so that all updates are made
    assert trained - one > 0.02 and abs(mean(15) - trained) < 0.004


def test_chances_of_all_classes_add_up_to_one():
    draw = np.random.default_rng(4)
    weights = draw.normal(size=(language_model.FEATURES, 64 * language_model.CLASSES)).astype(np.float32)
    model = language_model.ClassModel(draw.normal(size=language_model.CLASSES).astype(np.float32), 64, weights)
    before = draw.integers(1 << 40, 1 << 60, 3).astype(np.uint64)
    ends = [np.append(before, np.uint64(7 << 30 | c)) for c in range(language_model.CLASSES)]
    chances = [10 ** model.log_chance(language_model.Tokens(keys, np.zeros(4, int)))[-1] for keys in ends]
    assert abs(sum(chances) - 1) < 1e-5 and max(chances) < 1


def test_buckets_grow_with_the_training_tokens():
    sizes = [language_model.bucket_count(10 ** k) for k in range(14)]
    assert sizes == sorted(sizes) and sizes[13] >= 30 * sizes[8] >= 30 * 30 * sizes[3]


def test_quality_classifier_on_held_out_text(spark):
    draw = random.Random(3)
    good = lambda: " ".join(draw.choice(["river", "stone", "walks", "under", "moon", "quiet", "green"]) for _ in range(60))
    bad = lambda: " ".join(draw.choice(["WIN!!", "$$$", "click***", "now###", "FREE!!"]) for _ in range(60))
    rows = [(i, good() if i % 2 else bad()) for i in range(400)] + [(400, None), (401, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    scored = quality_classifier.score_documents(table, quality_classifier.fit_classifier(table, labels)).collect()
    held_out = [(r.score >= 0.5) == bool(r.doc_id % 2) for r in scored if 300 <= r.doc_id < 400]
    assert len(scored) == 402 and sum(held_out) >= 97 and all(0 <= r.score <= 1 for r in scored)
    assert quality_classifier.fit_classifier(table, labels.where("quality = 1")) is None


def test_leaked_items_are_found(spark, documents, nothing):
    item = "Which river runs under the old bridge of Lund in spring? It is the Höje, which floods each March or April."
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "too short")], "item_id long, text string")
    leaked = spark.createDataFrame([(500, "word " * 90 + item.upper().replace("Ö", "ö") + " more" * 40), (501, item[:50])],
                                   "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(leaked, benchmark).collect()] == [(500, 5)]
    assert decontamination.drop_leaks(documents, benchmark).count() == documents.count()
    assert decontamination.find_leaks(nothing, benchmark).count() == 0
    assert decontamination.find_leaks(documents, benchmark.where("false")).count() == 0


def test_leaks_with_touching_punctuation_are_found(spark):
    question = "Which river runs under the old stone bridge of Lund in early spring?\n"
    benchmark = spark.createDataFrame([(1, question + "the Höje"), (2, question + "It is the small Höje.")],
                                      "item_id long, text string")
    # made-up copies, with characters that touch the answer
    copies = [question + "the Höje.&&&", f"({question}“the Höje”, he said)", question + "It is the small Höje.***"]
    leaked = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(leaked, benchmark).collect()}
    assert found >= {(0, 1), (1, 1), (2, 2)}


def test_short_items_are_found_whole(spark):
    items = [(1, "Who built Lund?"), (2, "who built lund"), (3, "Lund"), (4, "What is 2 + 2? 4"), (5, " "), (6, None)]
    texts = ["He asked: who built Lund?", "Who built old Lund", "what is 2 + 2? 4!", "who built", "Lund", None, ""]
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert bag(r[:2] for r in found.collect()) == bag([(0, 1), (0, 2), (0, 3), (1, 3), (2, 4), (4, 3)])


def test_url_rules(spark):
    urls = ["http://a.NET/x", "https://example.net/en/1?q#f", "ftp://www.example.com/de/", "http://x.org/fr/a", "http://fake.netx/",
            "no url", None, "http://other.com/b.net/", "http://net"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = [tuple(r) for r in url_filters.judge_urls(rows).orderBy("page_id").collect()]
    assert judged[:4] == [(0, "a.net", "/x", "net/", "block"), (1, "example.net", "/en/1", "example.net/en/", "allow"),
                          (2, "www.example.com", "/de/", "example.com/de/", "block"), (3, "x.org", "/fr/a", "org/fr/", "allow")]
    assert [r[3] for r in judged[4:]] == [None] * 5 and judged[5][1:3] == judged[6][1:3] == ("", "")


def test_main_text(spark):
    html = ("<html><body><nav><a href=/>Home</a></nav><article><h1>Fish &amp;\n chips</h1><p>The first paragraph tells of "
            "fish.<p>The second one tells of chips.</article><div class='comments'><p>I like fish very much, thank you."
            "</p></div><footer>&copy; us</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    found = [tuple(r) for r in html_extraction.extract_pages(pages).orderBy("page_id").collect()]
    text = "Fish & chips\nThe first paragraph tells of fish.\nThe second one tells of chips."
    assert found == [(1, "u", text, len(text)), (2, None, "", 0), (3, "v", "", 0)]


@pytest.mark.parametrize("start", ['<svg class="i"/>', "<svg>", "<select><option>", "<NOSCRIPT>", "<svg><p>no</p></SVG>"])
def test_text_after_hidden_elements_stays(start):
    assert [b.text for b in page_blocks(f"{start}<article>Fish and chips</article>")] == ["Fish and chips"]


def test_mix_meets_its_goals(spark, nothing):
    sizes = spark.createDataFrame([("a", 9000), ("b", 900), ("c", 100), ("d", 0)], "source string, tokens long")
    weights = {r.source: r.weight for r in mixing.source_weights(sizes, max_repeats=3).collect()}
    assert weights.keys() == set("abc") and abs(sum(weights.values()) - 1) < 1e-9
    assert abs(max(weights[s] * 10000 / n for s, n in (("a", 9000), ("b", 900), ("c", 100))) - 3) < 0.01
    entropy = [r.weight for r in mixing.source_weights(sizes, entropy=0.8).collect()]
    assert abs(-sum(w * np.log(w) for w in entropy) / np.log(3) - 0.8) < 0.001
    rows = spark.createDataFrame([(i, "a b c", "big" if i % 10 else "small") for i in range(3000)],
                                 "doc_id long, text string, source string")
    drawn = Counter(r.source for r in mixing.mix_sources(rows, entropy=1.0).collect())
    assert abs(drawn["big"] - 1500) < 40 and abs(drawn["small"] - 1500) < 40
    assert mixing.mix_sources(nothing).count() == 0


@pytest.fixture(scope="module")
def labeller():
    """Trained on prose made up for the test; the names in the tests below are none that training uses."""
    draw = random.Random(8)
    words = ["river", "stone", "of", "the", "walks", "under", "moon", "quiet", "bank", "house", "we", "saw", "and", "night"]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n)).capitalize() + "."
    return html_extraction.train_labeller(html_extraction.Texts([text(draw.randint(3, 90)) for _ in range(400)],
                                                                [text(draw.randint(1, 12)) for _ in range(80)]))


STORY = ["A night at the river", *["The river walks under a quiet moon and nobody minds the stones along its banks. It was late."] * 4]
MENU = '<div class="qip"><ul><li><a href=/>Home</a></li><li><a href=/>News</a></li><li><a href=/>Shop</a></li></ul></div>'


def story(name: str) -> str:
    return f'{MENU}<div class="{name}"><h1>{STORY[0]}</h1>' + "".join(f"<p>{p}</p>" for p in STORY[1:]) + "</div>"


@pytest.mark.parametrize("name", ["wp-block", "zork", "kite-field"])
def test_article_in_an_unlisted_element_is_kept(labeller, name):
    page = f"<html><body>{story(name)}<footer>&copy; 2024 The River Post</footer></body></html>"
    assert html_extraction.main_texts(labeller, [page]) == ["\n".join(STORY)]


def test_short_recipe_is_an_article(labeller):
    page = ("<html><body><nav><a href=/>Home</a> <a href=/>Food</a></nav><article><h1>Pancakes</h1><ul><li>2 eggs</li><li>200 g flour"
            "</li><li>Some milk</li></ul><p>Mix all and bake.</p></article><footer>&copy; us</footer></body></html>")
    assert html_extraction.main_texts(labeller, [page]) == ["Pancakes\n2 eggs\n200 g flour\nSome milk\nMix all and bake."]


def test_comments_under_an_unlisted_name_go(labeller):
    # Made-up comments.
    comments = "".join(f'<div class="glim"><span><a href=/u>{who}</a></span><p>{what}</p><div><a href=/r>Reply</a></div></div>'
                       for who, what in (("anna", "I liked this story a lot, thanks."), ("bob77", "Not true, the river was dry."),
                                         ("cy", "Well said")))
    page = f'<html><body>{story("wib")}<div class="murp"><h3>3 voices</h3>{comments}</div></body></html>'
    assert html_extraction.main_texts(labeller, [page]) == ["\n".join(STORY)]


def test_repeated_passages_go_whatever_the_type_of_ids(spark):
    shared = "this passage stands in both documents and is longer than fifty bytes by far"
    rows = spark.createDataFrame([(1, f"first {shared}"), (2, f"second {shared} end")], "doc_id int, text string")
    found = substring_dedup.remove_repeats(rows)
    assert found.schema == rows.schema
    assert {tuple(r) for r in found.collect()} == {(1, f"first {shared}"), (2, "second end")}


def test_scratch_folders_serve_local_sessions_only():
    assert is_local("local[8]") and is_local("local")
    assert not is_local("local-cluster[2,1,1024]") and not is_local("spark://host:7077") and not is_local("yarn")
