"""Collocations: phrases whose words stand together far more often than apart.

Phrases are counted by sorting. Every word of a text begins a suffix of at most
four words. Tasks cut texts into such suffixes, add up equal ones, and send
them to groups by their leading word, so that all suffixes that share it meet.
Within a group, multikey quicksort splits pointers to suffixes in three by a
pivot word: less, equal, greater. The sizes of equal parts are the counts of
phrases; they are split again by the next word. Parts that are too small to
hold a frequent phrase are abandoned.

Some words lead so many suffixes that they would fill a group. These are
routed by two leading words, and pairs that are still too common by all four.
What is counted in several groups for that reason is added up at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.batches import SpanHasher, TextSlice, find_words, mix, pick, text_slices
from podium.llm.tables import checkpoint_dir, partitions, read_table

MOST_WORDS = 4
LEAST_COUNT = 30
TOP_PHRASES = 2000
UNKNOWN_LANGUAGE = "und"
#: Texts are worked on in slices of so many bytes, and groups hold the suffixes of about four times as many.
SLICE_BYTES = 2 << 20
GROUP_BYTES = 8 << 20

#: Lower-cases A-Z and turns all that ends a piece (. , ; : ! ? and line ends) into a line feed.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[*b".,;:!?\n\v\f\r"]] = 10
_NEXT = np.uint64(0x9E3779B97F4A7C15)


class Suffixes(NamedTuple):
    """The suffixes of a slice, one column for each word that begins one.

    words holds MOST_WORDS rows of numbers of words, from 1, or 0 behind the end
    of a piece. Word w is the bytes start[w - 1]:end[w - 1] of data. keys are
    hashes of the language with one, two and all words.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    language: np.ndarray
    words: np.ndarray
    keys: dict[int, np.ndarray]


def find_suffixes(part: TextSlice, languages: np.ndarray, names: list[str]) -> Suffixes:
    data = _FOLD[part.data]
    places = find_words(data, part.offsets)
    hashes, first, word = np.unique(SpanHasher(data).spans(places.start, places.end), return_index=True, return_inverse=True)
    piece = np.cumsum(data == 10)[places.start] + places.text * (len(data) + 1) if len(word) else word
    words = np.zeros((MOST_WORDS, len(word)), np.int32)
    words[0] = word + 1
    for k in range(1, MOST_WORDS):
        words[k, :-k] = np.where(piece[k:] == piece[:-k], word[k:] + 1, 0)
    language = languages[places.text]
    hashes = np.concatenate([np.zeros(1, np.uint64), hashes])
    key, keys = np.array([xxhash.xxh64_intdigest(n) for n in names], np.uint64)[language], {}
    for k in range(MOST_WORDS):
        keys[k + 1] = key = mix(key * _NEXT + hashes[words[k]])
    return Suffixes(data, places.start[first], places.end[first], language, words, keys)


def _map_slices(texts: DataFrame, work: Callable[[Suffixes, list[str]], pa.RecordBatch], columns: str) -> DataFrame:
    """What work makes of the suffixes of each slice and the names of its languages; texts has lang and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), SLICE_BYTES):
                found = batch.column(0).slice(part.first, part.last - part.first).dictionary_encode()
                names = found.dictionary.to_pylist()
                yield work(find_suffixes(part, found.indices.to_numpy(), names), names)

    return texts.mapInArrow(run, columns)


def _count_leaders(texts: DataFrame, share: float) -> DataFrame:
    """Words of each language (size 0, by lang), and the keys of words and pairs (size 1 and 2)
    that lead many suffixes.

    A key that leads a share of all suffixes leads at least half that share in
    slices with half of them, so what the others leave out doesn't matter.
    """

    def count(found: Suffixes, names: list[str]) -> pa.RecordBatch:
        langs, sizes = [pa.array(names, pa.string())], [np.zeros(len(names), np.int32)]
        keys, counts = [np.zeros(len(names), np.int64)], [np.bincount(found.language, minlength=len(names))]
        for size in (1, 2):
            key, often = np.unique(found.keys[size], return_counts=True)
            common = often >= share / 2 * len(found.language)
            langs.append(pa.nulls(int(common.sum()), pa.string()))
            sizes.append(np.full(common.sum(), size, np.int32))
            keys.append(key[common].view(np.int64))
            counts.append(often[common])
        return pa.RecordBatch.from_arrays([pa.concat_arrays(langs), *(pa.array(np.concatenate(c)) for c in (sizes, keys, counts))],
                                          ["lang", "size", "key", "suffixes"])

    return (_map_slices(texts, count, "lang string, size int, key long, suffixes long")
            .groupBy("lang", "size", "key").agg(F.sum("suffixes").alias("suffixes")))


def _add_up(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct suffix, and how often it occurs."""
    words, many = suffixes.words.astype(np.int64), len(suffixes.start) + 1
    _, front = np.unique((suffixes.language * many + words[0]) * many + words[1], return_inverse=True)
    _, back = np.unique(words[2] * many + words[3], return_inverse=True)
    _, place, counts = np.unique(front * (int(back.max(initial=0)) + 1) + back, return_index=True, return_counts=True)
    return place, counts


def _number_type(words: int) -> type:
    """The type that numbers the words of a pack, from 1."""
    return np.uint16 if words < 1 << 16 else np.int32


def _route(texts: DataFrame, groups: int, common: dict[int, np.ndarray]) -> DataFrame:
    """Packs of distinct suffixes with their counts, each for one group.

    lang, routed_by (number of leading words) and route name the group. words
    are the pack's words, one a line; suffixes numbers them from 1, in
    MOST_WORDS rows; counts has a 32-bit integer for each suffix.
    """

    def pack(found: Suffixes, names: list[str]) -> pa.RecordBatch:
        place, counts = _add_up(found)
        keys = {size: key[place] for size, key in found.keys.items()}
        by = np.where(~np.isin(keys[1], common[1]), 1, np.where(~np.isin(keys[2], common[2]), 2, MOST_WORDS))
        route = (np.choose(by - 1, [keys[k + 1] for k in range(MOST_WORDS)]) % np.uint64(groups)).astype(np.int64)
        language = found.language[place]
        target = (language * (MOST_WORDS + 1) + by) * groups + route
        order = np.argsort(target, kind="stable")
        ends = np.flatnonzero(np.diff(target[order], append=-1)) + 1
        length = found.end - found.start + 1
        lines = pick(np.append(found.data, np.uint8(10)), found.start, length)
        line = np.cumsum(length) - length
        lines[line + length - 1] = 10
        packs = []
        for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
            here = order[a:b]
            used, number = np.unique(found.words[:, place[here]], return_inverse=True)
            number = number.reshape(MOST_WORDS, -1) + (used[0] != 0)
            used = used[used != 0] - 1
            text = pick(lines, line[used], length[used])[:-1].tobytes().decode()
            packs.append((names[language[here[0]]], int(by[here[0]]), int(route[here[0]]), text,
                          number.astype(_number_type(len(used))).tobytes(), counts[here].astype(np.int32).tobytes()))
        columns = list(zip(*packs)) or [[]] * 6
        types = [pa.string(), pa.int32(), pa.int64(), pa.string(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["lang", "routed_by", "route", "words", "suffixes", "counts"])

    return _map_slices(texts, pack, "lang string, routed_by int, route long, words string, suffixes binary, counts binary")


def frequent_prefixes(words: np.ndarray, counts: np.ndarray, least: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multikey three-way quicksort of suffixes, all parts at a time.

    words has one column for each suffix and -1 behind its end; counts says how
    often each occurs. Returns, for every prefix of k words that occurs at
    least least[k - 1] times, a suffix that has it, k, and its count.
    """
    # In random order, the last pointer of a part is a random pivot.
    pointers = np.random.default_rng(0).permutation(words.shape[1])
    part, depth = np.zeros(len(pointers), np.int64), np.zeros(1, np.int64)
    least, found = np.array([*least, np.iinfo(np.int64).max]), []
    while len(pointers):
        word = words[depth[part], pointers]
        pivot = np.empty(len(depth), words.dtype)
        pivot[part] = word
        side = np.sign(word - pivot[part]) + 1
        part = part * 3 + side
        size = np.bincount(part, counts[pointers], 3 * len(depth)).astype(np.int64)
        a_suffix = np.empty(len(size), np.int64)
        a_suffix[part] = pointers
        depth = np.repeat(depth, 3)
        equal = np.zeros(len(size), bool)
        equal[1::3] = pivot >= 0
        counted = np.flatnonzero(equal & (size >= least[depth]))
        found.append((a_suffix[counted], depth[counted] + 1, size[counted]))
        depth[1::3] += 1
        keep = (size > 0) & (size >= least[depth])
        keep[1::3] &= pivot >= 0
        part, pointers = part[keep[part]], pointers[keep[part]]
        part, depth = (np.cumsum(keep) - 1)[part], depth[keep]
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _count_group(packs: pa.Table, least_count: int) -> pa.Table:
    """lang, phrase, size and count of the frequent phrases of a group."""
    lists = pc.split_pattern(packs["words"].combine_chunks(), "\n")
    vocabulary = lists.flatten().dictionary_encode()
    indices, ends, parts = vocabulary.indices.to_numpy(), lists.offsets.to_numpy(), []
    for a, b, number in zip(ends[:-1].tolist(), ends[1:].tolist(), packs["suffixes"]):
        code = np.concatenate([np.full(1, -1, np.int32), indices[a:b]])
        parts.append(code[np.frombuffer(number.as_buffer(), _number_type(b - a))].reshape(MOST_WORDS, -1))
    counts = np.concatenate([np.frombuffer(c.as_buffer(), np.int32) for c in packs["counts"]])
    routed_by = packs["routed_by"][0].as_py()
    # Prefixes shorter than what they were routed by have more suffixes elsewhere.
    least = [1 if k < routed_by else least_count for k in range(1, MOST_WORDS + 1)]
    words = np.concatenate(parts, axis=1)
    suffix, size, count = frequent_prefixes(words, counts, least)
    phrases, sizes, found = [], [], []
    for k in range(1, MOST_WORDS + 1):
        here = size == k
        texts = [vocabulary.dictionary.take(pa.array(words[i, suffix[here]])) for i in range(k)]
        phrases.append(pc.binary_join_element_wise(*texts, " "))
        sizes.append(size[here])
        found.append(count[here])
    return pa.table({"lang": pa.repeat(packs["lang"][0], len(size)), "phrase": pa.concat_arrays(phrases),
                     "size": np.concatenate(sizes).astype(np.int32), "count": np.concatenate(found)})


class PhraseCounts(NamedTuple):
    """phrases: lang, phrase, size (words) and count, down to a least count; languages: lang and n (words)."""

    phrases: DataFrame
    languages: DataFrame


def count_phrases(documents: DataFrame, least_count: int = LEAST_COUNT) -> PhraseCounts:
    """Count phrases of one to four words in every language of the documents' whole texts.

    Phrases don't cross punctuation or line ends, and overlapping places count.
    Null texts have no words; a null lang is the language ``und``.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(partitions(spark), size // GROUP_BYTES)
    share = 1 / (4 * groups)
    leaders = _count_leaders(texts, share).checkpoint()
    languages = leaders.where("size = 0").select("lang", F.col("suffixes").alias("n"))
    total = languages.agg(F.sum("n")).first()[0] or 0
    # At most 8 keys for each group and size: each leads an eighth of what a group holds, or more.
    rows = leaders.where((F.col("size") > 0) & (F.col("suffixes") >= share / 2 * total)).select("size", "key").collect()
    common = {k: np.array([r.key for r in rows if r["size"] == k], np.int64).view(np.uint64) for k in (1, 2)}
    packs = _route(texts, groups, common)
    counted = packs.groupBy("lang", "routed_by", "route").applyInArrow(
        lambda table: _count_group(table, least_count), "lang string, phrase string, size int, count long")
    phrases = (counted.groupBy("lang", "phrase", "size").agg(F.sum("count").alias("count"))
               .where(F.col("count") >= least_count).checkpoint())
    return PhraseCounts(phrases, languages)


def _some_words(words: Column, start: Column, count: Column) -> Column:
    return F.array_join(F.slice(words, start, count), " ")


def score_phrases(counts: PhraseCounts, inside_percent: int = 80) -> DataFrame:
    """Score phrases of two words or more: lang, phrase, a, l, r and score.

    A phrase cut in two parts scores 2,000,000 a / (l + r), rounded down, from its
    count a and those of its parts; its worst cut counts, the first of equals.
    Phrases that stand inside a longer one in inside_percent of their places
    or more are left out.
    """
    longer = counts.phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    known = counts.phrases.select("lang", F.col("phrase").alias("part"), F.col("count").alias("places"))
    cuts = longer.select("lang", "phrase", "size", "words", F.col("count").alias("a"),
                         F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    first, rest = known.toDF("lang", "first", "l"), known.toDF("lang", "rest", "r")
    score = F.expr("(cast(a as decimal(20,0)) * 2000000BD) div cast(l + r as decimal(20,0))")
    scored = (cuts.withColumn("first", _some_words(F.col("words"), F.lit(1), F.col("cut")))
              .withColumn("rest", _some_words(F.col("words"), F.col("cut") + 1, F.col("size") - F.col("cut")))
              .join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
              .groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "cut", "a", "l", "r")).alias("worst"))
              .select("lang", "phrase", "worst.*"))
    spans = F.expr("flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1),"
                   " i -> array_join(slice(words, i, k), ' '))))")
    inside = (longer.where("size > 2").select("lang", F.explode(spans).alias("phrase"), "count")
              .groupBy("lang", "phrase").agg(F.max("count").alias("within")))
    return (scored.join(inside, ["lang", "phrase"], "left")
            .where(F.col("within").isNull() | (100 * F.col("within") < inside_percent * F.col("a")))
            .select("lang", "phrase", "a", "l", "r", "score"))


def top_collocations(documents: DataFrame, top: int = TOP_PHRASES) -> DataFrame:
    """The phrases of each language with the best scores; ties go to the more frequent, then by bytes.

    Tasks keep their own best before the phrases of a language meet.
    """
    counts = count_phrases(documents)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(counts).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(counts.languages, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each language's leading collocations over all documents."""
    return top_collocations(read_table(spark, source_dir, "documents"))
