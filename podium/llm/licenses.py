"""License scans: exact phrases, and notices found by a set-similarity join.

Phrases such as ``mit license`` are searched word by word. Notices are longer,
get reworded and are wrapped over several lines, so texts are compared with the
template notices as sets of words: a text meets a template when one of its
windows, runs of as many words as the template has or of twice as many, holds
at least 80% of the template's words. The join first finds the texts that hold
so many of them anywhere. Words are ordered by how many documents have them,
rarest first; a text that meets a template must share one of the template's
first few words in that order (prefix filter), have enough words (length
filter), and have enough words left behind the shared one (positional filter).
Only the texts that remain are searched by windows. Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.tables import read_table

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


class Notice(NamedTuple):
    label: str
    text: str


#: Opening sentences of the licenses' own standard notices.
NOTICES = (
    Notice("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except "
                     "in compliance with the License"),
    Notice("apache", "Licensed under the Apache License, Version 2.0"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met"),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    Notice("cc-by-sa", "This work is licensed under a Creative Commons Attribution ShareAlike 4.0 International License"),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation"),
    Notice("gpl", "This work is licensed under the GNU General Public License, version 3"),
    Notice("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                   "Lesser General Public License as published by the Free Software Foundation"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files, to deal in the Software without restriction"),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain"),
)

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{_LETTER}+")).cast("long")


def _phrase_pattern(phrase: str) -> str:
    return f"(?i)(?<!{_LETTER}){f'{_GAP}+'.join(phrase.split())}(?!{_LETTER})"


def _around(text: Column, phrase: str) -> Column:
    """The pieces of a text between the places of a phrase.

    The pattern runs only where the phrase's longest word stands at all.
    """
    likely = F.contains(F.lower(text), F.lit(max(phrase.split(), key=len)))
    return F.when(likely, F.split(text, _phrase_pattern(phrase))).otherwise(F.array(text))


def _words(text: Column) -> Column:
    return F.split(F.lower(text), f"{_GAP}+")


def find_phrases(documents: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Where license phrases stand in every text; one row for each row given.

    Returns doc_id, text_key (a hash of the text), n_words, n_base (places of
    all phrases), first_word and last_word (smallest and largest start,
    counted in words) and base_labels (array). Letter case of A-Z doesn't
    matter. Phrases are lower-case words that don't overlap themselves.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.select("doc_id", F.xxhash64("text").alias("text_key"), _count_words(text).alias("n_words"),
                             *[_around(text, p).alias(f"around_{i}") for i, p in enumerate(phrases)])
    places, first, last, labels = F.lit(0).cast("long"), [], [], []
    for i, (phrase, label) in enumerate(phrases.items()):
        around = F.col(f"around_{i}")
        here = F.size(around) > 1
        places += (F.size(around) - 1).cast("long")
        first.append(F.when(here, _count_words(F.element_at(around, 1))))
        last.append(F.when(here, F.col("n_words") - len(phrase.split()) - _count_words(F.element_at(around, -1))))
        labels.append(F.when(here, label))
    none = F.lit(None).cast("long")
    return found.select("doc_id", "text_key", "n_words", places.alias("n_base"),
                        F.least(*first, none).alias("first_word"), F.greatest(*last, none).alias("last_word"),
                        F.array_compact(F.array(*labels)).alias("base_labels"))


def word_order(documents: DataFrame, notices: Sequence[Notice]) -> list[str]:
    """The notices' words, from the one that fewest documents have to the most frequent.

    What reaches the driver is bounded by the notices' own words.
    """
    vocabulary = sorted({w for n in notices for w in _split(n.text)})
    counted = (documents.select(F.explode(F.array_intersect(F.lit(vocabulary), _words(F.col("text")))).alias("word"))
               .groupBy("word").count())
    counts = {r["word"]: r["count"] for r in counted.collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _split(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def match_notices(documents: DataFrame, notices: Sequence[Notice] = NOTICES, threshold: float = 0.8) -> DataFrame:
    """Every notice of which a window of a text holds at least threshold of the words.

    Returns doc_id, text_key, label and containment (the best window's). A text
    may meet several notices. Only where a variant of a notice, such as cc-by-sa
    for cc-by, explains the same words is a window given to the closer one.
    """
    spark = documents.sparkSession
    order = word_order(documents, notices)
    rank = {w: i for i, w in enumerate(order)}
    words = [sorted(set(_split(n.text)), key=rank.get) for n in notices]
    needed = [ceil(threshold * len(w) - 1e-9) for w in words]
    templates, prefixes = [], []
    for i, notice in enumerate(notices):
        rivals = [w for other, w in zip(notices, words)
                  if other.label != notice.label and len(set(w) & set(words[i])) >= needed[i]]
        first = words[i][:len(words[i]) - needed[i] + 1]
        templates.append((i, notice.label, len(_split(notice.text)), words[i], first, rivals))
        prefixes += [(i, w, len(words[i]) - p, needed[i]) for p, w in enumerate(first)]
    templates = spark.createDataFrame(templates, "notice int, label string, length int, words array<string>, "
                                                 "first array<string>, rivals array<array<string>>")
    rare = F.lit(sorted({p[1] for p in prefixes}))
    prefixes = spark.createDataFrame(prefixes, "notice int, word string, words_from int, needed int")

    texts = (documents.where(F.col("text").isNotNull())
             .select("doc_id", "text", F.array_intersect(F.lit(order), _words(F.col("text"))).alias("has")))
    shared = (texts.select("*", F.explode(F.array_intersect("has", rare)).alias("word")).join(F.broadcast(prefixes), "word")
              .where((F.size("has") >= F.col("needed"))
                     & (F.least(F.size("has") - F.array_position("has", F.col("word")) + 1, "words_from") >= F.col("needed"))))
    candidates = (shared.join(F.broadcast(templates), "notice")
                  .where(F.get(F.array_intersect("has", "first"), F.lit(0)) == F.col("word"))  # once for each notice
                  .where(F.size(F.array_intersect("words", "has")) >= F.col("needed"))
                  .select("doc_id", F.xxhash64("text").alias("text_key"), "label",
                          # a variable of an array function, so that the text is split once and not for each window
                          F.get(F.transform(F.array(_words(F.col("text"))), _best_window), F.lit(0)).alias("common"),
                          F.size("words").alias("size")))
    return (candidates.where("common is not null")
            .select("doc_id", "text_key", "label", (F.col("common") / F.col("size")).alias("containment")))


def _best_window(text_words: Column) -> Column:
    """Most words that a window shares with the row's notice; null where none has enough of them."""
    def shared(start: Column, times: int) -> Column:
        window = F.slice(text_words, start, F.col("length") * times)
        weight = lambda words: F.struct(F.size(F.array_intersect(words, window)).alias("common"), -F.size(words))
        common = F.size(F.array_intersect("words", window))
        closer = F.exists("rivals", lambda rival: weight(rival) > weight(F.col("words")))
        return F.when(common >= F.col("needed"), F.when(~closer, common))

    places = F.sequence(F.lit(1), F.size(text_words))
    starts = F.filter(places, lambda i: F.array_contains("words", F.get(text_words, i - 1)))
    return F.greatest(*[F.array_max(F.transform(starts, lambda i, times=times: shared(i, times))) for times in (1, 2)])


def scan_licenses(documents: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Licenses named in every text; one row for each row given.

    Adds to the columns of find_phrases labels (phrases and notices, sorted and
    joined by commas) and score: 1 where a phrase stands, else the best
    containment of a notice, else 0. Null texts have no words.
    """
    notes = (match_notices(documents, notices).groupBy("doc_id", "text_key")
             .agg(F.collect_set("label").alias("noted"), F.max("containment").alias("containment"))
             .withColumnsRenamed({"doc_id": "noted_id", "text_key": "noted_key"}))
    found = find_phrases(documents, phrases)
    joined = found.join(notes, (found.text_key == notes.noted_key) & found.doc_id.eqNullSafe(notes.noted_id), "left")
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    every = F.concat("base_labels", F.coalesce("noted", F.array().cast("array<string>")))
    return joined.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                         listed(F.col("base_labels")).alias("base_labels"), listed(every).alias("labels"),
                         F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))


def scan_document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses named in every document."""
    return scan_licenses(read_table(spark, source_dir, "documents"))
