"""Benchmark decontamination: find test items that leaked into training text.

Test items form an inverted index with BM25 impacts. Every passage of every
document is a query against it, and all items above a threshold are retrieved,
not a best few. Impacts are divided by what an item scores against itself, so
the threshold is the share of an item's weight that a passage must have. As in
block-max WAND, upper bounds spare most of the scoring: a passage goes on only
if the largest impacts of its words could reach the threshold, first over the
whole index, then in each block of items. Retrieved items are then verified:
the document must hold the five-word shingles of both question and answer.
Words are compared without the punctuation and symbols at their edges, since
quotes, brackets or commas often touch a copied answer. Items of fewer than
eight words are looked up whole: all their words must follow each other.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.batches import HashLookup, SpanHasher, TextSlice, find_words, lower_ascii, mix, text_slices
from podium.llm.tables import read_table

THRESHOLD = 0.6
OVERLAP = 0.8
SHINGLE_WORDS = 5
MIN_ITEM_WORDS = 8
PIECE_WORDS = 32
BLOCK_ITEMS = 16
K1, B = 1.2, 0.75

#: Items whose index goes to the tasks at once; a larger set takes more passes over the documents.
ITEMS_PER_PASS = 20_000


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter, mark or digit; the last entry stands for all beyond."""
    return np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(0x20000)] + [True])


def _in_letters(data: np.ndarray) -> np.ndarray:
    """Whether each byte of UTF-8 text belongs to a letter, mark or digit."""
    inside = _letters()[:256][data] & (data < 0x80)
    lead = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    code = data[lead] & (0x7F >> size)
    places = [np.minimum(lead + k, len(data) - 1) for k in range(4)]
    for k in (1, 2, 3):
        code = np.where(k < size, code << 6 | data[places[k]] & 0x3F, code)
    letter = _letters()[np.minimum(code, 0x20000)]
    for k in range(4):
        inside[places[k][letter & (k < size)]] = True
    return inside


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every word, without punctuation and symbols at its edges.

    A-Z count as a-z. Words of nothing but punctuation and symbols stay whole.
    """
    data = lower_ascii(data)
    words, letters = find_words(data, offsets), np.flatnonzero(_in_letters(data))
    first, last = np.searchsorted(letters, words.start), np.searchsorted(letters, words.end)
    start, end, some = words.start.copy(), words.end.copy(), first < last
    start[some], end[some] = letters[first[some]], letters[last[some] - 1] + 1
    return SpanHasher(data).spans(start, end), words.text


def _hashed_words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return hashed_words(data, np.array([0, len(data)]))[0]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of size words."""
    key = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        key = key * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(key)]
    return mix(key)


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's question and answer: the answer is its last line, or else its last sentence."""
    text = text.strip()
    for end in ("\n", ". ", "? ", "! "):
        at = text.rfind(end) + 1
        if at and text[at:].strip():
            return text[:at], text[at:]
    words = text.split()
    return " ".join(words[:len(words) // 2]), " ".join(words[len(words) // 2:])


class ItemIndex:
    """Inverted index of test items, cut into pieces of at most 32 words."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.parts, self.lengths, pieces, owner, short = [], [], [], [], [], {}
        for item_id, text in items:
            words = _hashed_words(text)
            if len(words) < MIN_ITEM_WORDS:
                if len(words):
                    whole = shingles(words, len(words))[0]
                    short.setdefault(len(words), {}).setdefault(whole, []).append(len(self.ids))
                    self.ids.append(item_id)
                    self.parts.append([])
                    self.lengths.append(len(words))
                continue
            parts = map(_hashed_words, question_and_answer(text))
            sizes = ((min(SHINGLE_WORDS, len(p)), p) for p in parts)  # a part of fewer words is one shingle
            self.parts.append([(size, np.unique(shingles(p, size))) for size, p in sizes])
            count = -(-len(words) // PIECE_WORDS)
            pieces += np.array_split(words, count)
            owner += [len(self.ids)] * count
            self.ids.append(item_id)
            self.lengths.append(len(words))
        #: By number of words: a lookup of short items' hashes, and the items that have each.
        self.short = {size: (HashLookup(np.array(sorted(whole), np.uint64)), [whole[key] for key in sorted(whole)])
                      for size, whole in short.items()}
        self.owner = np.array(owner, np.int64)
        piece = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        self.terms, term = np.unique(np.concatenate([np.zeros(0, np.uint64), *pieces]), return_inverse=True)
        pair, count = np.unique(term * max(1, len(pieces)) + piece, return_counts=True)
        term, piece = pair // max(1, len(pieces)), pair % max(1, len(pieces))
        frequency = np.bincount(term, minlength=len(self.terms))
        length = np.bincount(piece, count, len(pieces))
        idf = np.log(1 + (len(pieces) - frequency + 0.5) / (frequency + 0.5))
        relative = length / length.mean() if len(pieces) else length
        impact = idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * relative[piece]))
        impact /= np.bincount(piece, impact, len(pieces))[piece]
        self.lookup = HashLookup(self.terms)
        self.highest = np.zeros(len(self.terms))
        np.maximum.at(self.highest, term, impact)
        self.blocks = []
        for first in range(0, len(pieces), BLOCK_ITEMS):
            own = (piece >= first) & (piece < first + BLOCK_ITEMS)
            terms, row = np.unique(term[own], return_inverse=True)
            impacts = np.zeros((len(terms) + 1, BLOCK_ITEMS), np.float32)  # the last row: words that the block lacks
            impacts[row, piece[own] - first] = impact[own]
            self.blocks.append((first, terms, impacts, impacts.max(axis=1)))

    def search(self, part: TextSlice) -> list[tuple[int, int, float, float, float]]:
        """Leaks in the texts of a slice: text, item number, score, overlap of question and answer."""
        if not self.ids:
            return []
        hashes, text_of = hashed_words(part.data, part.offsets)
        found = self._find_short(hashes, text_of)
        first_word = np.searchsorted(text_of, np.arange(len(part.offsets)))
        # a passage is two neighbouring strips of 32 words of one text
        strips = np.maximum(1, -(-np.diff(first_word) // PIECE_WORDS))
        first_strip = np.concatenate([[0], np.cumsum(strips)])
        strip = first_strip[text_of] + (np.arange(len(hashes)) - first_word[text_of]) // PIECE_WORDS
        at = self.lookup.find(hashes)
        known = at >= 0
        pairs = np.unique(strip[known] * len(self.terms) + at[known])
        strip, term = pairs // len(self.terms), pairs % len(self.terms)
        last_of_text = np.zeros(first_strip[-1] + 1, bool)
        last_of_text[first_strip[1:] - 1] = True

        def passages(sums: np.ndarray) -> np.ndarray:
            following = np.append(sums[1:], 0)
            return np.flatnonzero(sums + np.where(last_of_text[:-1], 0, following) >= THRESHOLD - 1e-6)

        def narrowed(strip: np.ndarray, term: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            needed = np.zeros(first_strip[-1] + 1, bool)
            needed[found] = needed[found + 1] = True
            return strip[needed[strip]], term[needed[strip]]

        strip, term = narrowed(strip, term, passages(np.bincount(strip, self.highest[term], first_strip[-1])))
        rows = np.full(len(self.terms), -1)
        for first, terms, impacts, highest in self.blocks:
            rows[terms] = np.arange(len(terms))
            row = rows[term]
            rows[terms] = -1
            likely = passages(np.bincount(strip, highest[row], first_strip[-1]))
            near, row = narrowed(strip, row, likely)
            starts = np.flatnonzero(np.diff(near, prepend=-1))
            sums = np.zeros((first_strip[-1] + 1, BLOCK_ITEMS))
            if len(starts):
                sums[near[starts]] = np.add.reduceat(impacts[row], starts)
            sums[:-1][~last_of_text[:-1]] += sums[1:][~last_of_text[:-1]]
            for passage, k in zip(*np.nonzero(sums[likely] >= THRESHOLD - 1e-6)):
                passage = likely[passage]
                text = int(np.searchsorted(first_strip, passage, "right")) - 1
                span = slice(*np.searchsorted(near, [passage, passage + (1 if last_of_text[passage] else 2)]))
                score = impacts[np.unique(row[span]), k].sum()  # a word in both strips counts once
                if score < THRESHOLD - 1e-6:
                    continue
                item = int(self.owner[first + k])
                begin = first_word[text] + (passage - first_strip[text]) * PIECE_WORDS
                around = hashes[max(first_word[text], begin - self.lengths[item]):
                                min(first_word[text + 1], begin + 2 * PIECE_WORDS + self.lengths[item])]
                overlaps = [self._overlap(around, wanted) for wanted in self.parts[item]]
                if min(overlaps) >= OVERLAP:
                    found[text, item] = max(found.get((text, item), (0, 0, 0)), (float(score), *overlaps))
        return [(*key, *values) for key, values in sorted(found.items())]

    def _find_short(self, hashes: np.ndarray, text_of: np.ndarray) -> dict[tuple[int, int], tuple[float, float, float]]:
        """Items of few words whose words all follow each other in a text."""
        found = {}
        for size, (lookup, items) in self.short.items():
            at = lookup.find(shingles(hashes, size))
            at[text_of[:len(at)] != text_of[size - 1:]] = -1  # a run ends with its text
            run = np.flatnonzero(at >= 0)
            for pair in np.unique(text_of[run] * len(items) + at[run]).tolist():
                found |= {(pair // len(items), item): (1.0, 1.0, 1.0) for item in items[pair % len(items)]}
        return found

    @staticmethod
    def _overlap(words: np.ndarray, wanted: tuple[np.ndarray, int]) -> float:
        size, keys = wanted
        return float(np.isin(keys, shingles(words, size)).mean())


def item_indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes that together hold all items, each of a bounded number of them.

    Null texts and texts without words are left out.
    """
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    for k in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text")
        yield ItemIndex([tuple(r) for r in chosen.collect()])


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and test item that stands in it.

    Returns doc_id, item_id, score (the share of the item's BM25 weight in the
    best passage), question_overlap and answer_overlap. Null and empty texts
    hold nothing; repeated rows are reported each.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = (f"doc_id {id_type[0]}, item_id {id_type[1]}, score double, question_overlap double, answer_overlap double")
    result = None
    for index in item_indexes(benchmark):
        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch.column(1)):
                    if leaks := index.search(part):
                        text, item, *numbers = zip(*leaks)
                        ids = batch.column(0).slice(part.first).take(pa.array(text))
                        yield pa.RecordBatch.from_arrays(
                            [ids, pa.array([index.ids[i] for i in item]), *map(pa.array, numbers)],
                            ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found = documents.select("doc_id", "text").mapInArrow(search, schema)
        result = result.union(found) if result is not None else found
    return result


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test item, in the columns given."""
    at = documents.columns.index("text")
    for index in item_indexes(benchmark):
        def clean(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for part in text_slices(batch.column(at)):
                    keep[[part.first + leak[0] for leak in index.search(part)]] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test items that stand in the documents."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
