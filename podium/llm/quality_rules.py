"""Line-first quality rules: clean each line, then judge what is left.

Every line is tested on its own for signs of text nobody wrote as prose:
symbol noise, navigation bars, shouting, stuttered words and stock phrases of
web pages. Failed lines are removed; a document that loses too much of its
text that way, or fails the base limits on length and repetition, is rejected.
All counts are taken over whole texts, for a slice of documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from podium.llm.batches import SpanHasher, TextSlice, find_words, lower_ascii, mix, text_slices
from podium.llm.tables import measure_texts, read_table

#: Phrases of web pages around an article; a line of few words with one of them fails.
BOILERPLATE = ("all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of service",
               "terms of use", "enable javascript", "sign in", "log in", "subscribe to our", "share this",
               "skip to content", "lorem ipsum", "click here", "read more")
BOILERPLATE_WORDS = 12

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
MAX_LOST = 0.5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


class LineLimits(NamedTuple):
    """Largest shares a line may have and still count as prose."""

    symbols_per_word: float = 0.3
    bars_per_word: float = 0.15
    exclamations_per_word: float = 0.5
    upper_case_letters: float = 0.7
    upper_case_words: int = 8
    stutter: float = 0.3


class Report(NamedTuple):
    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    base_failed: np.ndarray
    kept: np.ndarray
    lost: np.ndarray
    line_start: np.ndarray
    line_end: np.ndarray
    line_text: np.ndarray
    line_failed: np.ndarray


def _sums(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[end] - total[start]


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: is it an equal of an earlier one; has it any equal."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return later, shared


def inspect(part: TextSlice, limits: LineLimits = LineLimits()) -> Report:
    """Counts and verdicts for the documents of one slice and for their lines."""
    data, offsets = part.data, part.offsets
    n = len(offsets) - 1
    words = find_words(data, offsets)
    hasher = SpanHasher(data)
    per_text = lambda x, where: np.bincount(where, x, n).astype(np.int64)

    breaks = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_text = np.repeat(np.arange(n), 1 + np.bincount(np.searchsorted(offsets, breaks, "right") - 1, minlength=n))
    line_end = np.append(line_start[1:] - 1, len(data))
    last_line = np.append(line_text[1:] != line_text[:-1], True)
    line_end[last_line] = offsets[1:][line_text[last_line]]
    word_first = np.searchsorted(words.start, line_start)
    word_last = np.searchsorted(words.start, line_end)
    line_words = word_last - word_first

    word_hash = hasher.spans(words.start, words.end)
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    filled = np.flatnonzero(line_words)
    later, _ = _repeated(hasher.spans(line_start[filled], line_end[filled]) ^ salt[line_text[filled]])
    n_dup_lines = per_text(later, line_text[filled])

    n_words = np.bincount(words.text, minlength=n)
    n_repeat_words = np.zeros(n, np.int64)
    if len(word_hash) >= WINDOW:
        windows = len(word_hash) - WINDOW + 1
        key = np.zeros(windows, np.uint64)
        for k in range(WINDOW):
            key = key * np.uint64(0x9E3779B97F4A7C15) + word_hash[k:k + windows]
        whole = np.flatnonzero(words.text[:windows] == words.text[WINDOW - 1:])
        _, shared = _repeated(mix(key[whole]) ^ salt[words.text[whole]])
        edge = np.zeros(len(word_hash) + 1, np.int64)
        edge[whole[shared]] += 1
        edge[whole[shared] + WINDOW] -= 1
        n_repeat_words = per_text(np.cumsum(edge[:-1]) > 0, words.text)

    chars = _sums((data & 0xC0) != 0x80, words.start, words.end)
    again = np.zeros(len(word_hash), bool)
    again[1:] = word_hash[1:] == word_hash[:-1]
    upper = _sums((data >= 65) & (data <= 90), line_start, line_end)
    lower = _sums((data >= 97) & (data <= 122), line_start, line_end)
    per_word = 1 / np.maximum(line_words, 1)
    failed = (
        (_sums(_SYMBOL[data], line_start, line_end) * per_word > limits.symbols_per_word)
        | (_sums(data == ord("|"), line_start, line_end) * per_word > limits.bars_per_word)
        | (_sums(data == ord("!"), line_start, line_end) * per_word > limits.exclamations_per_word)
        | (line_words >= limits.upper_case_words) & (upper > limits.upper_case_letters * (upper + lower))
        | (line_words >= WINDOW) & (_sums(again, word_first, word_last) * per_word > limits.stutter)
    )
    short = np.flatnonzero(~failed & (line_words > 0) & (line_words <= BOILERPLATE_WORDS))
    lowered = lower_ascii(data)
    failed[[k for k in short if any(p in lowered[line_start[k]:line_end[k]].tobytes() for p in _PHRASES)]] = True

    word_chars = per_text(chars, words.text)
    line_chars = _sums(chars, word_first, word_last)
    lost = per_text(line_chars * failed, line_text) / np.maximum(word_chars, 1)
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)
    return Report(n_words, word_chars, _sums(_SYMBOL[data], offsets[:-1], offsets[1:]), n_dup_lines, n_repeat_words,
                  base_failed, ~base_failed & (lost <= MAX_LOST), lost, line_start, line_end, line_text, failed)


_PHRASES = tuple(p.encode() for p in BOILERPLATE)


def judge_documents(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts and verdict for every document; one row for each row given.

    A null or empty text has no words and fails. lost is the share of the
    characters in words that stand in failed lines.
    """
    fields = Report._fields[:8]
    types = ("long",) * 5 + ("boolean", "boolean", "double")
    return measure_texts(documents, keep, text, ", ".join(map(" ".join, zip(fields, types))),
                         lambda part: inspect(part)[:8])


def clean_documents(documents: DataFrame, text: str = "text", n_chars: str | None = "n_chars") -> DataFrame:
    """The documents that pass, without their failed lines, in the columns given.

    n_chars names a column that holds the text's length in characters, where
    there is one; it follows the new text.
    """
    at = documents.columns.index(text)
    length_at = documents.columns.index(n_chars) if n_chars in documents.columns else None

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(at)):
                rows = batch.slice(part.first, part.last - part.first)
                report = inspect(part)
                texts = rows.column(at).to_pylist()
                for i in np.unique(report.line_text[report.line_failed]):
                    if report.kept[i]:
                        texts[i] = _without_failed(part.data, report, i)
                columns = list(rows.columns)
                columns[at] = pa.array(texts, columns[at].type)
                if length_at is not None:
                    lengths = pa.compute.utf8_length(columns[at])
                    columns[length_at] = lengths.cast(columns[length_at].type)
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pa.array(report.kept))

    return documents.mapInArrow(clean, documents.schema)


def _without_failed(data: np.ndarray, report: Report, text: int) -> str:
    first, last = np.searchsorted(report.line_text, [text, text + 1])
    return b"\n".join(data[report.line_start[k]:report.line_end[k]].tobytes()
                      for k in range(first, last) if not report.line_failed[k]).decode()


def judge_document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_documents(read_table(spark, source_dir, "documents"))
