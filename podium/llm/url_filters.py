"""URL filters: allow and block rules matched by a bit-parallel automaton.

Every rule becomes a glob over the canonical url (host in lower case, then the
path without query and fragment). ``*`` stands for any characters but ``/``,
``**`` for any characters at all. The globs are packed side by side into 64-bit
words, one bit per position, and a Shift-And automaton moves all positions of
all rules at once: one step per byte of the url, for a whole batch of urls.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.batches import text_slices
from podium.llm.tables import read_table


class Rule(NamedTuple):
    """Allow or block a host and its subdomains where the path starts with the rule's.

    pattern is ``host/path``, for example ``example.net/en/``.
    """

    verdict: str
    pattern: str


CRAWL_RULES = (
    Rule("block", "net/"),
    Rule("allow", "example.net/en/"),
    Rule("block", "example.com/de/"),
    Rule("allow", "org/fr/"),
)

_ANY = range(256)
_IN_HOST = [b for b in range(256) if b != ord("/")]


class GlobSet:
    """Glob patterns over bytes, matched together by a multiword Shift-And.

    Position p of a glob is one bit, set while its first p bytes are matched.
    ``step[b]`` has the positions that byte b completes and ``stay[b]`` those
    it leaves standing because a wildcard follows them.
    """

    def __init__(self, globs: Sequence[str]):
        tokens = [self._tokens(g) for g in globs]
        width = sum(len(chars) + 1 for chars, _ in tokens)
        self.words = max(1, -(-width // 64))
        self.step = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.begin = np.zeros(self.words, np.uint64)
        self.accept = []
        at = 0
        for chars, loops in tokens:
            self._set(self.begin, at)
            for p, byte in enumerate(chars, 1):
                self._set(self.step[byte], at + p)
            for p, stays in loops.items():
                for byte in stays:
                    self._set(self.stay[byte], at + p)
            at += len(chars)
            self.accept.append((at // 64, np.uint64(1 << at % 64)))
            at += 1

    @staticmethod
    def _set(words: np.ndarray, bit: int) -> None:
        words[bit // 64] |= np.uint64(1 << bit % 64)

    @staticmethod
    def _tokens(glob: str) -> tuple[list[int], dict[int, Sequence[int]]]:
        chars, loops, raw, i = [], {}, glob.encode(), 0
        while i < len(raw):
            if raw[i:i + 2] == b"**":
                loops[len(chars)] = _ANY
                i += 2
            elif raw[i:i + 1] == b"*":
                loops.setdefault(len(chars), _IN_HOST)
                i += 1
            else:
                chars.append(raw[i])
                i += 1
        return chars, loops

    def match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which globs match which texts: booleans, one row per text."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        begins, longest_first = offsets[:-1][order], -lengths[order]
        state = np.tile(self.begin, (len(order), 1))
        for t in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(longest_first, -t, "left"))
            byte = data[begins[:live] + t]
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.step[byte]) | (now & self.stay[byte])
        found = np.empty((len(order), len(self.accept)), bool)
        for k, (word, bit) in enumerate(self.accept):
            found[order, k] = (state[:, word] & bit) != 0
        return found


def url_parts(url):
    """Host and path of a url column; both empty for null and where no ``://`` stands."""
    has_host = F.coalesce(F.contains(url, F.lit("://")), F.lit(False))
    rest = F.substring(url, F.instr(url, "://") + F.lit(3), F.length(url))
    rest = F.regexp_extract(rest, r"(?s)^([^?#]*)", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (F.when(has_host, lowered).otherwise(""),
            F.when(has_host, F.substring(rest, F.length(host) + F.lit(1), F.length(rest))).otherwise(""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = CRAWL_RULES, default: str = "allow",
               url: str = "url", keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Judge every url by the longest rule that fits it.

    Returns the columns in keep plus host, path, rule (null where none fits)
    and verdict (the rule's, else default). Of fitting rules of one length the
    first given wins. Rows stay as they are: repeated rows are judged each,
    null and malformed urls have empty host and path and fit no rule.
    """
    ranked = sorted(rules, key=lambda r: -len(r.pattern))
    globs = GlobSet([f"{left}{r.pattern}**" for r in ranked for left in ("", "*.")])
    names = pa.array([r.pattern for r in ranked] + [None], pa.string())
    verdicts = pa.array([r.verdict for r in ranked] + [default], pa.string())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            host, path = batch.column("host"), batch.column("path")
            best = []
            canonical = pa.compute.binary_join_element_wise(host.cast(pa.string()), path.cast(pa.string()), "")
            for s in text_slices(canonical):
                fits = globs.match(s.data, s.offsets).reshape(-1, len(ranked), 2).any(axis=2)
                best.append(np.where(fits.any(axis=1), fits.argmax(axis=1), len(ranked)))
            index = pa.array(np.concatenate(best) if best else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, names.take(index), verdicts.take(index)],
                                             [*batch.schema.names, "rule", "verdict"])

    host, path = url_parts(F.col(url))
    parts = pages.select(*keep, host.alias("host"), path.alias("path"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema)
    return parts.mapInArrow(judge, f"{fields}, rule string, verdict string")


def judge_page_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict of the crawl rules for every page's url."""
    return judge_urls(read_table(spark, source_dir, "pages"))
