"""Token ids of documents in ORC files.

Documents are sorted by doc_id, encoded, and written with one file or more for
each task. ORC stores the ids with integer run-length encoding in stripes that
tasks read in parallel; row indexes and Bloom filters on doc_id let a reader
that wants a few documents skip all other stripes (read_documents).

A row holds doc_id, tokens, n_tokens, part (the task that wrote it) and
part_start (ids that stand before it in the part). The place of a document
among all ids is part_start plus the sizes of the parts before, which are read
from two narrow columns.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podium.llm.batches import SpanHasher, TextSlice, pick, text_slices
from podium.llm.tables import checkpoint_dir, read_table

END_ID = 2
SLICE_BYTES = 4 << 20
#: Words that a process remembers with their ids.
REMEMBERED_WORDS = 1 << 20
#: Words that are joined to one string for the tokenizer.
JOINED_WORDS = 512

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class TextEncoder:
    """Encodes texts with a tokenizer, each distinct word only once.

    Byte-level tokenizers never join a visible ASCII character with white space
    behind it, so texts can be cut there, and the ids of the pieces put behind
    one another are those of the whole text. Other tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        split = parts["pre_tokenizer"] or {}
        self._by_words = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                          and not split.get("add_prefix_space") and not parts["normalizer"]
                          and not any(t["lstrip"] or t["rstrip"] or t["content"].split() != [t["content"]]
                                      for t in parts["added_tokens"]))
        self._known = np.zeros(0, np.uint64)
        self._start = self._length = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)
        if self._by_words:
            added = {t["id"]: len(t["content"].encode()) for t in parts["added_tokens"]}
            sizes = {i: len(t) for t, i in self._tokenizer.get_vocab().items()} | added
            self._bytes = np.zeros(max(sizes) + 1, np.int64)
            self._bytes[list(sizes)] = list(sizes.values())

    def encode(self, part: TextSlice, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with end_id behind it, and where each text begins (and the last ends)."""
        if self._by_words:
            ids, begins = self._encode_words(part)
        else:
            raw = part.data.tobytes()
            texts = [raw[a:b].decode() for a, b in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist())]
            found = self._encode_strings(texts)
            ids, begins = np.concatenate([np.zeros(0, np.int32), *found]), np.cumsum([0, *map(len, found)])
        with_end = np.full(len(ids) + len(begins) - 1, end_id, np.int32)
        with_end[np.arange(len(ids)) + np.repeat(np.arange(len(begins) - 1), np.diff(begins))] = ids
        return with_end, begins + np.arange(len(begins))

    def _encode_strings(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        data = part.data
        visible = (data > 0x20) & (data < 0x7F)
        cuts = np.zeros(len(data) + 1, bool)
        cuts[1:-1] = _SPACE[data[1:]] & visible[:-1]
        cuts[part.offsets] = True
        cuts = np.flatnonzero(cuts)
        start, end = cuts[:-1], cuts[1:]
        words, first, word = np.unique(SpanHasher(data).spans(start, end), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self._known, words), max(0, len(self._known) - 1))
        new = self._known[at] != words if len(self._known) else np.ones(len(words), bool)
        here_start, here_length = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        here_start[~new], here_length[~new] = self._start[at[~new]], self._length[at[~new]]
        ids, lengths = self._encode_new(data, start[first[new]], end[first[new]])
        here_start[new], here_length[new] = len(self._ids) + np.cumsum(lengths) - lengths, lengths
        flat = np.concatenate([self._ids, ids])
        if len(self._known) < REMEMBERED_WORDS and new.any():
            order = np.argsort(known := np.concatenate([self._known, words[new]]), kind="stable")
            self._known, self._ids = known[order], flat
            self._start = np.concatenate([self._start, here_start[new]])[order]
            self._length = np.concatenate([self._length, here_length[new]])[order]
        length = here_length[word]
        begins = np.concatenate([[0], np.cumsum(length)])[np.searchsorted(start, part.offsets)]
        return pick(flat, here_start[word], length), begins

    def _encode_new(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words, one behind the other, and how many each has.

        Words that begin with white space and end with a visible ASCII
        character are joined; the sizes of their tokens tell them apart again.
        """
        raw, lengths = data.tobytes(), np.zeros(len(start), np.int64)
        joins = _SPACE[data[start]] & (data[end - 1] > 0x20) & (data[end - 1] < 0x7F) if len(start) else np.zeros(0, bool)
        order = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
        spans = list(zip(start[order].tolist(), end[order].tolist()))
        joined, single = spans[:joins.sum()], spans[joins.sum():]
        texts = [b"".join(raw[a:b] for a, b in joined[i:i + JOINED_WORDS]).decode()
                 for i in range(0, len(joined), JOINED_WORDS)] + [raw[a:b].decode() for a, b in single]
        ids = np.concatenate([np.zeros(0, np.int32), *self._encode_strings(texts)])
        token_ends = np.concatenate([[0], np.cumsum(self._bytes[ids])])
        word_ends = np.searchsorted(token_ends, np.concatenate([[0], np.cumsum((end - start)[order])]))
        lengths[order] = np.diff(word_ends)
        begins = np.zeros(len(start), np.int64)
        begins[order] = word_ends[:-1]
        return pick(ids, begins, lengths), lengths


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores
    return TextEncoder(definition)


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write its ids to new ORC files in path, in ascending doc_id order.

    Each document's ids end with end_id; a null text has no others. Null doc_ids
    come first. Rows of one doc_id are ordered by a hash of their text, so they
    may be spread over several tasks. Other columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            for texts in text_slices(batch.column(1), SLICE_BYTES):
                ids, begins = encoder.encode(texts, end_id)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, texts.last - texts.first), pa.array(np.diff(begins)),
                     pa.array(np.full(len(begins) - 1, part, np.int32)), pa.array(before + begins[:-1]),
                     pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids))],
                    ["doc_id", "n_tokens", "part", "part_start", "tokens"])
                before += len(ids)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text").orderBy("doc_id", F.xxhash64("text"))
    (rows.mapInArrow(run, f"doc_id {id_type}, n_tokens long, part int, part_start long, tokens array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true").orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and tokens of every document."""
    stored, before, starts = spark.read.orc(path), 0, []
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("size")).orderBy("part")
    for part, size in sizes.toLocalIterator():  # one row for each task that wrote
        starts.append((part, before))
        before += size
    starts = F.broadcast(spark.createDataFrame(starts, "part int, before long"))
    return stored.join(starts, "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"),
                                              "n_tokens", "tokens")


def read_documents(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """doc_id and tokens of some documents; stripes without them are skipped by their index and Bloom filters."""
    return spark.read.orc(path).where(F.col("doc_id").isin(list(doc_ids))).select("doc_id", "tokens")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start and n_tokens plus ids_crc32: the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ids = lists.values.to_numpy().astype("<u4", copy=False)
            ends = lists.offsets.to_numpy()
            sums = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sums], ["doc_id", "start", "n_tokens", "ids_crc32"])

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(run, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def encode_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents, read them back, and return each document's place, size and checksum."""
    path = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(read_table(spark, source_dir, "documents"), path, tokenizer_file)
    return with_checksums(read_tokens(spark, path))
