"""Near-duplicates by SimHash fingerprints.

A fingerprint has one bit for each of 64 positions, set where more than half
of the hashes of the text's word shingles have it set. Texts that share most
shingles differ in few bits. Links are found by the pigeonhole principle:
fingerprints cut into 8 bytes that differ in at most 2 bits agree in 6 bytes at
least, so each pair meets in one of the 28 choices of 6 bytes. There only 2
bytes are free, which bounds a group to 65,536 different fingerprints however
many texts have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.batches import TextSlice, find_words, lower_ascii
from podium.llm.components import connected_components
from podium.llm.tables import checkpoint_dir, measure_texts, read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

#: The pairs of bytes left out of a key: all others must agree.
_FREE_BYTES = tuple(combinations(range(8), 2))
#: Differences of one or two bits within the two free bytes.
_FLIPS = np.array([1 << i for i in range(16)] + [1 << i | 1 << j for i, j in combinations(range(16), 2)], np.int64)


def fingerprints(part: TextSlice, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit fingerprints of the texts of a slice; zero for a text without words."""
    data = lower_ascii(part.data)
    words = find_words(data, part.offsets)
    result = np.zeros(len(part.offsets) - 1, np.uint64)
    first = np.searchsorted(words.text, np.arange(len(result) + 1))
    lengths = words.end - words.start
    # each text's words, joined by single blanks
    begin = np.concatenate([[0], np.cumsum(lengths + 1)])
    joined = np.full(begin[-1], 32, np.uint8)
    shift = np.repeat(begin[:-1] - words.start, lengths)
    inside = np.arange(len(shift)) + np.repeat(words.start - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    joined[inside + shift] = data[inside]
    joined, begin, end = joined.tobytes(), begin[:-1].tolist(), (begin[1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    for i in range(len(result)):
        a, b = int(first[i]), int(first[i + 1])
        if a == b:
            continue
        span = min(shingle_words, b - a) - 1
        hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(begin[a:b - span], end[a + span:b])], np.uint64)
        result[i] = _majority(hashes)
    return result


def _majority(hashes: np.ndarray) -> np.uint64:
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0]


def near_links(prints: DataFrame) -> DataFrame:
    """Links between different fingerprints of at most two differing bits.

    prints has one column of distinct fingerprints (long). Links connect
    exactly the fingerprints that chains of near pairs connect, with fewer
    rows than there are pairs: in each group, every fingerprint links to the
    least one that it reaches.
    """
    name = prints.columns[0]
    masks = [~(0xFF << 8 * i | 0xFF << 8 * j) & (1 << 64) - 1 for i, j in _FREE_BYTES]
    keys = F.array(*[F.struct(F.lit(k).alias("choice"),
                              F.col(name).bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("key"))
                     for k, m in enumerate(masks)])
    groups = (prints.select(name, F.inline(keys)).groupBy("choice", "key")
              .agg(F.collect_set(name).alias("members")).where(F.size("members") > 1).select("choice", "members"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_group_links(int(choice), members.values.to_numpy(zero_copy_only=False))
                     for choice, members in zip(batch.column(0).to_numpy(), batch.column(1))]
            pairs = np.concatenate([np.zeros((0, 2), np.int64), *found])
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return groups.mapInArrow(link, "a long, b long").distinct()


def _group_links(choice: int, members: np.ndarray) -> np.ndarray:
    i, j = _FREE_BYTES[choice]
    if len(members) == 2:
        differing = np.bitwise_count((members[0] ^ members[1]).view(np.uint64))  # of a signed number it skips the sign
        return members[None] if differing <= MAX_BITS else np.zeros((0, 2), np.int64)
    free = members >> 8 * i & 0xFF | (members >> 8 * j & 0xFF) << 8
    label = np.full(1 << 16, 1 << 16, np.int64)
    label[free] = free
    while True:
        before = label[free]
        lowest = before.copy()
        for flip in _FLIPS:
            np.minimum(lowest, label[free ^ flip], out=lowest)
        label[free] = lowest
        label[free] = label[label[free]]
        if np.array_equal(before, label[free]):
            break
    at = np.zeros(1 << 16, np.int64)
    at[free] = members
    pairs = np.stack([members, at[label[free]]], axis=1)
    return pairs[pairs[:, 0] != pairs[:, 1]]


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """doc_id, print (the fingerprint as a long) and component_id of every row.

    component_id is the smallest doc_id that near pairs connect the row with,
    itself included. Null and blank texts have fingerprint zero and link like
    any other. Null ids stay as rows but name no component unless no other id
    is in it. Repeated rows are kept.
    """
    checkpoint_dir(documents.sparkSession)
    marked = measure_texts(documents, ["doc_id"], "text", "print long",
                           lambda part: [fingerprints(part).view(np.int64)]).checkpoint()
    least = marked.groupBy("print").agg(F.min("doc_id").alias("least"))
    parts = connected_components(near_links(least.select("print")))
    parts = least.join(parts.withColumnRenamed("node", "print"), "print", "left")
    named = parts.select("print", "least", F.coalesce("component", "print").alias("component"))
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return (marked.join(named.join(ids, "component").select("print", "component_id"), "print")
            .select("doc_id", "print", "component_id"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """Documents without near-duplicates: of each component, the row with its id stays.

    Of repeated rows with that id one stays; documents without an id stay.
    """
    columns = documents.columns
    components = near_duplicate_components(documents)
    copies = components.where("doc_id != component_id").select("doc_id").distinct()
    known = documents.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return known.select(*columns).union(documents.where("doc_id is null"))


def link_near_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = near_duplicate_components(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
