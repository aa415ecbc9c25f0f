"""Remove passages that stand in an earlier document already.

Repeats are found by suffix arrays, which need the texts that share a passage
in one place. Anchors bring them together: of any 50 bytes, the 24-byte string
with the lowest hash is an anchor, so two documents that share 50 bytes share
an anchor inside them. The work has four steps:

1. Anchors are collected for each part of the documents.
2. Those that no other document has are dropped.
3. The surroundings of the others go to a shard chosen by the anchor. There an
   enhanced suffix array gives all maximal repeats with all their places, and
   each place outside the earliest document is marked.
4. Marked bytes are removed from the documents.

Every 50-byte string is judged on the documents as given, not on what is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podium.llm.batches import SLICE_BYTES, SpanHasher, TextSlice, text_slices
from podium.llm.repeats import maximal_repeats
from podium.llm.tables import partitions, read_table

LENGTH = 50
ANCHOR = 24
PART_DOCUMENTS = 1024
SHARDS_PER_PART = 2
_AROUND = LENGTH - ANCHOR


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick (minimum or maximum) over every run of width values."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def find_anchors(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, place and text of every anchor. Texts of fewer than 50 bytes have none that count."""
    width = LENGTH - ANCHOR + 1
    if len(part.data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = SpanHasher(part.data).grams(ANCHOR)
    lowest = _sliding(grams, width, np.minimum)
    # windows that cross texts have no say
    crossing = np.zeros(len(lowest) + 1, np.int64)
    edges = part.offsets[1:-1]
    np.add.at(crossing, np.clip(edges - LENGTH + 1, 0, len(lowest)), 1)
    np.add.at(crossing, np.clip(edges, 0, len(lowest)), -1)
    lowest[np.cumsum(crossing[:-1]) > 0] = 0
    edge = np.zeros(width - 1, np.uint64)
    place = np.flatnonzero(grams == _sliding(np.concatenate([edge, lowest, edge]), width, np.maximum))
    text = np.searchsorted(part.offsets, place, "right") - 1
    inside = place + ANCHOR <= part.offsets[text + 1]
    return grams[place[inside]], place[inside], text[inside]


def _shards(keys: np.ndarray, count: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) % np.uint64(count)).astype(np.int64)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _by_group(group: np.ndarray, *arrays: np.ndarray) -> Iterator[tuple]:
    """Split arrays by group: yields each group with its pieces as bytes."""
    order = np.argsort(group, kind="stable")
    group = group[order]
    first = np.flatnonzero(np.diff(group, prepend=-1))
    for a, b in zip(first, np.append(first[1:], len(group))):
        yield int(group[a]), *(np.ascontiguousarray(x[order[a:b]]).tobytes() for x in arrays)


def _merged(string: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans within strings of fewer than 256 bytes, with those that touch made one."""
    order = np.argsort(string * 256 + start, kind="stable")
    start, end = (string * 256 + start)[order], np.maximum.accumulate((string * 256 + end)[order])
    first = np.flatnonzero(np.append(True, start[1:] > end[:-1])[:len(start)])
    last = np.append(first[1:], len(start)) - 1
    return start[first] // 256, start[first] % 256, end[last[:len(first)]] - start[first] // 256 * 256


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_KEYS = pa.schema([("shard", pa.int64()), ("part", pa.int64()), ("once", pa.binary()), ("often", pa.binary())])
_SHARED = pa.schema([("part", pa.int64()), ("keys", pa.binary())])
_SURROUNDINGS = pa.schema([("shard", pa.int64()), ("part", pa.int64()), ("ids", pa.binary()), ("rows", pa.binary()),
                           ("places", pa.binary()), ("lengths", pa.binary()), ("bytes", pa.binary())])
_MARKS = pa.schema([("part", pa.int64()), ("rows", pa.binary()), ("starts", pa.binary()),
                    ("lengths", pa.binary())])
_TYPES = {pa.int64(): "long", pa.binary(): "binary"}


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {_TYPES[f.type]}" for f in schema)


def find_copies(parts: DataFrame) -> DataFrame:
    """part and rows of all documents whose whole text an earlier document has too."""
    text = F.col("document.text")
    texts = (parts.where(F.col("document.doc_id").isNotNull() & (F.octet_length(text) >= LENGTH))
             .select("part", "row", "document.doc_id", F.xxhash64(text).alias("text_key")))
    first = (texts.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
             .where("first_id < last_id"))
    return (texts.join(first, "text_key").where("doc_id > first_id")
            .groupBy(F.col("part").alias("of_part")).agg(F.collect_set("row").alias("copies"))
            .select(F.col("of_part").alias("part"), "copies"))


def _copies(table: pa.Table) -> np.ndarray:
    return table["copies"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def mark_repeats(parts: DataFrame, copies: DataFrame, shards: int) -> DataFrame:
    """Places of repeated passages, packed by part.

    parts has part, row and document (with doc_id and text). Copies of whole
    texts take no part: what they hold, their first document holds.
    """
    def originals(table: pa.Table, copies: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Ids, rows and texts of the documents that have an id and are no copies."""
        documents = pa.Table.from_struct_array(table["document"])
        wanted = documents["doc_id"].is_valid().to_numpy() & ~np.isin(table["row"].to_numpy(), _copies(copies))
        documents = documents.filter(pa.array(wanted))
        return documents["doc_id"].to_numpy(), table["row"].to_numpy()[wanted], documents["text"].combine_chunks()

    def collect_keys(table: pa.Table, copies: pa.Table) -> pa.Table:
        if not len(table):
            return _table([], _KEYS)
        part, keys, owners = table["part"][0].as_py(), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        ids, _, texts = originals(table, copies)
        for piece in text_slices(texts):
            key, _, text = find_anchors(piece)
            keys.append(key)
            owners.append(ids[piece.first + text])
        key, owner = np.concatenate(keys), np.concatenate(owners)
        order = np.lexsort((owner, key))
        key, owner = key[order], owner[order]
        first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
        last = np.append(first[1:], len(key)) - 1
        several = owner[first] != owner[last]
        short = key[first].astype(np.uint32)
        split = {}
        for name, chosen in (("once", ~several), ("often", several)):
            for shard, data in _by_group(_shards(key[first][chosen], shards), short[chosen]):
                split.setdefault(shard, {})[name] = data
        rows = [(shard, part, x.get("once", b""), x.get("often", b"")) for shard, x in split.items()]
        return _table(rows, _KEYS)

    def keep_shared(table: pa.Table) -> pa.Table:
        columns = [[np.frombuffer(b, np.uint32) for b in table[c].to_pylist()] for c in ("once", "often")]
        key, which, count = np.unique(np.concatenate([*columns[0], *columns[1]]), return_inverse=True, return_counts=True)
        parts = np.concatenate([np.repeat(table["part"].to_numpy(), [len(k) for k in keys]) for keys in columns])
        shared = count[which] > 1
        shared[sum(map(len, columns[0])):] = True
        full = np.uint64(table["shard"][0].as_py() << 32) | key[which[shared]].astype(np.uint64)
        return _table(list(_by_group(parts[shared], full)), _SHARED)

    def surround(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(table):
            return _table([], _SURROUNDINGS)
        part, known = table["part"][0].as_py(), _joined(shared["keys"].drop_null(), np.uint64)
        ids, row, texts = originals(table, shared)
        found = []
        for piece in text_slices(texts):
            key, place, text = find_anchors(piece)
            shard = _shards(key, shards)
            wanted = np.isin((shard.astype(np.uint64) << np.uint64(32)) | (key & np.uint64(0xFFFFFFFF)), known)
            place, text = place[wanted], text[wanted]
            start = np.maximum(place - _AROUND, piece.offsets[text])
            length = np.minimum(place + LENGTH, piece.offsets[text + 1]) - start
            padded = np.append(piece.data, np.zeros(2 * LENGTH, np.uint8))
            around = np.lib.stride_tricks.sliding_window_view(padded, LENGTH + _AROUND)[start]
            found.append((shard[wanted], ids[piece.first + text], row[piece.first + text], (start - piece.offsets[text]).astype(np.int32),
                          length.astype(np.uint8), around))
        if not found:
            return _table([], _SURROUNDINGS)
        shard, *columns = map(np.concatenate, zip(*found))
        result = []
        for s, *packed, lengths, around in _by_group(shard, *columns):
            around = np.frombuffer(around, np.uint8).reshape(-1, LENGTH + _AROUND)
            inside = np.arange(LENGTH + _AROUND) < np.frombuffer(lengths, np.uint8)[:, None]
            result.append((s, part, *packed, lengths, around[inside].tobytes()))
        return _table(result, _SURROUNDINGS)

    def mark(table: pa.Table) -> pa.Table:
        ids, row = (_joined(table[c], np.int64) for c in ("ids", "rows"))
        place, length = _joined(table["places"], np.int32), _joined(table["lengths"], np.uint8).astype(np.int64)
        part = np.repeat(table["part"].to_numpy(), [len(b) // 8 for b in table["ids"].to_pylist()])
        string, data, offsets = _distinct(_joined(table["bytes"], np.uint8), length)
        first_id = np.full(len(offsets) - 1, np.iinfo(np.int64).max)
        np.minimum.at(first_id, string, ids)
        # a string that an earlier document has too is repeated as a whole
        whole = np.flatnonzero((ids > first_id[string]) & (length >= LENGTH))
        found = maximal_repeats(data, offsets, LENGTH)
        size = found.last - found.first + 1
        group = np.cumsum(size) - size
        member = np.repeat(found.first - group, size) + np.arange(size.sum())
        owner = np.searchsorted(offsets, found.places, "right")[member] - 1
        earliest = np.minimum.reduceat(first_id[owner], group) if len(group) else group
        later = first_id[owner] > np.repeat(earliest, size)
        owner, begin = owner[later], found.places[member[later]] - offsets[owner[later]]
        owner, begin, end = _merged(owner, begin, begin + np.repeat(found.length, size)[later])
        # those marks hold for the string's first document, which may have it several times
        of_first = np.flatnonzero(ids == first_id[string])
        of_first = of_first[np.argsort(string[of_first], kind="stable")]
        a, b = (np.searchsorted(string[of_first], owner, side) for side in ("left", "right"))
        span = np.repeat(np.arange(len(owner)), b - a)
        text = of_first[np.repeat(a - np.cumsum(b - a) + (b - a), b - a) + np.arange(len(span))]
        text, begin, end = (np.concatenate(x) for x in ((whole, text), (np.zeros(len(whole), np.int64), begin[span]),
                                                        (length[whole], end[span])))
        return _table(list(_by_group(part[text], row[text], (place[text] + begin).astype(np.int32),
                                     (end - begin).astype(np.uint8))), _MARKS)

    by_part = parts.groupBy("part")
    keys = by_part.cogroup(copies.groupBy("part")).applyInArrow(collect_keys, _ddl(_KEYS))
    shared = keys.groupBy("shard").applyInArrow(keep_shared, _ddl(_SHARED))
    known = shared.unionByName(copies, allowMissingColumns=True)
    around = by_part.cogroup(known.groupBy("part")).applyInArrow(surround, _ddl(_SURROUNDINGS))
    return around.groupBy("shard").applyInArrow(mark, _ddl(_MARKS))


def _distinct(data: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For strings that stand one after another: the number of each among the distinct ones, and those."""
    start = np.cumsum(length) - length
    key = np.empty(len(start), np.uint64)
    for block in range(0, len(data), SLICE_BYTES):
        own = slice(*np.searchsorted(start, [block, block + SLICE_BYTES]))
        near = start[own] - block
        key[own] = SpanHasher(data[block:block + SLICE_BYTES + 256]).spans(near, near + length[own])
    _, first, string = np.unique(key, return_index=True, return_inverse=True)
    size = length[first]
    offsets = np.append(0, np.cumsum(size))
    return string, data[np.repeat(start[first] - offsets[:-1], size) + np.arange(offsets[-1])], offsets


def _unmarked(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int, int]:
    """The bytes outside the marks, the number of bytes removed and of runs."""
    depth = np.bincount(starts, minlength=len(text) + 1) - np.bincount(ends, minlength=len(text) + 1)
    marked = np.cumsum(depth[:-1]) > 0
    runs = int(marked[0]) + int((marked[1:] & ~marked[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~marked].tobytes(), int(marked.sum()), runs


def _rewrite(documents: DataFrame, rewrite: Callable[[pa.Table, list[tuple[bytes, int, int]]], pa.Table],
             schema: str | StructType) -> DataFrame:
    """Call rewrite with rows of documents and, for each, the bytes left, the number removed and of runs."""
    count = max(-(-documents.count() // PART_DOCUMENTS), partitions(documents.sparkSession))
    row = F.xxhash64("doc_id", "text")  # tells apart the rows of one id
    parts = documents.select(F.pmod(row, F.lit(count)).alias("part"), row.alias("row"), F.struct("*").alias("document"))
    copies = find_copies(parts)
    marks = mark_repeats(parts, copies, SHARDS_PER_PART * count).unionByName(copies, allowMissingColumns=True)

    def cut(table: pa.Table, marks: pa.Table) -> pa.Table:
        copies = set(_copies(marks).tolist())
        row, start, length = (_joined(marks[c].drop_null(), t) for c, t in (("rows", np.int64), ("starts", np.int32),
                                                                             ("lengths", np.uint8)))
        order = np.argsort(row, kind="stable")
        end = (start + length)[order]
        row, start = row[order], start[order]
        rows = pa.Table.from_struct_array(table["document"])
        results = []
        for key, text in zip(table["row"].to_pylist(), rows["text"].to_pylist()):
            data, own = (text or "").encode(), slice(*np.searchsorted(row, [key, key + 1]))
            if key in copies:
                results.append((b"", len(data), 1))
            else:
                results.append(_unmarked(data, start[own], end[own]) if own.start < own.stop else (data, 0, 0))
        return rewrite(rows, results)

    return parts.groupBy("part").cogroup(marks.groupBy("part")).applyInArrow(cut, schema)


def measure_repeats(documents: DataFrame) -> DataFrame:
    """Remove each byte covered by a 50-byte string that also starts in a document with a smaller id.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept_sha256 (of the bytes left) for every row. Null texts count as empty.
    Rows with a null id lose nothing and take nothing from others. Rows that
    repeat an id don't count as earlier to one another.
    """
    def report(rows: pa.Table, results: list[tuple[bytes, int, int]]) -> pa.Table:
        left, removed, runs = zip(*results)
        return pa.table({"doc_id": rows["doc_id"], "n_bytes": [len(b) + n for b, n in zip(left, removed)],
                         "n_removed": removed, "n_spans": runs, "kept_sha256": [sha256(b).hexdigest() for b in left]})

    return _rewrite(documents.select(F.col("doc_id").cast("long"), "text"), report,
                    "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(documents: DataFrame, n_chars: str = "n_chars") -> DataFrame:
    """The documents without passages of earlier ones, in the columns given.

    Characters cut in two are dropped whole. Documents of which nothing but
    white space is left go; those that had nothing else before stay. A column
    named n_chars follows the length of the new text.
    """
    def replace(rows: pa.Table, results: list[tuple[bytes, int, int]]) -> pa.Table:
        texts = [old if not removed else left.decode("utf-8", "ignore")
                 for old, (left, removed, _) in zip(rows["text"].to_pylist(), results)]
        text = pa.array(texts, rows["text"].type)
        keep = [not removed or bool(t.strip()) for t, (_, removed, _) in zip(texts, results)]
        rows = rows.set_column(rows.schema.get_field_index("text"), "text", text)
        if n_chars in rows.schema.names:
            at = rows.schema.get_field_index(n_chars)
            rows = rows.set_column(at, n_chars, pa.compute.utf8_length(text).cast(rows.schema.field(at).type))
        return rows.filter(pa.array(keep))

    wide = documents.withColumn("doc_id", F.col("doc_id").cast("long"))
    id_type = documents.schema["doc_id"].dataType
    return _rewrite(wide, replace, wide.schema).withColumn("doc_id", F.col("doc_id").cast(id_type))


def measure_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and what is left."""
    return measure_repeats(read_table(spark, source_dir, "documents"))
