"""Language-model scores from a hashed maximum-entropy model.

The chance of a word is the chance of its class, given the words before it,
times its chance within the class. Classes group words by their ending; they are
the leaves of a binary tree, and the chance of a class is that of all turns on
the way to it. Each turn adds up weights of hashed features: the word before, the
two before, and skips to the second and third word before. Within a class, a
softmax over all its words has one weight each, the log of the word's count.

The weights start from how often features met turns, and are then trained until
the likelihood of the training texts settles. For each update, every task sums
over its documents how often the model expects features to meet turns; where that
differs from what was met, the weights move. Counts and gradients come from all
training documents.

The number of buckets grows with the cube root of the training tokens. A model
of 10^8 tokens takes 17 MB and one of 10^13 tokens about 500 MB, so every task
can hold it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.batches import HashLookup, SpanHasher, TextSlice, find_words, lower_ascii, mix, text_slices
from podium.llm.quality_classifier import id_remainder
from podium.llm.tables import checkpoint_dir, read_table

DEPTH = 5
CLASSES = 1 << DEPTH
FEATURES = 4
ENDING_BYTES = 2
#: Buckets of a feature for the cube root of the training tokens.
BUCKET_RATE = 64
#: Weights start at this part of the log odds that their feature met, smoothed by so many turns.
START = 0.5
SMOOTHING = 30.0
#: Strength of the pull of all weights towards zero.
PENALTY = 10.0
#: Training ends when an update gains less likelihood than this, in log10 a token.
SETTLED = 0.0005
BATCH_TOKENS = 8192
#: Most frequent tokens whose counts go to every task; counts of all others are joined.
FREQUENT = 100_000

_CLASS_BITS = np.uint64(CLASSES - 1)
#: The token that ends every text; it has a class of its own, the last.
END = (0x5EED0FE0D << 24) | (CLASSES - 1)


class Tokens(NamedTuple):
    """Token keys in order; the text of each. A key's lowest bits are its class."""

    key: np.ndarray
    text: np.ndarray


def read_tokens(part: TextSlice) -> Tokens:
    """Words with A-Z in lower case, and an end after each text's last word."""
    data = lower_ascii(part.data)
    words, hasher = find_words(data, part.offsets), SpanHasher(data)
    ending = hasher.spans(np.maximum(words.start, words.end - ENDING_BYTES), words.end) >> np.uint64(40)
    key = (hasher.spans(words.start, words.end) & ~_CLASS_BITS) | ending % np.uint64(CLASSES - 1)
    texts = np.arange(len(part.offsets) - 1)
    ends = np.searchsorted(words.text, texts, "right")
    return Tokens(np.insert(key, ends, np.uint64(END)), np.insert(words.text, ends, texts))


def token_classes(key: np.ndarray) -> np.ndarray:
    return (key & _CLASS_BITS).astype(np.int64)


def bucket_count(tokens: int) -> int:
    """Buckets of each feature for so many training tokens: a power of two."""
    return 1 << round(np.log2(BUCKET_RATE * max(tokens, 1) ** (1 / 3)))


def token_features(tokens: Tokens, buckets: int) -> np.ndarray:
    """For each of the four features, the bucket of its value at every token."""
    before = []
    for k in (1, 2, 3):
        key = np.full(len(tokens.key), k, np.uint64)  # before a text's first word stands nothing
        same = tokens.text[k:] == tokens.text[:-k]
        key[k:][same] = tokens.key[:-k][same]
        before.append(key)
    pair = mix(before[0] * np.uint64(3) + before[1])
    return np.stack([(k >> np.uint64(20)) % np.uint64(buckets) for k in (before[0], pair, before[1], before[2])]).astype(np.int32)


def tree_path(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes from the root (node 1) to each class, and the turn at each: 1 is right, to node 2n + 1."""
    below = np.arange(DEPTH, 0, -1)[:, None]
    return (classes | CLASSES) >> below, classes >> (below - 1) & 1


def node_counts(of_class: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each node was reached, and left to the right, from the counts of classes (the last axis)."""
    tree = np.concatenate([np.zeros_like(of_class), of_class], axis=-1)
    for node in range(CLASSES - 1, 0, -1):
        tree[..., node] = tree[..., 2 * node] + tree[..., 2 * node + 1]
    right = tree[..., 1::2].copy()
    right[..., 0] = 0  # there is no node 0
    return tree[..., :CLASSES], right


@dataclass
class ClassModel:
    """Log odds of a right turn at each node, and what features add: weights by feature, then bucket and node."""

    odds: np.ndarray
    buckets: int
    weights: np.ndarray | None = None

    def log_odds(self, node: np.ndarray, places: list[np.ndarray]) -> np.ndarray:
        total = self.odds[node]
        for weights, place in zip(() if self.weights is None else self.weights, places):
            total += weights.take(place)
        return total

    def steps(self, tokens: Tokens) -> Iterator[tuple[slice, np.ndarray, np.ndarray, list[np.ndarray]]]:
        """Nodes and turns on the way to the tokens' classes, and the places of their weights, some tokens at a time."""
        features, classes = token_features(tokens, self.buckets), token_classes(tokens.key)
        for a in range(0, len(classes), BATCH_TOKENS):
            own = slice(a, a + BATCH_TOKENS)
            node, turn = tree_path(classes[own])
            yield own, node, turn, [f[own] * np.int64(CLASSES) + node for f in features]

    def log_chance(self, tokens: Tokens) -> np.ndarray:
        """log10 of the chance of every token's class."""
        result = np.empty(len(tokens.key))
        for own, node, turn, places in self.steps(tokens):
            against = np.where(turn, np.float32(-1), np.float32(1)) * self.log_odds(node, places)
            result[own] = (1 + np.exp(np.minimum(against, 80))).prod(axis=0, dtype=float)
        return -np.log10(result)

    def add_sums(self, sums: np.ndarray, tokens: Tokens) -> None:
        """Add how often features met classes or, once there are weights, how often the model expects them to meet right turns."""
        if self.weights is None:
            for total, feature in zip(sums, token_features(tokens, self.buckets)):
                np.add.at(total, feature * np.int64(CLASSES) + token_classes(tokens.key), 1.0)
            return
        for _, node, _, places in self.steps(tokens):
            expected = (1 / (1 + np.exp(np.minimum(-self.log_odds(node, places), 80)))).astype(float).reshape(-1)
            for total, place in zip(sums, places):
                np.add.at(total, place.reshape(-1), expected)


def tokenize(documents: DataFrame) -> DataFrame:
    """keys of every text: those of its tokens, eight bytes each."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                n, tokens = part.last - part.first, read_tokens(part)
                offsets = (8 * np.searchsorted(tokens.text, np.arange(n + 1))).astype(np.int32)
                keys = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(tokens.key)])
                yield pa.RecordBatch.from_arrays([keys], ["keys"])

    return documents.select("text").mapInArrow(read, "keys binary")


def stored_tokens(part: TextSlice) -> Tokens:
    """The tokens of texts whose keys these are."""
    n = np.diff(part.offsets) // 8
    return Tokens(part.data.view(np.uint64), np.repeat(np.arange(len(n)), n))


def count_tokens(texts: DataFrame) -> DataFrame:
    """token (its key) and n of every token in tokenized texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [stored_tokens(part).key for part in text_slices(batch.column(0))]
            if keys:
                token, n = np.unique(np.concatenate(keys), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n)], ["token", "n"])

    return texts.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def feature_sums(texts: DataFrame, model: ClassModel, tasks: int) -> np.ndarray:
    """The model's sums over all tokenized texts, made by so many tasks; as large as the model, whatever the input's size."""
    blocks, size = 64, (FEATURES, model.buckets * CLASSES)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                model.add_sums(total, stored_tokens(part))
        for block, sums in enumerate(np.split(total.astype(np.float32).reshape(-1), blocks)):
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([sums.tobytes()], pa.binary())], ["block", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for block, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[block] = totals.get(block, 0.0) + np.frombuffer(sums.as_buffer(), np.float32).astype(float)
        for block, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([total.astype(np.float32).tobytes()], pa.binary())],
                                             ["block", "sums"])

    schema, total = "block long, sums binary", np.zeros(size, np.float32)
    parts = total.reshape(blocks, -1)
    for row in texts.coalesce(tasks).mapInArrow(measure, schema).repartition("block").mapInArrow(add, schema).collect():
        parts[row.block] = np.frombuffer(row.sums, np.float32)
    return total


def train_classes(training: DataFrame, of_class: np.ndarray, updates: int | None = None) -> ClassModel:
    """Fit the class model to tokenized texts; of_class counts the tokens of each class.

    Each weight moves by its gradient over the number of turns it took part in.
    A turn's likelihood has a curvature of a quarter at most and adds up four
    weights, so such steps never overshoot; Nesterov's momentum makes few enough.
    """
    tokens = int(of_class.sum())
    reached, right = node_counts(of_class + 1)
    share = np.divide(right, reached, out=np.full(CLASSES, 0.5), where=reached > 0).astype(np.float32)
    model = ClassModel(np.log(share / (1 - share)), bucket_count(tokens))
    if updates == 0:
        return model
    # Every task writes sums as large as the model, so it should read more than that.
    tasks = max(training.sparkSession.sparkContext.defaultParallelism, tokens // (4 * FEATURES * model.buckets * CLASSES))
    reached, right = node_counts(feature_sums(training, model, tasks).reshape(FEATURES, model.buckets, CLASSES))
    weights = np.log((right + SMOOTHING * share) / (reached - right + SMOOTHING * (1 - share)))
    weights -= model.odds
    weights *= START
    reached, right, weights = (x.reshape(FEATURES, -1) for x in (reached + PENALTY, right, weights))

    ahead, pace, done = weights, 1.0, 1
    while done != updates:
        gradient = right - feature_sums(training, replace(model, weights=ahead), tasks)
        gradient -= PENALTY * ahead
        step = gradient / reached
        before, weights = weights, ahead + step
        if np.vdot(gradient, step) / 2 <= SETTLED * np.log(10) * tokens:
            break
        last, pace = pace, (1 + (1 + 4 * pace ** 2) ** 0.5) / 2
        ahead, done = weights + (last - 1) / pace * (weights - before), done + 1
    return replace(model, weights=weights)


def _most_frequent(counts: DataFrame) -> DataFrame:
    """The tokens above a certain count: at most FREQUENT, whatever the size of the vocabulary."""
    size = F.floor(8 * F.log2("n"))
    sizes = counts.groupBy(size.alias("size")).agg(F.count("*").alias("tokens")).orderBy(F.desc("size")).collect()
    least, taken = float("inf"), 0
    for row in sizes:  # eight steps for each doubling of the count
        taken += row.tokens
        if taken > FREQUENT:
            break
        least = row["size"]
    return counts.where(size >= F.lit(least))


def score_texts(documents: DataFrame, training: DataFrame, updates: int | None = None) -> DataFrame:
    """Score every text by a model of the training texts.

    Returns doc_id, n_tokens (words and the end), n_known (tokens that training
    has), train_tokens, base_score and score (log10 chance of the text: by
    smoothed counts, and by the model). Null texts count as empty: they have
    an end only. Each row gives a row. Without training texts all tokens are
    unknown. The model is trained until its likelihood settles, unless
    ``updates`` ends that sooner; after 0 it knows how common classes are, but
    nothing of the words before.
    """
    checkpoint_dir(documents.sparkSession)
    training = tokenize(training).checkpoint()  # every update reads it
    counts = count_tokens(training).checkpoint()
    in_class = F.col("token").bitwiseAND(F.lit(CLASSES - 1))
    known, of_class = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in counts.groupBy(in_class.alias("class")).agg(F.count("*").alias("v"), F.sum("n").alias("n")).collect():
        known[row["class"]], of_class[row["class"]] = row["v"], row["n"]
    total, distinct = int(of_class.sum()), int(known.sum())
    model = train_classes(training, of_class, updates)

    frequent = np.array([tuple(r) for r in _most_frequent(counts).collect()], np.int64).reshape(-1, 2)
    keys = frequent[:, 0].view(np.uint64) if len(frequent) else np.zeros(0, np.uint64)
    order = np.argsort(keys)
    keys, logs = keys[order], np.append(np.log10(frequent[order, 1] + 1), 0)
    room = np.log10(of_class + known + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = HashLookup(keys)
        for batch in batches:
            for part in text_slices(batch.column(1)):
                n, tokens = part.last - part.first, read_tokens(part)
                at = lookup.find(tokens.key)
                rare = np.flatnonzero(at < 0)
                class_score = model.log_chance(tokens) - room[token_classes(tokens.key)]
                offsets = np.searchsorted(tokens.text[rare], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, n), pa.array(np.bincount(tokens.text, minlength=n)),
                     pa.array(np.bincount(tokens.text, at >= 0, n).astype(np.int64)),
                     pa.array(np.bincount(tokens.text, logs[at], n)), pa.array(np.bincount(tokens.text, class_score, n)),
                     pa.ListArray.from_arrays(offsets, tokens.key[rare].view(np.int64))],
                    ["doc_id", "n_tokens", "n_known", "logs", "class_score", "rare"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    scored = (documents.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, n_tokens long, n_known long, "
                                                            "logs double, class_score double, rare array<long>")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    rare = (scored.select("row", F.explode("rare").alias("token")).join(counts, "token").groupBy("row")
            .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    logs_sum = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs_sum - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (logs_sum + F.col("class_score")).alias("score"))


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of the ids is held out of training."""
    documents = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(id_remainder(7) == 2, F.lit(False))
    scored = score_texts(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
