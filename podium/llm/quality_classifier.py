"""Quality classifier by compression.

Two zstandard dictionaries are built, one from documents labelled good and one
from documents labelled bad. A text that one of them compresses clearly better
resembles its documents. Texts are compressed in short pieces, so that the
dictionary counts throughout a long text. The difference of the two sizes,
normalised by the text's length, is calibrated to the probability of a good
label by logistic regression on labelled documents that no dictionary has seen.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.batches import TextSlice
from podium.llm.tables import measure_texts, read_table, sample_by_hash

PIECE_BYTES = 1024
DICTIONARY_BYTES = 112 << 10
LEVEL = 3
RIDGE = 0.1


@dataclass
class CompressionClassifier:
    """Dictionaries of good and bad text, and weights for the sizes they give."""

    good: bytes
    bad: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(7))

    def __getstate__(self) -> dict:
        return {"good": self.good, "bad": self.bad, "weights": self.weights}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_dict_id=False,
                                         write_content_size=False, write_checksum=False) for d in (self.good, self.bad)]

    def sizes(self, part: TextSlice) -> np.ndarray:
        """Bytes with the good dictionary, with the bad one, and uncompressed, by text."""
        rows = []
        for start, end in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist()):
            pieces = [part.data[i:min(i + PIECE_BYTES, end)].tobytes() for i in range(start, end, PIECE_BYTES)]
            rows.append([*(sum(len(c.compress(p)) for p in pieces) for c in self._compressors), end - start])
        return np.array(rows, float).reshape(-1, 3)

    def scores(self, sizes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_features(sizes) @ self.weights, -50, 50)))


def _features(sizes: np.ndarray) -> np.ndarray:
    good, bad, length = sizes.T
    length = np.maximum(length, 1)
    gain = (bad - good) / length
    return np.stack([np.ones_like(gain), 10 * gain, good / length, (bad - good) / np.maximum(bad + good, 1),
                     np.log(length) / 10, gain * np.log(length), 10 / np.sqrt(length)], axis=1)


def _dictionary(pieces: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too few pieces to train on: their text itself serves as the dictionary
        return b"".join(pieces)[:DICTIONARY_BYTES]


def _calibrate(sizes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton's method."""
    x, weights = _features(sizes), np.zeros(7)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + RIDGE * np.eye(7)
        step = np.linalg.solve(curvature, x.T @ (labels - p) - RIDGE * weights)
        weights += step * min(1, 10 / np.abs(step).max())
    return weights


def _spread_pieces(text: str, count: int) -> Column:
    """Up to count pieces of a text, at even distances from its start to its end."""
    return F.expr(f"""transform(sequence(0, least({count}, ceil(length({text}) / {PIECE_BYTES})) - 1),
        i -> substring({text}, cast(1 + i * length({text}) / least({count}, ceil(length({text}) / {PIECE_BYTES})) as int), {PIECE_BYTES}))""")


def fit_classifier(documents: DataFrame, labels: DataFrame, per_label: int = 6000, text_pieces: int = 16,
                   label: str = "quality") -> CompressionClassifier | None:
    """Learn from labelled documents; None where either label has no document.

    The fit uses per_label documents of each label at most (those whose ids
    hash lowest). Two thirds of them make the dictionaries: each gives up to
    text_pieces pieces from all its parts to the driver. The others are
    compressed whole, by Spark, and only their sizes are used for the
    calibration. Labels other than 0 and 1 and null ids are left out.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where(F.col("doc_id").isNotNull()).distinct()
    chosen = [sample_by_hash(known.where(F.col("label") == k), "doc_id", per_label) for k in (0, 1)]
    sample = (documents.select("doc_id", "text").where("text != ''")
              .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").dropDuplicates(["doc_id", "label"])
              .withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(3)) == 2))
    pieces = (sample.where("not calibrates").orderBy(F.xxhash64("doc_id"), "doc_id")
              .select("label", _spread_pieces("text", text_pieces).alias("pieces")).collect())
    texts = {k: [p.encode() for r in pieces if r.label == k for p in r.pieces] for k in (0, 1)}
    if not texts[0] or not texts[1]:
        return None
    model = CompressionClassifier(_dictionary(texts[1]), _dictionary(texts[0]))
    for rest in (sample.where("calibrates"), sample):  # all of them where the third has but one label
        found = np.array(measure_texts(rest, ["label"], "text", "good double, bad double, whole double",
                                       lambda part: list(model.sizes(part).T.copy())).collect(), float).reshape(-1, 4)
        if len(np.unique(found[:, 0])) == 2:
            break
    order = np.lexsort(found.T)  # sums, and so the weights, don't depend on the order of rows
    model.weights = _calibrate(found[order, 1:], found[order, 0])
    return model


def score_documents(documents: DataFrame, model: CompressionClassifier | None) -> DataFrame:
    """doc_id and score (0 to 1, higher: better) of every row, over its whole text.

    Null texts score as empty ones. Without a model every score is 0.5.
    """
    def score(part: TextSlice) -> list[np.ndarray]:
        return [model.scores(model.sizes(part)) if model else np.full(len(part.offsets) - 1, 0.5)]

    return measure_texts(documents, ["doc_id"], "text", "score double", score)


def id_remainder(divisor: int) -> Column:
    """crc32 of the document id's digits, modulo divisor: folds that any system can repeat."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def score_document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out of the fit."""
    documents = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels").where(id_remainder(5) != 0)
    scored = score_documents(documents, fit_classifier(documents, labels))
    return scored.select("doc_id", F.coalesce(id_remainder(5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
