"""Text quality from compression: is a text closer to good or to bad examples?

Two zstandard dictionaries are built, one from good and one from bad labelled texts. A
text that resembles the good ones compresses better with their dictionary. The
difference of the two sizes, taken relative to the sizes and to the text's length, is
turned into a probability by a logistic curve fitted to other labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DICTIONARY_BYTES = 112_640
LEVEL = 3
FOLDS = 5


def fold(doc_id: Column) -> Column:
    """0 to 4, by the CRC-32 of the id as text; fold 0 is held out of training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def _dictionary(texts: list[bytes]) -> zstandard.ZstdCompressionDict:
    pieces = [t[k : k + 2000] for t in texts for k in range(0, len(t), 2000)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces)
    except zstandard.ZstdError:  # too little text for training; the text itself then serves
        return zstandard.ZstdCompressionDict(b"\n".join(pieces)[-DICTIONARY_BYTES:] or b"\n" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


@dataclass(frozen=True)
class CompressionModel:
    """Two dictionaries and the curve that turns sizes into a probability of good quality."""

    good: bytes
    bad: bytes
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @staticmethod
    def measures(good: bytes, bad: bytes, texts: Iterable[bytes]) -> np.ndarray:
        """One row per text: the normalised size differences, the better compression ratio, the
        length, and their products."""
        as_good, as_bad = _compressor(good), _compressor(bad)
        rows = [(len(as_good.compress(t)), len(as_bad.compress(t)), len(t) + 1) for t in texts]
        g, b, n = np.array(rows, dtype=float).reshape(-1, 3).T
        x = np.stack([(b - g) / np.maximum(g, b), (b - g) / n, np.minimum(g, b) / n, np.log(n)], axis=1)
        i, j = np.triu_indices(4)
        return np.concatenate([x, x[:, i] * x[:, j]], axis=1)

    def score(self, texts: Iterable[bytes]) -> np.ndarray:
        x = (self.measures(self.good, self.bad, texts) - self.centre) / self.spread
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit(good: list[bytes], bad: list[bytes], others: list[tuple[bytes, int]]) -> CompressionModel:
    """Dictionaries from `good` and `bad`, the curve from `others`, texts with their labels 0 or 1."""
    dictionaries = [_dictionary(texts).as_bytes() for texts in (good, bad)]
    x = CompressionModel.measures(*dictionaries, [t for t, _ in others])
    y = np.array([label for _, label in others], dtype=float)
    centre, spread = (x.mean(0), x.std(0) + 1e-9) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    z = np.c_[(x - centre) / spread, np.ones(len(x))]
    weights = np.zeros(z.shape[1])
    for _ in range(50):  # Newton's method with a small pull towards zero
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        curvature = z.T @ (z * (p * (1 - p))[:, None]) + 0.05 * np.eye(len(weights))
        weights += np.linalg.solve(curvature, z.T @ (y - p) - 0.05 * weights)
    return CompressionModel(*dictionaries, centre, spread, weights)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2000, for_curve: int = 6000) -> CompressionModel:
    """Fit a model to labelled documents outside fold 0.

    At most `per_class` texts of each label make the dictionaries and at most `for_curve`
    others the curve. They are the ones with the smallest hash of the id, so the choice is
    the same on every run. Labels other than 0 and 1 are ignored. Without any labels every
    text scores 0.5.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where(F.col("quality").isin(0, 1) & (fold(F.col("doc_id")) != 0))
    known = known.withColumn("order", F.xxhash64("doc_id"))
    half = F.pmod("order", F.lit(2))
    first = lambda rows, n, use: rows.orderBy("order", "doc_id").limit(n).select("doc_id", "quality", F.lit(use).alias("use"))
    parts = [first(known.where((half == 0) & (F.col("quality") == q)), per_class, "dictionary") for q in (0, 1)]
    chosen = reduce(DataFrame.unionByName, parts, first(known.where(half == 1), for_curve, "curve"))
    # The number of chosen rows is bounded by the parameters.
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = [(r["text"].encode(), r["quality"], r["use"]) for r in sample.orderBy("doc_id").collect()]
    texts = lambda q: [t for t, label, use in rows if use == "dictionary" and label == q]
    return fit(texts(1), texts(0), [(t, label) for t, label, use in rows if use == "curve"])


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """(doc_id, score): the probability, from 0 to 1, that a document is of good quality.

    Nothing but the whole text is looked at; a null text counts as empty.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score((t.as_py() or "").encode() for t in batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(rows, "doc_id long, score double")


def drop_low_quality(docs: DataFrame, model: CompressionModel, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least `threshold`, with all their columns."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score((t.as_py() or "").encode() for t in batch.column("text"))
            yield batch.filter(pa.array(scores >= threshold))

    return docs.mapInArrow(rows, docs.schema)
