"""Quality scores from hashed word n-grams and logistic regression trained by FTRL.

Each word counts as itself and as its shape (letter case, digits and signs, with runs shortened);
features are the hashes of single words and shapes and of neighbouring pairs. The model is
trained with follow-the-regularised-leader updates on a bounded sample of labelled documents,
and scoring is a sparse dot product of a text's feature shares with the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the hashed feature space.
SLOTS = 1 << 18
#: Labelled documents that the model is trained on, at most.
SAMPLE_ROWS = 8192
#: FTRL: learning rate, its offset, and the two penalties; passes over the sample.
ALPHA, BETA, L1, L2, PASSES = 0.5, 1.0, 0.02, 0.1, 3
#: Features count as shares of a text; so many more keep very short texts near the average.
PRIOR, SCALE = 8, 20.0
_SHAPES = (re.compile(rb"[a-z\x80-\xff]+"), re.compile(rb"[A-Z]{2,}"), re.compile(rb"[0-9]+"), re.compile(rb"([^\w])\1+"))


class WordCodes(dict):
    """Word to the hashes of the word and of its shape, in the upper and lower half of an integer."""

    def __missing__(self, word: bytes) -> int:
        shape = _SHAPES[0].sub(b"a", word)
        for pattern, sign in zip(_SHAPES[1:], (b"AA", b"9", rb"\1\1")):
            shape = pattern.sub(sign, shape)
        code = (xxhash.xxh32_intdigest(word) << 32) + xxhash.xxh32_intdigest(shape)
        if len(self) < 1_000_000:
            self[word] = code
        return code


def features(text: str | None, codes: WordCodes) -> np.ndarray:
    """The slots of a text's n-grams, repeats included."""
    words = (text or "").encode().split()
    both = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    word, shape = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    # A word that repeats the one before it is a pair of its own kind.
    pairs = np.where(word[1:] == word[:-1], np.uint64(1), shape[1:] * np.uint64(31) + shape[:-1] * np.uint64(17))
    grams = np.concatenate((word, shape * np.uint64(3), pairs * np.uint64(5), word[1:] * np.uint64(7) + word[:-1] * np.uint64(11)))
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def _margin(slots: np.ndarray, weights: np.ndarray) -> float:
    return float(weights[-1] + SCALE * weights[slots].sum() / (len(slots) + PRIOR))


def fit(texts: list[str | None], labels: list[int]) -> np.ndarray:
    """Weights of all slots and, last, the bias, from per-coordinate FTRL-proximal updates."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        l1 = np.where(at == SLOTS, 0.0, L1)
        return -np.where(np.abs(z[at]) > l1, z[at] - np.sign(z[at]) * l1, 0) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    codes = WordCodes()
    rows = []
    for text in texts:
        slots = features(text, codes)
        at, count = np.unique(slots, return_counts=True)
        rows.append((np.append(at, SLOTS).astype(np.int32),
                     np.append(SCALE * count / (len(slots) + PRIOR), 1).astype(np.float32)))
    for _ in range(PASSES):
        for (at, x), y in zip(rows, labels):
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - y) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    return weights(np.arange(SLOTS + 1)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights learnt from at most ``sample_rows`` documents of ``labels(doc_id, quality)``.

    The sample is drawn by a hash of the id, so it is the same in every run. Labels other than
    0 and 1 and labels without an id are left out. One task fits the model: the bound on the
    sample bounds its work. Without any labelled document all weights are 0.
    """
    sample = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    # At most ``sample_rows`` ids and labels: small enough to send to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, marks = [], []
        for batch in batches:
            texts += batch["text"].tolist()
            marks += batch["quality"].tolist()
        yield pd.DataFrame({"weights": [fit(texts, marks).tobytes()]})

    found = (rows.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "text").select("text", "quality")
             .mapInPandas(learn, "weights binary").first())
    return np.frombuffer(found["weights"], np.float32) if found else np.zeros(SLOTS + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray, column: str = "score") -> DataFrame:
    """``docs`` with the probability, 0 to 1, that each whole text is of good quality.

    NULL and empty texts get the probability that the bias alone gives.
    """
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes = WordCodes()
        for texts in batches:
            margins = np.array([_margin(features(t, codes), weights) for t in texts], dtype=np.float64)
            yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -35, 35))))

    udf = F.pandas_udf(scores, "double", F.PandasUDFType.SCALAR_ITER)
    return docs.withColumn(column, udf(F.coalesce(docs["text"], F.lit(""))))


def held_out(doc_id, folds: int = 5):
    """True for the documents that training never sees: one fold by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))
