"""Words, word hashes and labelled samples, shared by the text operators.

A word is a run of letters, digits and underscores, in lower case. A null text has no words.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
CACHED_WORDS = 400_000


def words(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


class WordHashes(dict):
    """64-bit hashes of words, the same in every process; keeps a bounded number of them."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, found: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), dtype=np.uint64, count=len(found))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` words; a shorter, non-empty text is one run."""
    size = min(size, len(hashes)) or 1
    out = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for k in range(size):  # a polynomial over the words, so that their order counts
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(out)]
    return mixed(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that close inputs get unrelated outputs (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def fold(key: str, parts: int) -> Column:
    """A row's fold, 0 to ``parts`` - 1, from its key alone."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id, text, label`` (0 or 1) of at most ``per_class`` labelled documents of each class.

    Which documents are taken depends on their ids alone. A document labelled both ways counts as 1. Only
    their ids, at most twice ``per_class``, are sent to the scan of ``docs``.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    order = F.xxhash64("doc_id")
    taken = [known.where(F.col("label") == y).orderBy(order, "doc_id").limit(per_class) for y in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(taken[0].unionByName(taken[1])), "doc_id")


def logistic_fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression with an intercept first, by Newton's method."""
    x = np.column_stack([np.ones(len(y)), x])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + ridge * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-7:
            break
    return w
