"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its evidence comes from simple shape features of the line and of its neighbours, and a chain
over the lines lets clear lines decide about doubtful ones beside them. The probability that a line is good, from the
forward-backward algorithm, is averaged over the text by line length and calibrated on labelled documents.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from cardledger.llm.text import fold, labelled_sample, logistic_fit
from cardledger.session import Stages, table_path

SAMPLE_PER_CLASS = 2_500
KEEP_FROM = 0.3
SHARES = (0.005, 0.03, 0.1, 0.25, 0.5)
LENGTHS = (1.5, 3.5, 8.5, 20.5, 60.5)
WORD_LENGTHS = (2.5, 4.0, 6.0, 8.0, 12.0)
BINS = 6
FEATURES = 9
STEPS = 150
UNUSUAL = re.compile(r"[^\w\s.,;:'\"()-]")
DIGIT = re.compile(r"\d")


def line_features(line: str) -> list[int]:
    """The line's features, each in one of ``BINS`` intervals."""
    found = line.split()
    n, size = max(len(found), 1), max(len(line), 1)
    return [
        bisect_right(LENGTHS, len(found)),
        bisect_right(WORD_LENGTHS, size / n),
        bisect_right(SHARES, len(UNUSUAL.findall(line)) / size),
        bisect_right(SHARES, sum(map(str.isupper, found)) / n),
        bisect_right(SHARES, 1 - len(set(found)) / n),
        bisect_right(SHARES, sum(map(str.__eq__, found, found[1:])) / n),
        bisect_right(SHARES, sum(len(w) == 1 and not w.isalnum() for w in found) / n),
        bisect_right(SHARES, len(DIGIT.findall(line)) / size),
        int(line.rstrip()[-1:] in (".", "!", "?", ":", '"')),
    ]


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and lengths of a text's lines that aren't blank; null and blank texts have none."""
    lines = [x for x in (text or "").split("\n") if x and not x.isspace()]
    features = np.array([line_features(x) for x in lines], dtype=np.uint8).reshape(-1, FEATURES)
    return features, np.array([len(x) for x in lines], dtype=float)


def _with_neighbours(features: np.ndarray) -> np.ndarray:
    """Positions in the weight vector for each line: its own features, and those of the lines before and after."""
    own = features.astype(np.int64) + np.arange(FEATURES) * BINS
    edge = np.full((1, FEATURES), 3 * FEATURES * BINS)
    return np.hstack([own, np.vstack([edge, own[:-1] + FEATURES * BINS]), np.vstack([own[1:] + 2 * FEATURES * BINS, edge])])


@dataclass
class LineModel:
    """``lines``: evidence for a good line by feature; ``moves[a, b]``: log weight of b (1: good) after a."""

    lines: np.ndarray
    moves: np.ndarray
    calibration: tuple[float, float] = (0.0, 1.0)

    def good_lines(self, features: np.ndarray) -> np.ndarray:
        """The marginal probability of each line being good, by forward and backward sums kept at total one."""
        evidence = 1 / (1 + np.exp(-np.clip(self.lines[_with_neighbours(features)].sum(axis=1), -30, 30)))
        (bb, bg), (gb, gg) = np.exp(self.moves).tolist()
        ahead, good, out = [], 0.5, evidence.tolist()
        for k, e in enumerate(out):
            g, b = (e, 1 - e) if k == 0 else (e * (good * gg + (1 - good) * bg), (1 - e) * (good * gb + (1 - good) * bb))
            good = g / (g + b)
            ahead.append(good)
        after_good, marginals = 0.5, []
        for e, good in zip(reversed(out), reversed(ahead)):
            g, b = good * after_good, (1 - good) * (1 - after_good)
            marginals.append(g / (g + b))
            g, b = e * after_good, (1 - e) * (1 - after_good)
            to_good, to_bad = g * gg + b * gb, g * bg + b * bb
            after_good = to_good / (to_good + to_bad)
        return np.array(marginals[::-1])

    def evidence(self, text: str | None) -> float:
        """Log-odds of the length-weighted share of good lines; 0 for texts without lines."""
        features, lengths = text_features(text)
        if not len(lengths):
            return 0.0
        share = min(max(float(self.good_lines(features) @ lengths / lengths.sum()), 1e-6), 1 - 1e-6)
        return math.log(share / (1 - share))

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-(self.calibration[0] + self.calibration[1] * self.evidence(text))))


def fit_lines(texts: list[np.ndarray], good: np.ndarray, weight: np.ndarray) -> LineModel:
    """Fit the chain by gradient ascent on the likelihood that all lines of a text carry the text's label.

    Texts of similar length advance together, line by line. ``weight`` makes up for how texts were sampled.
    """
    order = np.argsort([-len(x) for x in texts], kind="stable")
    texts, good = [texts[k] for k in order], good[order]
    sizes = np.array([len(x) for x in texts])
    weight = weight[order] / sizes  # a long text counts as much as a short one
    active = [int((sizes > t).sum()) for t in range(sizes[0])]
    starts = np.cumsum(sizes) - sizes
    at = np.vstack([_with_neighbours(x) for x in texts])
    n = 3 * FEATURES * BINS + 1
    model = np.zeros(n + 4)
    mean, square = np.zeros_like(model), np.zeros_like(model)
    label = np.repeat(good, sizes)
    line_weight = np.repeat(weight, sizes)
    total = line_weight.sum()
    for step in range(1, STEPS + 1):
        score = model[:n][at].sum(axis=1)
        moves = model[n:].reshape(2, 2)
        node = np.stack([np.zeros(len(score)), score], axis=1)
        forward, backward = np.empty_like(node), np.zeros_like(node)
        forward[starts] = node[starts]
        for t in range(1, len(active)):
            rows = starts[:active[t]] + t
            before = forward[rows - 1]
            forward[rows] = node[rows] + np.logaddexp(before[:, :1] + moves[0], before[:, 1:] + moves[1])
        for t in range(len(active) - 1, 0, -1):
            rows = starts[:active[t]] + t
            after = node[rows] + backward[rows]
            backward[rows - 1] = np.logaddexp(after[:, :1] + moves[:, 0], after[:, 1:] + moves[:, 1])
        both = forward + backward
        norm = np.logaddexp(both[:, 0], both[:, 1])
        miss = (label - np.exp(both[:, 1] - norm)) * line_weight
        slope = np.zeros_like(model)
        slope[:n] = np.bincount(at.ravel(), np.repeat(miss, at.shape[1]), minlength=n)
        inner = np.setdiff1d(np.arange(len(score)), starts)
        pairs = np.exp(forward[inner - 1][:, :, None] + moves + (node + backward)[inner][:, None, :] - norm[inner, None, None])
        seen = np.zeros_like(pairs)
        seen[np.arange(len(inner)), label[inner].astype(int), label[inner].astype(int)] = 1
        slope[n:] = ((seen - pairs) * line_weight[inner, None, None]).sum(axis=0).ravel()
        slope = slope / total - 1e-4 * model
        slope[n - 1] = 0
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        model += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        model[n:] = np.clip(model[n:], -4, 4)
    return LineModel(model[:n], model[n:].reshape(2, 2))


@F.arrow_udf(BinaryType())
def _packed_features(texts: pa.Array) -> pa.Array:
    return pa.array([text_features(x)[0].tobytes() for x in texts.to_pylist()], pa.binary())


def fit_quality(docs: DataFrame, labels: DataFrame, stage: Stages,
                sample_per_class: int = SAMPLE_PER_CLASS) -> LineModel:
    """Learn from a bounded sample of documents labelled in ``labels`` (``doc_id, quality``).

    Only line features, a few bytes a line, come to the driver. Without labelled documents of both classes every
    text scores one half.
    """
    sample = stage(labelled_sample(docs, labels, "quality", sample_per_class), "labelled")
    rows = [r for r in sample.select("doc_id", "label", _packed_features("text").alias("lines")).orderBy("doc_id").collect()
            if r.lines]
    texts = [np.frombuffer(r.lines, dtype=np.uint8).reshape(-1, FEATURES) for r in rows]
    good = np.array([float(r.label) for r in rows])
    if len(set(good)) < 2:
        return LineModel(np.zeros(3 * FEATURES * BINS + 1), np.zeros((2, 2)), (0.0, 0.0))
    of = {r["quality"]: r["count"] for r in labels.where("quality IN (0, 1)").groupBy("quality").count().collect()}
    weight = np.where(good == 1, of[1] / good.sum(), of[0] / (1 - good).sum())
    model = fit_lines(texts, good, weight / weight.mean())
    found = sample.select("label", _evidence(model)("text").alias("evidence")).collect()
    y, x = np.array([(r.label, r.evidence) for r in found]).T
    weight = np.where(y == 1, of[1] / y.sum(), of[0] / (1 - y).sum())
    a, b = logistic_fit(x, y, weight / weight.mean())
    model.calibration = (float(a), float(max(b, 0.0)))
    return model


def _evidence(model: LineModel):
    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array([model.evidence(x) for x in texts.to_pylist()], pa.float64())

    return evidence


def quality(model: LineModel, text: Column) -> Column:
    """A text's quality, 0 to 1, from all its lines; null and blank texts get the model's neutral score."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(x) for x in texts.to_pylist()], pa.float64())

    return score(text)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; a fifth of the labels is held out from training."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    held_out = fold("doc_id", 5) == 0
    model = fit_quality(docs, labels.where(~held_out), Stages(spark, "quality"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
