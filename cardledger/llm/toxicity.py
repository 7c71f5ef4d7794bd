"""Find toxic passages: maximum-scoring segments over token log-odds, calibrated by extreme-value theory.

Every word gets a score, the log of how much likelier it is in toxic than in clean text, with a Dirichlet prior
that pulls rare words towards the corpus. Words outside the toxic lexicon share one small negative score. One
linear pass over a text then finds all its maximal scoring segments (Ruzzo and Tompa, 1999): stretches whose sum
cannot be raised by growing or shrinking them. Long clean texts reach high sums by chance; extreme-value theory says
how often, which makes the best segments of short and long texts comparable.

Word scores back off to stems: a word that training never saw takes the score of its longest known beginning, so
that inflected forms of an insult are found too.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.text import CACHED_WORDS, fold, labelled_sample, logistic_fit, words
from cardledger.session import Stages, table_path

SAMPLE_PER_CLASS = 4_000
STEM_LENGTHS = (4, 5, 6, 7)
PRIOR_WORDS = 500.0
LEAST_LOG_ODDS = 2.0
LEAST_EVIDENCE = 18.0
REJECT_FROM = 0.7


def maximal_segments(runs: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of ``(start, end, score)`` runs that follow one another, in text order.

    Each segment kept so far holds the running sum before and after it, and the place of the nearest earlier segment with
    a smaller sum before it. A new run joins earlier segments when that raises the sum. The search for them follows the
    stored places and passes over no segment twice, so the time is linear in the runs.
    """
    kept: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for start, end, score in runs:
        before, total = total, total + score
        if score <= 0:
            continue
        left, after = before, total
        while kept:
            k = len(kept) - 1
            while k >= 0 and kept[k][2] >= left:
                k = kept[k][4]
            if k < 0 or kept[k][3] >= after:
                break
            start, left = kept[k][0], kept[k][2]
            del kept[k:]
        else:
            k = -1
        kept.append((start, end, left, after, k))
    return [(start, end, after - left) for start, end, left, after, _ in kept]


class Lexicon(dict):
    """Scores of words, found by their longest known beginning; remembers a bounded number of them."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores

    def __missing__(self, word: str) -> float | None:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self.scores.get(f"{word}$")
        for n in sorted(STEM_LENGTHS, reverse=True):
            if found is None and len(word) >= n:
                found = self.scores.get(word[:n])
        self[word] = found
        return found


@dataclass
class ToxicityModel:
    """Scores by whole word (ending in ``$``) or stem, the score of all other words, and the calibration."""

    scores: dict[str, float]
    other: float
    weights: tuple[float, float] = (0.0, 1.0)

    def segments(self, text: str | None, lexicon: Lexicon) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words and the maximal segments, as ranges of words."""
        found = words(text)
        runs, at = [], 0
        for k, score in enumerate(map(lexicon.__getitem__, found)):
            if score is not None:
                if k > at:
                    runs.append((at, k, self.other * (k - at)))
                runs.append((k, k + 1, score))
                at = k + 1
        return len(found), maximal_segments(runs)

    def surprise(self, n: int, segments: list[tuple[int, int, float]]) -> float:
        """-log of the chance that clean text of ``n`` words has segments as good as these.

        Scores are log-odds, so the chance that a given start reaches a sum of s is exp(-s), and the best of n
        starts follows a Gumbel law. The r best together are taken as r independent finds.
        """
        total = 0.0
        for _, _, score in segments:
            excess = score - math.log(max(n, 1))
            chance = -math.expm1(-math.exp(-excess)) if excess > -3 else 1.0
            total -= math.log(max(chance, 1e-300))
        return total

    def score(self, surprise: np.ndarray | float) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + self.weights[1] * np.log1p(surprise), -30, 30)))


def _word_contexts(batches):
    """``word, context, label`` once per document, word and following word: copied passages count once in all."""
    for batch in batches:
        rows: dict[str, list] = {"word": [], "context": [], "label": []}
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            found = words(text)
            pairs = set(zip(found, [w[:6] for w in found[1:]] + [""]))
            rows["word"] += [a for a, _ in pairs]
            rows["context"] += [b for _, b in pairs]
            rows["label"] += [label] * len(pairs)
        yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([("word", pa.string()), ("context", pa.string()),
                                                                 ("label", pa.int32())]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, stage: Stages,
                 sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn the lexicon and the calibration from a bounded sample of labelled documents.

    ``labels`` has ``doc_id, toxic``. Without documents of both classes nothing is toxic: every score is 0.
    """
    sample = stage(labelled_sample(docs, labels, "toxic", sample_per_class), "labelled")
    seen = (sample.mapInArrow(_word_contexts, "word string, context string, label int")
            .groupBy("word", "context").agg(F.max("label").alias("label"))
            .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    seen = stage(seen, "word-counts")
    in_toxic, in_clean = seen.agg(F.sum("toxic"), F.sum("clean")).first()
    if not in_toxic or not in_clean:
        return ToxicityModel({}, 0.0, (-30.0, 0.0))
    stems = F.array(F.concat("word", F.lit("$")), *[F.when(F.length("word") >= n, F.substring("word", 1, n))
                                                     for n in STEM_LENGTHS])
    t, c = F.col("toxic"), F.col("clean")
    share = PRIOR_WORDS * (t + c) / (in_toxic + in_clean)
    odds = F.log((t + share) / (in_toxic + PRIOR_WORDS)) - F.log((c + share) / (in_clean + PRIOR_WORDS))
    expected = (t + c) * (in_toxic / (in_toxic + in_clean))
    evidence = 2 * (t * F.log(t / expected)
                    + F.when(c > 0, c * F.log(c / (t + c - expected))).otherwise(0.0))
    lexicon = (seen.select(F.explode(stems).alias("token"), "toxic", "clean").where("token IS NOT NULL")
               .groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .where("toxic > 1").where((odds >= LEAST_LOG_ODDS) & (evidence >= LEAST_EVIDENCE))
               .select("token", odds.alias("score"), "toxic", "clean"))
    known = lexicon.collect()  # at most the vocabulary of the sample
    whole = [r for r in known if r.token.endswith("$")]
    toxic_rest = in_toxic - sum(r.toxic for r in whole)
    clean_rest = in_clean - sum(r.clean for r in whole)
    other = math.log(max(toxic_rest, 1) / in_toxic) - math.log(max(clean_rest, 1) / in_clean)
    model = ToxicityModel({r.token: r.score for r in known}, min(other, -1e-3))
    found = np.array([(r.surprise, r.label) for r in  # two numbers for each document of the sample
                      sample.select(_surprise(model)(F.col("text")).alias("surprise"), "label").collect()])
    by_class = {r["toxic"]: r["count"] for r in labels.where("toxic IN (0, 1)").groupBy("toxic").count().collect()}
    y = found[:, 1]
    weight = np.where(y == 1, by_class.get(1, 0) / max(y.sum(), 1), by_class.get(0, 0) / max((1 - y).sum(), 1))
    a, b = logistic_fit(np.log1p(found[:, 0]), y, weight / weight.mean())
    model.weights = (float(a), float(max(b, 0.0)))
    return model


def _surprise(model: ToxicityModel):
    @F.arrow_udf("double")
    def surprise(text: pa.Array) -> pa.Array:
        lexicon = _lexicon(model)
        return pa.array([model.surprise(*model.segments(x, lexicon)) for x in text.to_pylist()], pa.float64())

    return surprise


def _lexicon(model: ToxicityModel) -> Lexicon:
    """The model's lexicon of this process, kept between batches."""
    if not hasattr(model, "_cached"):
        model._cached = Lexicon(model.scores)
    return model._cached


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """A text's toxicity, 0 to 1, from all its words; null and empty texts get the score of harmless text."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        lexicon = _lexicon(model)
        found = [model.surprise(*model.segments(x, lexicon)) for x in texts.to_pylist()]
        return pa.array(model.score(np.array(found, dtype=float)), pa.float64())

    return score(text)


def toxic_passages(model: ToxicityModel, text: Column) -> Column:
    """All maximal toxic segments as ``first_word, end_word, score``, in text order; empty for null texts."""
    @F.arrow_udf("array<struct<first_word:int,end_word:int,score:double>>")
    def passages(texts: pa.Array) -> pa.Array:
        lexicon = _lexicon(model)
        kind = pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("score", pa.float64())]))
        return pa.array([[dict(zip(("first_word", "end_word", "score"), s)) for s in model.segments(x, lexicon)[1]]
                         for x in texts.to_pylist()], kind)

    return passages(text)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a third of the labels is held out from training."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    held_out = fold("doc_id", 3) == 1
    model = fit_toxicity(docs, labels.where(~held_out), Stages(spark, "toxicity"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_FROM).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the documents that the model, trained on all labels, finds toxic."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    model = fit_toxicity(docs, labels, Stages(spark, "toxicity"))
    return docs.where(toxicity(model, F.col("text")) < REJECT_FROM)
