"""Toxic passages: runs of words that toxic documents use far more than others.

Training counts in how many different labelled texts each word stands. A word's weight is its log-odds between toxic and
other texts under a Dirichlet prior at the base rate, less three standard errors, so that chance
finds in rare words weigh nothing. All other words cost a little. In each text a linear scan
finds all maximal scoring segments (none can be made better by growing or shrinking it). Their
scores become comparable between short and long texts by the extreme-value law: in ``n`` words of
clean text, the expected number of segments that reach ``s`` is K * n * exp(-L * s).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.scratch import stored
from caseflow.llm.words import LETTERS, list_column, slices, word_codes

BUCKETS = 1 << 20
WORD_COST = 0.05
PRIOR_WORDS = 1.0
TRAINING_ROWS = 20_000


@dataclass
class ToxicityModel:
    """Weights by hashed word, the law of segment scores in clean text, and the final calibration."""
    weights: np.ndarray
    decay: float
    rate: float
    intercept: float = 0.0
    slope: float = 1.0

    def segments(self, buckets: np.ndarray) -> list[tuple[int, int, float, float]]:
        """All maximal scoring segments of a text as (first word, end, score, news), in linear time.

        ``news`` is the share of the toxic words' weight that is left when a word counts 1/n at its
        n-th place in the text.
        """
        scores = self.weights[buckets]
        at = np.flatnonzero(scores > 0)
        gains = scores[at].astype(float)
        lefts = np.cumsum(scores, dtype=float)[at] - gains
        found: list[tuple[int, int, float, float]] = []  # start, end, sum before it, sum with it
        lower: list[int] = []  # for each segment the nearest earlier one with a lower sum before it
        for start, left, gain in zip(at.tolist(), lefts.tolist(), gains.tolist()):
            new = (start, start + 1, left, left + gain)
            earlier = len(found) - 1
            while True:
                while earlier >= 0 and found[earlier][2] >= new[2]:
                    earlier = lower[earlier]
                if earlier < 0 or found[earlier][3] >= new[3]:
                    break
                new = (found[earlier][0], new[1], found[earlier][2], new[3])
                following = lower[earlier]
                del found[earlier:], lower[earlier:]
                earlier = following
            found.append(new)
            lower.append(earlier)
        order = np.argsort(buckets[at], kind="stable")
        same = buckets[at][order]
        times = np.empty(len(at))
        times[order] = np.arange(len(at)) - np.searchsorted(same, same) + 1
        weight, new = (np.concatenate([[0.0], np.cumsum(g)]) for g in (gains, gains / times))
        firsts, ends = (np.searchsorted(at, [f[i] for f in found]) for i in (0, 1))
        news = (new[ends] - new[firsts]) / (weight[ends] - weight[firsts])
        return [(start, end, right - left, share) for (start, end, left, right), share in zip(found, news.tolist())]

    def evidence(self, segments: list[tuple[int, int, float, float]], n_words: int) -> float:
        """Summed up over the segments, how far each is beyond what clean text of this length brings.
        Segments that repeat the words of earlier ones add less each time."""
        usual = np.log(self.rate * max(n_words, 1))
        return sum(max(self.decay * score - usual, 0.0) * news for _, _, score, news in segments)

    def probability(self, evidence):
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * np.log1p(evidence), -30, 30)))


def log_odds(toxic: np.ndarray, other: np.ndarray) -> np.ndarray:
    share = toxic.sum() / max(toxic.sum() + other.sum(), 1)
    prior_toxic, prior_other = PRIOR_WORDS * max(share, 1e-6), PRIOR_WORDS * max(1 - share, 1e-6)
    odds = (np.log((toxic + prior_toxic) / (toxic.sum() + prior_toxic * BUCKETS))
            - np.log((other + prior_other) / (other.sum() + prior_other * BUCKETS)))
    odds -= np.log((prior_toxic / (toxic.sum() + prior_toxic * BUCKETS)) / (prior_other / (other.sum() + prior_other * BUCKETS)))
    sure = odds - 3 * np.sqrt(1 / (toxic + prior_toxic) + 1 / (other + prior_other))
    return np.where(sure > 0, sure, -WORD_COST).astype(np.float32)


def score_law(weights: np.ndarray, clean: np.ndarray) -> tuple[float, float]:
    """Decay L, where clean words have an expected exp(L * weight) of 1, and the rate K of segments."""
    share = np.where((clean > 0) | (weights > 0), clean + 0.5, 0)
    share /= share.sum()
    low, high = 1e-3, 5.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(np.minimum(middle * weights, 500))).sum() < 1 else (low, middle)
    return low, max(float(share[weights > 0].sum()), 1e-9)


def logistic_fit(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a slightly damped logistic regression on log(1 + evidence), by Newton's method."""
    x, weights = np.stack([np.ones(len(evidence)), np.log1p(evidence)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 0.05 * weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def buckets_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    codes, bounds = word_codes(column, LETTERS)
    return (codes % BUCKETS).astype(np.int64), bounds


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from documents (doc_id, text) with a label (doc_id, toxic 0 or 1).

    ``usable`` is a condition on doc_id. Of more than ``max_rows`` usable labels, those with the
    smallest hash of their id are taken, so the sample has a fixed bound and is always the same.
    Three quarters of it give the weights for the calibration on the last quarter; the final
    weights come from all. Labels that are null or name no document are ignored. Without a toxic
    or without another example nothing counts as toxic.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)")
    labels = labels if usable is None else labels.where(usable)
    sample = (labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
              .withColumn("late", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(4)) == 0))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                    .groupBy("text", "late").agg(F.max("toxic").alias("toxic")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(4 * BUCKETS, np.int32)
        for part in slices(batches):
            buckets, bounds = buckets_of(part.column("text"))
            group = part.column("toxic").to_numpy() + 2 * part.column("late").to_numpy(zero_copy_only=False)
            for start, end, first in zip(bounds, bounds[1:], group * BUCKETS):
                total[np.unique(buckets[start:end]) + first] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].astype(np.int64))], ["bucket", "n"])

    rows = sample.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(4 * BUCKETS)
    total[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    other, toxic, late_other, late_toxic = total.reshape(4, BUCKETS)
    if not (toxic + late_toxic).any() or not (other + late_other).any():
        return ToxicityModel(np.full(BUCKETS, -WORD_COST, np.float32), 1.0, 1e-9, -5.0, 0.0)

    weights = log_odds(toxic, other)
    first = ToxicityModel(weights, *score_law(weights, other))
    held = with_toxicity(sample.where("late"), first, "found").select("toxic", "found.evidence").toPandas()
    weights = log_odds(toxic + late_toxic, other + late_other)
    fit = logistic_fit(held["evidence"].to_numpy(float), held["toxic"].to_numpy(float))
    return ToxicityModel(weights, *score_law(weights, other + late_other), *fit)


FOUND = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("evidence", T.DoubleType()),
    T.StructField("starts", T.ArrayType(T.LongType())),
    T.StructField("ends", T.ArrayType(T.LongType())),
])


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs``, all columns kept, with a struct ``name``: score (0 to 1), evidence, and the first
    word and end of each toxic passage. A column that has this name already is replaced. Null,
    empty and wordless texts have no passage and the score of clean text."""
    docs = docs.drop(name)
    # Plain names on the way: Spark can't hand columns with a dot in their name to Python.
    plain = docs.toDF(*(c if c == "text" else f"c{i}" for i, c in enumerate(docs.columns)))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in slices(batches):
            buckets, bounds = buckets_of(part.column("text"))
            segments = [model.segments(buckets[a:b]) for a, b in zip(bounds, bounds[1:])]
            evidence = np.array([model.evidence(s, n) for s, n in zip(segments, np.diff(bounds))], float)
            lengths = [len(s) for s in segments]
            flat = np.array([x[:2] for s in segments for x in s], np.int64).reshape(-1, 2)
            found = pa.StructArray.from_arrays(
                [pa.array(model.probability(evidence)), pa.array(evidence),
                 list_column(flat[:, 0], lengths), list_column(flat[:, 1], lengths)], names=FOUND.names)
            yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, "found"])
    return (plain.mapInArrow(scan, T.StructType([*plain.schema.fields, T.StructField("found", FOUND)]))
            .toDF(*docs.columns, name))
