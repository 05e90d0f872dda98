"""Text quality from compression: a text compresses best with a dictionary of texts like it.

Two zstandard dictionaries are built, from texts labelled good and from texts labelled bad. The
difference between the two compressed sizes of a whole text, over their sum, says which side it
resembles. A logistic fit on labelled texts that the dictionaries have not seen turns it into a
probability, together with how far the text shrinks at all and its length: endless repeats shrink
to nothing with either dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.scratch import stored
from caseflow.llm.words import slices

TRAINING_ROWS = 20_000
PIECE_CHARS = 2000
PIECES = 6000  # of each side, so that a dictionary is made from 12 million characters at most
DICTIONARY_BYTES = 112_640
LEVEL = 3


@dataclass
class QualityModel:
    """The two dictionaries and the weights of the logistic fit."""
    good: bytes
    bad: bytes
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            if content:
                dictionary.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary if content else None, write_content_size=False))
        return out


def measures(sizes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What the fit sees of texts, from their compressed sizes (good, bad) and their lengths."""
    total = sizes.sum(axis=1)
    return np.stack([np.ones(len(sizes)), (sizes[:, 1] - sizes[:, 0]) / total,
                     np.log(total / 2 / (lengths + 50)), np.log(lengths + 50) / 10], axis=1)


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def logistic_weights(x: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Slightly damped logistic regression by Newton's method, each step halved until it helps."""
    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, np.where(good > 0, -1, 1) * (x @ w)).sum() + 0.005 * w @ w

    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = probability(x, weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(weights)),
                               x.T @ (good - p) - 0.01 * weights)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights + step
    return weights


def dictionary(pieces: list[str]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train one."""
    samples = [piece.encode() for piece in pieces]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from documents (doc_id, text) with a label (doc_id, quality 0 or 1).

    ``usable`` is a condition on doc_id. Of more than ``max_rows`` usable labels, those with the
    smallest hash of their id are taken, so the sample has a fixed bound and is always the same; of
    repeated labels the highest counts, and equal texts count once. Two thirds of the texts, up to
    PIECES pieces from anywhere in them, make the dictionaries; the rest, whole, makes the fit.
    Labels that are null or name no document are ignored. Without any good or any bad text, each
    text gets the score 1 or 0 of the other, and without labels one half.
    """
    labels = labels.where("doc_id is not null and quality in (0, 1)")
    labels = labels if usable is None else labels.where(usable)
    sample = (labels.groupBy("doc_id").agg(F.max("quality").cast("int").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    sample = stored(docs.select("doc_id", "text").where("text <> ''").join(F.broadcast(sample), "doc_id")
                    .groupBy("text").agg(F.max("good").alias("good"))
                    .withColumn("fit", F.pmod(F.xxhash64("text"), F.lit(3)) == 0))
    begins = F.sequence(F.lit(1), F.char_length("text"), F.lit(PIECE_CHARS))
    pieces = sample.where("not fit").select("good", "text", F.explode(begins).alias("begin")).select(
        "good", F.substring("text", F.col("begin"), F.lit(PIECE_CHARS)).alias("piece"))
    good, bad = ([row.piece for row in pieces.where(F.col("good") == side).orderBy(F.xxhash64("piece"), "piece")
                  .limit(PIECES).collect()] for side in (1, 0))
    if not good or not bad:
        return QualityModel(b"", b"", np.array([30.0 * (bool(good) - bool(bad)), 0, 0, 0]))

    model = QualityModel(dictionary(good), dictionary(bad), np.zeros(4))
    seen = with_quality(sample.where("fit"), model, "found").select("good", "found.*").toArrow()
    sizes = np.stack([seen["good_size"].to_numpy(), seen["bad_size"].to_numpy()], axis=1)
    model.weights = logistic_weights(measures(sizes, seen["size"].to_numpy()), seen["good"].to_numpy().astype(float))
    return model


FOUND = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("size", T.LongType()),
                      T.StructField("good_size", T.LongType()), T.StructField("bad_size", T.LongType())])


def with_quality(docs: DataFrame, model: QualityModel, name: str = "quality") -> DataFrame:
    """``docs`` with a struct ``name``: score (0 to 1, higher is better), the bytes of the text, and
    its compressed sizes with the good and the bad dictionary.

    All columns of ``docs`` stay, but for one called ``name``, which is replaced. A null text counts
    as an empty one, and empty texts get the score of a text with no sign of either side.
    """
    kept = [field for field in docs.schema.fields if field.name != name]
    # Python code can't be given columns with a dot in their name, so they go by number.
    docs = docs.select(*(F.col("`" + field.name.replace("`", "``") + "`").alias(f"c{i}") for i, field in enumerate(kept)))
    text_column = f"c{[field.name for field in kept].index('text')}"
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        good, bad = model.compressors()
        for part in slices(batches, text_column):
            texts = [(text or "").encode() for text in part.column(text_column).to_pylist()]
            sizes = np.array([(len(good.compress(text)), len(bad.compress(text))) for text in texts], np.int64)
            lengths = np.array([len(text) for text in texts], np.int64)
            scores = probability(measures(sizes, lengths), model.weights)
            found = pa.StructArray.from_arrays([pa.array(scores), pa.array(lengths), pa.array(sizes[:, 0]), pa.array(sizes[:, 1])],
                                               names=FOUND.names)
            yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, name])
    return docs.mapInArrow(score, T.StructType([*kept, T.StructField(name, FOUND)]))
