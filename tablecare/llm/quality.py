"""Text quality by logistic regression over hashed word n-grams.

Tokens are runs of letters and digits, or of other signs, with their case.
Single tokens and pairs are hashed to a fixed number of features, with one for
all tokens that repeat the one before.  A text is the sparse vector of their
damped counts, scaled to length one, and its score is the logistic function of
that vector's product with the weights.

Weights are learned with follow-the-regularised-leader updates: every feature
has its own step size, which falls as it is seen, and weights that stay small
are exactly zero.  The updates follow one another, so one task makes them, on
a sample of bounded size.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.llm.words import pieces

TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")
BITS = 18
BIAS = 1 << BITS
MIX = np.uint32(0x9E3779B1)
REPEATED = np.uint32(0)  # one feature for every token that follows itself
SAMPLE = 10_000
EPOCHS = 5
STEP, SMOOTH, L1, L2 = 8.0, 1.0, 0.02, 0.0
THRESHOLD = 0.3


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers in order and their weights in the text; the last one is the constant that every text has."""
    held, counts = np.zeros(0, np.uint32), np.zeros(0)
    last = np.zeros(0, np.uint32)
    for piece in pieces(text or b""):
        tokens = np.concatenate([last, np.fromiter(map(crc32, TOKEN.findall(piece)), np.uint32)])
        pairs = np.where(tokens[:-1] == tokens[1:], REPEATED, (tokens[:-1] * MIX ^ tokens[1:]) * MIX)
        found, times = np.unique(np.concatenate([tokens[len(last):] * MIX, pairs]) >> np.uint32(32 - BITS), return_counts=True)
        held, places = np.unique(np.concatenate([held, found]), return_inverse=True)
        counts = np.bincount(places, np.concatenate([counts, times]))
        last = tokens[-1:]
    values = np.log1p(counts).astype(np.float32)
    return np.append(held, BIAS).astype(np.int32), np.append(values / max(np.linalg.norm(values), 1.0), 1.0).astype(np.float32)


def _probability(margin: float) -> float:
    return float(1.0 / (1.0 + np.exp(-np.clip(margin, -35.0, 35.0))))


def learn(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights after a few passes over ``(features, values, label)`` rows."""
    z, n = np.zeros(BIAS + 1), np.zeros(BIAS + 1)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0.0)
        return -shrunk / ((SMOOTH + np.sqrt(n[at])) / STEP + L2)

    for _ in range(EPOCHS):
        for at, values, label in rows:
            w = weights(at)
            slope = (_probability(w @ values) - label) * values
            z[at] += slope - (np.sqrt(n[at] + slope ** 2) - np.sqrt(n[at])) / STEP * w
            n[at] += slope ** 2
    return weights(slice(None)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray

    def score(self, text: bytes | None) -> float:
        at, values = features(text)
        return _probability(self.weights[at] @ values)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learn from the texts of ``docs(doc_id, text)`` that ``labels(doc_id, quality)`` marks with 1 or 0.

    At most ``sample`` labels are used, chosen by a hash of their ids, so what
    is learned from has a bound whatever the tables' size.  Labels that are
    null or have no document are left out; without any, every text scores 0.5.
    """
    marked = (labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))

    @F.arrow_udf("held array<int>, values array<float>")
    def vectors(texts: pa.Array) -> pa.Array:
        found = [features(t.as_py()) for t in texts.cast(pa.large_binary())]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.list_(pa.int32())),
                                           pa.array([f[1] for f in found], pa.list_(pa.float32()))], ["held", "values"])

    def learned(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "doc_id"])
        return pd.DataFrame({"weights": [learn(list(zip(rows["held"], rows["values"], rows["quality"])))]})

    chosen = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id")
    found = (chosen.select("doc_id", "quality", vectors("text").alias("v"), F.xxhash64("doc_id", F.lit("order")).alias("place"))
             .select("doc_id", "quality", "v.held", "v.values", "place").groupBy().applyInPandas(learned, "weights array<float>").first())
    return QualityModel(np.array(found["weights"], np.float32) if found else np.zeros(BIAS + 1, np.float32))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability that a text is good; a null text scores like an empty one."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts.cast(pa.large_binary())], pa.float64())
    return score(text)


def held_out_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document, with a fifth of the labels held out of training by a hash of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, labels.filter(~F.coalesce(held_out, F.lit(False))))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
