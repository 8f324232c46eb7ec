"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  An n-gram's vector binds its
letters: each is rotated by its place and they are multiplied.  A text is the
bundle (sum) of its n-gram vectors, and a language's prototype is the bundle
of its sample texts.  A text goes to the language with the highest cosine.

The product of a bundle and a prototype is the sum of its n-grams' products,
so these are worked out once per n-gram and no text's vector has to be built.
A bundle's length is taken at its expected value, the root of the sum of
squared n-gram counts, which random vectors keep closely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSIONS = 4096
LATIN, OTHERS = 26, 13
SYMBOLS = 1 + LATIN + OTHERS  # a gap between words, a to z, and groups of other letters
GRAMS = SYMBOLS ** 3  # n-grams of three fit 16 bits
CHUNK = 1 << 20
SAMPLE_PER_LANGUAGE = 1000
SAMPLE_PARTS = 8  # one language's sample is bundled in as many groups, so that few texts are held at once
SPARE = 4
MIN_SCORE = 0.1
MIN_CHARS_TO_REJECT = 200


@lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    """The symbol of each code point; 0 for what is no letter."""
    table = np.zeros(0x110000, np.uint16)
    letters = np.array([c for c in range(len(table)) if chr(c).isalpha()])
    table[letters] = 1 + LATIN + letters % OTHERS
    table[ord("a"):ord("z") + 1] = np.arange(1, LATIN + 1)
    return table


def text_grams(text: str | None) -> np.ndarray:
    """The n-grams of letters and single gaps in the lower-cased text, in order."""
    parts, carried, text = [], np.zeros(1, np.uint16), text or ""
    for at in range(0, len(text), CHUNK):
        points = np.frombuffer(text[at:at + CHUNK].lower().encode("utf-32-le"), np.uint32)
        symbols = np.concatenate([carried, _symbol_table()[points], np.zeros(int(at + CHUNK >= len(text)), np.uint16)])
        symbols = symbols[np.concatenate([[True], (symbols[1:] > 0) | (symbols[:-1] > 0)])]
        parts.append(symbols[:-2] * np.uint16(SYMBOLS * SYMBOLS) + symbols[1:-1] * np.uint16(SYMBOLS) + symbols[2:])
        carried = symbols[-2:]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint16)


def _gram_vectors() -> Iterator[np.ndarray]:
    """The n-gram vectors in order, a block for each first letter."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
    last = (np.roll(letters, 1, axis=1)[:, None] * letters[None]).reshape(-1, DIMENSIONS)
    for first in np.roll(letters, 2, axis=1):
        yield first * last


@dataclass(frozen=True)
class LanguageModel:
    """``scores[gram, language]``: the n-gram vector's product with the prototype, scaled to give cosines."""

    languages: list[str]
    scores: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        grams = np.sort(text_grams(text), kind="stable")
        if not self.languages or not len(grams):
            return UNKNOWN, 0.0
        firsts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        counts = np.diff(firsts, append=len(grams)).astype(np.float32)
        cosines = counts @ self.scores[grams[firsts]] / np.sqrt(np.square(counts, dtype=np.float64).sum())
        best = int(cosines.argmax())
        return self.languages[best], float(min(max(cosines[best], 0.0), 1.0))


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn a prototype for each ``lang`` of ``labelled(doc_id, text, lang)``.

    At most ``per_language`` documents of each language are used, chosen by a
    hash of their ids; rows without language or text are left out.  Of no rows
    comes a model that calls every text unknown.

    Rows are ranked by that hash.  Only hashes low enough to hold a few times
    the sample are looked at, so what is shuffled does not grow with the table.
    """
    place = F.xxhash64("doc_id")
    # One small row per language, of which the model itself holds a whole prototype.
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("_rows"), F.min(place).alias("_least"))
    highest = F.lit(-2.0 ** 63) + F.lit(2.0 ** 64) * SPARE * per_language / F.col("_rows")
    low = labelled.join(F.broadcast(sizes), "lang").filter((place.cast("double") <= highest) | (place == F.col("_least")))
    chosen = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    sample = (low.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
              .withColumn("n", F.row_number().over(chosen)).filter(F.col("n") <= per_language))

    def bundle(rows: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.bincount(text_grams(t), minlength=GRAMS) for t in rows["text"]).astype(np.float64).reshape(SYMBOLS, -1)
        return pd.DataFrame({"lang": rows["lang"].iloc[:1], "vector": [sum(part @ vectors for part, vectors in zip(counts, _gram_vectors()))]})

    # Bundles hold whole numbers, so they add up to the same prototype however the sample is split.
    parts = (sample.select("lang", "text", (F.col("n") % SAMPLE_PARTS).alias("part")).groupBy("lang", "part")
             .applyInPandas(bundle, "lang string, vector array<double>").collect())
    languages = sorted({p["lang"] for p in parts})
    if not languages:
        return LanguageModel([], np.zeros((GRAMS, 0), np.float32))
    bundles = np.zeros((len(languages), DIMENSIONS))
    for p in parts:
        bundles[languages.index(p["lang"])] += p["vector"]
    prototypes = (bundles / np.maximum(np.linalg.norm(bundles, axis=1, keepdims=True), 1.0)).T.astype(np.float32)
    scores = np.concatenate([vectors @ prototypes for vectors in _gram_vectors()]) / np.sqrt(DIMENSIONS)
    return LanguageModel(languages, scores)


def predicted(text: Column, model: LanguageModel) -> Column:
    """``struct<lang_pred, score>`` of each whole text; ``und`` and 0 for null and for texts without a letter."""
    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                          ["lang_pred", "score"])
    return identify(text)


def held_out_predictions(docs: DataFrame) -> DataFrame:
    """Predict the language of every document, with a third of them held out of training by a hash of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs.filter(~F.coalesce(held_out, F.lit(False))))
    return (docs.select("doc_id", held_out.alias("held_out"), predicted(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def in_known_language(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text resembles one of the languages that ``docs`` is labelled with.

    Texts without a letter go, and so do those of 200 characters or more whose
    best cosine is under ``min_score``, such as encoded data; shorter texts
    say too little to be rejected.  If no row has a language, all stay.
    """
    model = train(docs)
    if not model.languages:
        return docs
    found = predicted(F.col("text"), model)
    return docs.withColumn("_found", found).filter(
        (F.col("_found.lang_pred") != UNKNOWN)
        & ((F.col("_found.score") >= min_score) | (F.char_length("text") < MIN_CHARS_TO_REJECT))).drop("_found")
