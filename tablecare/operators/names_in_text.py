"""Hide the names of people in free text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.session import materialize

WORD = r"[\p{L}\p{M}\p{Nd}]+"
MASK = "XXX"


def words(text: Column) -> Column:
    """The runs of letters, marks and digits in a text."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def name_phrases(names: DataFrame, orders: list[list[str]]) -> DataFrame:
    """``(phrase, size)``: every name of two words or more, its columns put together in each of ``orders``."""
    parts = [names.select(words(F.lower(F.concat_ws(" ", *order))).alias("words")) for order in orders]
    found = reduce(DataFrame.unionByName, parts).filter(F.size("words") > 1)
    return found.select(F.array_join("words", " ").alias("phrase"), F.size("words").alias("size")).distinct()


def hide_names(notes: DataFrame, phrases: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``notes`` with every word of a name in ``text`` replaced, and ``hidden``, the number of words replaced.

    A name of ``phrases`` stands where its words follow one another, in any
    case and whatever is between them; overlapping names are all hidden.  All
    word sequences as long as some name are looked up in one join, so neither
    the number of names nor a name that many notes share makes a difference.
    ``key`` helps to find a note again and may repeat.  Null texts stay null.
    """
    phrases = materialize(phrases, "phrases")
    sizes = sorted(r["size"] for r in phrases.select("size").distinct().collect())  # as many as names differ in length
    found = words(F.col(text))

    def sequences(size: int) -> Column:
        starts = F.when(F.size("_words") >= size, F.sequence(F.lit(0), F.size("_words") - size)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(
            i.alias("at"), F.lit(size).alias("size"), F.lower(F.array_join(F.slice("_words", i + 1, size), " ")).alias("phrase")))

    own = [F.col(key).alias("_key"), F.xxhash64(text).alias("_version")]
    hits = (notes.select(*own, found.alias("_words")).select("_key", "_version", F.explode(F.flatten(F.array(*[sequences(s) for s in sizes]))).alias("s"))
            .select("_key", "_version", "s.*").join(phrases.select("phrase"), "phrase", "left_semi")
            if sizes else notes.select(*own, F.lit(0).alias("at"), F.lit(0).alias("size")).limit(0))
    places = hits.groupBy("_key", "_version").agg(F.array_distinct(F.flatten(F.collect_set(
        F.sequence("at", F.col("at") + F.col("size") - 1)))).alias("_places"))
    gaps = F.split(text, WORD, -1)
    masked = F.array_join(F.transform(gaps, lambda gap, i: F.concat(
        gap, F.when(F.array_contains("_places", i), F.lit(MASK)).otherwise(F.coalesce(F.get(found, i), F.lit(""))))), "")
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_version"))
    return notes.join(places, same, "left").select(
        *[F.when(F.col("_places").isNull(), F.col(text)).otherwise(masked).alias(text) if c == text else F.col(c) for c in notes.columns if c != "hidden"],
        F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias("hidden"))
