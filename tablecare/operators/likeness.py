"""Link two registers of people that share no key, in spite of typing errors.

Pairs are proposed where some fields agree and another is close: a name with a
character too many or too few, exchanged names, a birth date a few days off.
How much each kind of agreement says follows from how often it happens by
chance, which is counted from the registers, and how often for one person,
which expectation maximisation estimates from the proposed pairs themselves.
A pair's probability takes into account all other partners its two sides have,
so no record is linked twice and records that nothing tells apart are not linked.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.session import materialize

FIELDS = ["given_name", "family_name", "gender", "birthdate"]
ROUNDS = 25
LONGEST_SPELLED = 100
DAYS_OFF = 7
UNKNOWN = "unknown"
# A first guess of how often each kind of agreement is found between two records of one person.
FIRST_SHARES = {
    "names": {"same": 0.8, "exchanged": 0.05, "family close": 0.05, "given close": 0.05, "other": 0.05},
    "date": {"same": 0.9, "near": 0.05, "other": 0.05},
    "sex": {"same": 0.95, "other": 0.05},
}


def _spellings(name: str) -> Column:
    """The name and all that is left of it when one character is taken out: near names share one of them."""
    places = F.when(F.char_length(name).between(1, LONGEST_SPELLED), F.sequence(F.lit(1), F.char_length(name))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.concat(F.array(name), F.transform(places, lambda i: F.concat(
        F.substring(F.col(name), F.lit(1), i - 1), F.substring(F.col(name), i + 1, F.lit(LONGEST_SPELLED))))))


def _people(register: DataFrame, id_col: str) -> DataFrame:
    """Records that are alike in every field as one row: its smallest id and their number ``n``."""
    plain = [F.lower(F.trim(c)).alias(c) for c in FIELDS[:3]]
    return register.select(F.col(id_col).alias("id"), *plain, F.col("birthdate").cast("date").alias("birthdate")).groupBy(*FIELDS).agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))


def _keys(people: DataFrame) -> DataFrame:
    """``(id, key)``: records of one person share a key unless several fields are wrong."""
    week = F.floor(F.unix_date("birthdate") / DAYS_OFF)
    return people.select("id", F.explode(F.array_distinct(F.concat(
        F.transform(_spellings("family_name"), lambda s: F.xxhash64(F.lit("family"), "birthdate", "given_name", s)),
        F.transform(_spellings("given_name"), lambda s: F.xxhash64(F.lit("given"), "birthdate", "family_name", s)),
        F.array(F.xxhash64(F.lit("exchanged"), "birthdate", F.least("given_name", "family_name"), F.greatest("given_name", "family_name")),
                F.xxhash64(F.lit("date"), "given_name", "family_name", week),
                F.xxhash64(F.lit("date"), "given_name", "family_name", week + 1))))).alias("key"))


def _chance(a: DataFrame, b: DataFrame, value: Column) -> Column:
    """How often a record of ``a`` and one of ``b``, taken at random, share one of the values in the array ``value``."""
    counts = [side.select(F.explode(value).alias("value"), "n").filter("value IS NOT NULL").groupBy("value").agg(F.sum("n").cast("double").alias(name))
              for side, name in ((a, "in_a"), (b, "in_b"))]
    return counts[0].join(counts[1], "value").agg(F.coalesce(F.sum(F.col("in_a") * F.col("in_b")), F.lit(0.0))).first()[0]


def _kinds(a: str, b: str) -> list[Column]:
    """How the names, birth dates and genders of two records agree."""
    def col(side: str, name: str) -> Column:
        return F.col(f"{side}.{name}")
    given, family = col(a, "given_name") == col(b, "given_name"), col(a, "family_name") == col(b, "family_name")
    exchanged = (col(a, "given_name") == col(b, "family_name")) & (col(a, "family_name") == col(b, "given_name"))
    close = {n: F.levenshtein(col(a, n), col(b, n), 2) >= 0 for n in FIELDS[:2]}
    off = F.abs(F.datediff(col(a, "birthdate"), col(b, "birthdate")))
    return [F.when(given & family, "same").when(exchanged, "exchanged").when(given & close["family_name"], "family close")
             .when(family & close["given_name"], "given close").otherwise("other").alias("names"),
            F.when(off.isNull(), UNKNOWN).when(off == 0, "same").when(off <= DAYS_OFF, "near").otherwise("other").alias("date"),
            F.when((col(a, "gender") == col(b, "gender")).isNull(), UNKNOWN).when(col(a, "gender") == col(b, "gender"), "same")
             .otherwise("other").alias("sex")]


def estimated_odds(patterns: dict[tuple, int], chances: dict[str, dict[str, float]], pairs: float, first: float) -> dict[tuple, float]:
    """The odds that a pair with a pattern of agreements is one person, by expectation maximisation.

    ``patterns`` counts the proposed pairs by pattern, ``chances`` says how
    often each kind of agreement comes about at random, and ``pairs`` is the
    number of all possible pairs, ``first`` of which are expected to be right.
    """
    shares, right, odds = {f: dict(s) for f, s in FIRST_SHARES.items()}, first, {}
    for _ in range(ROUNDS):
        prior = right / max(pairs - right, 1.0)
        odds = {p: prior * prod(shares[f][k] / chances[f][k] for f, k in zip(shares, p) if k != UNKNOWN) for p in patterns}
        sure = {p: n * odds[p] / (1 + odds[p]) for p, n in patterns.items()}
        right = max(sum(sure.values()), 1e-9)
        for i, (field, kinds) in enumerate(shares.items()):
            known = sum(s for p, s in sure.items() if p[i] != UNKNOWN)
            # One half more for every kind, so that none is taken to be impossible.
            shares[field] = {k: (sum(s for p, s in sure.items() if p[i] == k) + 0.5) / (known + 0.5 * len(kinds)) for k in kinds}
    return odds


def link_by_likeness(register_a: DataFrame, register_b: DataFrame, a_id: str = "a_id", b_id: str = "b_id") -> DataFrame:
    """``(b_id, a_id, probability)``: who in ``register_a`` is who in ``register_b``.

    Both registers hold an id, given_name, family_name, gender and birthdate;
    names are compared without outer blanks and in lower case.  A missing
    gender or date says nothing, but both sides of a pair must have or lack a
    date.  Only pairs more likely right than wrong are returned, and every id
    at most once.  Registers without records in common give no rows.
    """
    spark = register_a.sparkSession
    a, b = materialize(_people(register_a, a_id), "register"), materialize(_people(register_b, b_id), "register")
    size = [side.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] for side in (a, b)]
    everyone = float(max(size[0] * size[1], 1))
    agree = {c: max(_chance(a, b, F.array(c)), 1.0) / everyone for c in FIELDS}
    close = {c: max(_chance(a, b, _spellings(c)), 1.0) / everyone for c in FIELDS[:2]}
    both = agree["given_name"] * agree["family_name"]
    chances = {"names": {"same": both, "exchanged": both, "family close": agree["given_name"] * close["family_name"],
                         "given close": close["given_name"] * agree["family_name"], "other": 1.0},
               "date": {"same": agree["birthdate"], "near": min(2 * DAYS_OFF * agree["birthdate"], 1.0), "other": 1.0},
               "sex": {"same": agree["gender"], "other": max(1.0 - agree["gender"], 1e-9)}}

    met = _keys(a).withColumnRenamed("id", "a").join(_keys(b).withColumnRenamed("id", "b"), "key").select("a", "b").distinct()
    pairs = materialize(met.join(a.alias("x"), F.col("a") == F.col("x.id")).join(b.alias("y"), F.col("b") == F.col("y.id"))
                        .select("a", "b", F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b"), *_kinds("x", "y")), "pairs")
    kinds = list(FIRST_SHARES)
    patterns = {tuple(r[k] for k in kinds): r["count"] for r in pairs.groupBy(*kinds).count().collect()}  # a few dozen at most
    odds = estimated_odds(patterns, chances, everyone, min(size) / 2)
    weighed = pairs.join(F.broadcast(spark.createDataFrame([(*p, o) for p, o in odds.items()], "names string, date string, sex string, odds double")), kinds)
    rivals = [weighed.groupBy(own).agg(F.sum(F.col(n) * F.col("odds")).alias(f"of_{own}")) for own, n in (("a", "n_b"), ("b", "n_a"))]
    probability = F.col("odds") / (1 + F.col("of_a") + F.col("of_b") - F.col("odds"))
    return (weighed.join(rivals[0], "a").join(rivals[1], "b").select(F.col("b").alias(b_id), F.col("a").alias(a_id), probability.alias("probability"))
            .filter("probability > 0.5"))
