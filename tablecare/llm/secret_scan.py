"""Find secrets: known forms by pattern, unknown ones because their characters look random.

A token that could be a key is read in the encoding its characters suggest
(hexadecimal, base 32, base 36 or base 64) and put to three tests of randomness:
chi-squared for an even use of the alphabet, the runs test, and the serial
correlation.  Fisher's method combines them into the probability that random
data look as uneven as the token.

Ordinary words fail clearly.  How small a probability may be for a token to be
reported is settled per class of length over the whole corpus, by controlling
the false-discovery rate: among the tokens reported, at most one in ten is
expected to be ordinary, unless more than a tenth of the random ones would be
lost.  Short tokens say too little for both.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.llm.pii import span_list
from tablecare.session import materialize

FALSE_DISCOVERIES = 0.1
MISSED = 0.1
MISTAKEN = 0.01  # the share of random tokens among those set aside as too uneven
ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}")
BASE_KINDS = ["assign", "access", "hex"]
# The larger alphabets by how common characters are in words and names, which sets those apart from keys more clearly.
ENCODINGS = [(re.compile(r"[0-9a-f]+|[0-9A-F]+"), "0123456789abcdef"), (re.compile(r"[A-Z2-7]+"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
             (re.compile(r"[0-9a-z]+|[0-9A-Z]+"), "etaoinsrhldcumfpgwybvkxjqz0123456789"),
             (re.compile(r".*", re.DOTALL), "etaoinsrhldcumfpgwybvkxjqz0123456789ETAOINSRHLDCUMFPGWYBVKXJQZ+/")]
URL_SAFE = str.maketrans("-_", "+/")
CHARS_PER_CELL = 5
# Probabilities are counted in steps of a twentieth of a power of ten, down to 1e-50.
STEPS, LEAST = 20, 1000
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
CANDIDATE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("length_class", pa.int32()), ("step", pa.int32())])


def _normal_tail(z: float) -> float:
    """Probability of a value as far out as ``z``, on either side."""
    return math.erfc(abs(z) / math.sqrt(2))


def _chi_squared_tail(x: float, df: int) -> float:
    """Upper tail by the Wilson-Hilferty approximation."""
    spread = 2 / (9 * df)
    return math.erfc(((x / df) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread)) / 2


def randomness(token: str) -> float:
    """The probability that random data of the token's encoding look as uneven as the token."""
    alphabet = next(letters for form, letters in ENCODINGS if form.fullmatch(token))
    places = {c: i for i, c in enumerate(alphabet)}
    values = np.array([places.get(c, places.get(c.lower(), len(places) - 1)) for c in token.translate(URL_SAFE)])
    n, k = len(values), len(alphabet)
    cells = max(2, min(k, n // CHARS_PER_CELL))
    expected = np.bincount(np.arange(k) * cells // k, minlength=cells) * n / k
    uneven = _chi_squared_tail(float((np.square(np.bincount(values * cells // k, minlength=cells) - expected) / expected).sum()), cells - 1)
    upper = values >= k / 2
    high, low = int(upper.sum()), int(n - upper.sum())
    mean = 2 * high * low / n + 1
    spread = (mean - 1) * (mean - 2) / (n - 1)
    runs = _normal_tail((1 + int((upper[1:] != upper[:-1]).sum()) - mean) / math.sqrt(spread)) if spread > 0 else 2.0 ** (1 - n)
    away = values - values.mean()
    serial = _normal_tail(float((away[1:] * away[:-1]).sum() / max(np.square(away).sum(), 1e-9)) * math.sqrt(n))
    return _chi_squared_tail(-2 * sum(math.log(max(p, 1e-300)) for p in (uneven, runs, serial)), 6)


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of assignments, access keys and long hexadecimal strings, by start, then kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), i, m.end()) for i, form in ((1, ACCESS), (2, HEX)) for m in form.finditer(text)]
    return [(BASE_KINDS[kind], start, end) for start, kind, end in sorted(found)]


def _candidates(text: str, known: list[tuple[str, int, int]]) -> list[tuple[int, int, int, int]]:
    """Tokens outside known secrets, with their class of length and the step of their probability."""
    out, spans, covered = [], iter([*known, ("", len(text) + 1, 0)]), 0
    _, start, end = next(spans)
    for m in TOKEN.finditer(text):
        while start < m.end():  # both lists are in order, so each is gone through once
            covered = max(covered, end)
            _, start, end = next(spans)
        if covered <= m.start():
            step = min(LEAST, int(-STEPS * math.log10(max(randomness(m[0]), 1e-300))))
            out.append((m.start(), m.end(), (m.end() - m.start()).bit_length(), step))
    return out


def _scanned(text: Column) -> Column:
    @F.arrow_udf("known array<struct<kind:string,start:int,end:int>>, "
                 "candidates array<struct<start:int,end:int,length_class:int,step:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        known, candidates = [], []
        for t in texts:
            text = t.as_py() or ""
            known.append(known_secrets(text))
            candidates.append(_candidates(text, known[-1]))
        rows = [pa.array([[dict(zip(kind.names, x)) for x in row] for row in column], pa.list_(kind))
                for column, kind in ((known, SPAN), (candidates, CANDIDATE))]
        return pa.StructArray.from_arrays(rows, ["known", "candidates"])
    return scan(text)


def _step(probability: float) -> float:
    return -STEPS * math.log10(probability)


def reported_below(counts: dict[int, int], false_discoveries: float = FALSE_DISCOVERIES) -> int:
    """The step below which tokens of one length class are reported, given how many tokens each step has.

    Probabilities of random tokens are spread evenly, so those above one half
    tell how many random tokens there are (at most, at two standard deviations),
    and how many of them lie above any limit; all others there are ordinary.
    The limit goes as low as their share allows, but never so high that more
    than ``MISSED`` of the random are lost.  Tokens that are too uneven to be
    random even for the most uneven of so many are never reported.
    """
    half = math.floor(_step(0.5))
    even = sum(n for step, n in counts.items() if step < half)
    random = (even + 2 * math.sqrt(even + 1)) / (1 - 10 ** (-half / STEPS))
    limit = least = math.ceil(_step(MISSED))
    reported = sum(n for step, n in counts.items() if step < least)
    for step in range(least, LEAST + 1):
        reported += counts.get(step, 0)
        if reported and reported - random * (1 - 10 ** (-(step + 1) / STEPS)) <= false_discoveries * reported:
            limit = step + 1
    more_uneven, total = 0, sum(counts.values())
    for step in sorted(counts, reverse=True):
        more_uneven += counts[step]
        if 10 ** (-step / STEPS) <= MISTAKEN * more_uneven / total:
            limit = min(limit, step)
    return limit


def _limits(candidates: DataFrame, false_discoveries: float) -> dict[int, int]:
    """For each class of length the step below which tokens are reported, over the whole corpus."""
    classes: dict[int, dict[int, int]] = {}
    for length_class, step, n in candidates.groupBy("length_class", "step").count().collect():  # some thousand rows at most
        classes.setdefault(length_class, {})[step] = n
    return {length_class: reported_below(counts, false_discoveries) for length_class, counts in classes.items()}


def find_secrets(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """``(doc_id, known, random)`` per row of ``docs``: spans of known forms, and of other random-looking tokens.

    Spans are code-point offsets, the end excluded.  Matches of a known form
    are the leftmost that do not overlap; too short ones are dropped and not
    searched again.  A null text counts as empty and has none.
    """
    scanned = materialize(docs.select("doc_id", _scanned(F.col("text")).alias("found")).select("doc_id", "found.*"), "secrets")
    limits = _limits(scanned.select(F.explode("candidates").alias("c")).select("c.*"), false_discoveries)
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else F.create_map().cast("map<int,int>")
    random = F.filter("candidates", lambda c: c["step"] < F.coalesce(F.try_element_at(limit, c["length_class"]), F.lit(LEAST + 1)))
    return scanned.select("doc_id", "known", F.transform(random, lambda c: F.struct(
        F.lit("random").alias("kind"), c["start"].alias("start"), c["end"].alias("end"))).alias("random"))


def secrets_report(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each known form, a digest of their spans and the list of all spans."""
    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_start = F.array_sort(F.concat("known", "random"), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(
        _rank(a["kind"]) - _rank(b["kind"])))
    return find_secrets(docs).select("doc_id", *map(count, BASE_KINDS), F.sha2(span_list(F.col("known")), 256).alias("base_sha256"),
                                     span_list(by_start).alias("spans"))


def _rank(kind: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, [*BASE_KINDS, "random"])), kind).cast("int")
