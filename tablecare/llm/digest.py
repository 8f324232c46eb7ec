"""Document fingerprints from improbable features, to tell how much two texts share.

Every window of 16 bytes gets a measure of its (collision) entropy: how often
its bytes repeat nearby.  How rare each value is in the whole corpus ranks the
windows, and a window that is the rarest in enough neighbourhoods becomes a
feature.  Features depend on nearby bytes only, so an edit changes few.  They
go into Bloom filters of 2,048 bits, a new one whenever the last is full.  Two
fingerprints are alike by the bits their filters share beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 16
NEIGHBOURHOOD = 32
MIN_WINS = 8
VALUES = WINDOW * WINDOW
FILTER_BYTES, FEATURES_PER_FILTER, BITS_PER_FEATURE = 256, 160, 5
FILTER_BITS = FILTER_BYTES * 8
BIT_SHIFTS = np.arange(BITS_PER_FEATURE, dtype=np.uint64) * np.uint64(11)
FACTORS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)  # odd numbers that spread bits well
CHUNK, PLACE_BITS = 1 << 20, 21
OVERLAP = 2 * WINDOW + NEIGHBOURHOOD


def _chunks(text: bytes) -> Iterator[bytes]:
    """The text in overlapping pieces, so that memory is bounded and no neighbourhood is cut."""
    for at in range(0, max(len(text) - OVERLAP, 1), CHUNK):
        yield text[at:at + CHUNK + OVERLAP]


def window_values(text: bytes) -> np.ndarray:
    """For each window, how often its bytes equal one of the 15 before them; high where entropy is low."""
    data = np.frombuffer(text, np.uint8)
    repeats = np.zeros(len(data), np.uint8)
    for back in range(1, min(WINDOW, len(data))):
        repeats[back:] += data[back:] == data[:-back]
    sums = np.concatenate([[0], np.cumsum(repeats, dtype=np.int32)])
    return sums[WINDOW:] - sums[:-WINDOW] if len(data) >= WINDOW else np.zeros(0, np.int32)


def _rarest(text: bytes, ranks: np.ndarray) -> np.ndarray:
    """Where the windows stand that are the rarest (the first, among equals) in at least 8 neighbourhoods."""
    best = ranks[window_values(text)] << PLACE_BITS
    best |= np.arange(len(best), dtype=np.int32)
    wins, reach = min(MIN_WINS, max(len(best) - NEIGHBOURHOOD, 1)), 1
    while reach < NEIGHBOURHOOD and reach < len(best):
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    winners = best & ((1 << PLACE_BITS) - 1)
    firsts = np.flatnonzero(np.diff(winners, prepend=-1))
    counts = np.diff(firsts, append=len(winners))
    return winners[firsts[counts >= min(wins, counts.max())]]


def _feature_hashes(text: bytes, ranks: np.ndarray) -> np.ndarray:
    """A hash of each feature; a text shorter than a window is one feature."""
    if len(text) < WINDOW:
        text = text.ljust(WINDOW, b"\0")
    data = np.frombuffer(text, np.uint8)
    halves = data[_rarest(text, ranks)[:, None] + np.arange(WINDOW)].view(np.uint64)
    mixed = (halves[:, 0] ^ (halves[:, 0] >> np.uint64(31))) * FACTORS[0] + halves[:, 1]
    mixed = (mixed ^ (mixed >> np.uint64(29))) * FACTORS[1]
    return mixed ^ (mixed >> np.uint64(32))


def text_digest(text: bytes | None, ranks: np.ndarray) -> str:
    """The chained filters of a text in base 64; empty for an empty text."""
    if not text:
        return ""
    hashes = np.fromiter(dict.fromkeys(h for chunk in _chunks(text) for h in _feature_hashes(chunk, ranks).tolist()), np.uint64)
    out = bytearray()
    for at in range(0, len(hashes), FEATURES_PER_FILTER):
        part, bits = hashes[at:at + FEATURES_PER_FILTER], np.zeros(FILTER_BITS, np.uint8)
        bits[(part[:, None] >> BIT_SHIFTS) % np.uint64(FILTER_BITS)] = 1
        out += np.packbits(bits).tobytes()
    return base64.b64encode(out).decode()


def digest_likeness(one: str, other: str) -> float:
    """0 to 1: the shared part of the shorter fingerprint's filters beyond chance, each against its best match."""
    if one == other:
        return 1.0
    a, b = sorted((np.frombuffer(base64.b64decode(x), np.uint64).reshape(-1, FILTER_BYTES // 8) for x in (one, other)), key=len)
    if not len(a):
        return 0.0
    sizes, total = np.bitwise_count(b).sum(axis=1, dtype=np.int64), 0.0
    for row in a:
        own = int(np.bitwise_count(row).sum())
        chance, most = own * sizes / FILTER_BITS, np.minimum(own, sizes)
        total += float(((np.bitwise_count(b & row).sum(axis=1) - chance) / (most - chance)).clip(0, 1).max())
    return total / len(a)


def rarity_ranks(texts: DataFrame) -> np.ndarray:
    """The rank of each window value by how rare it is over all of ``texts(text)``, the rarest first.

    One pass over the corpus; what reaches the driver is a count for each of
    256 values.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(VALUES, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                for chunk in _chunks(text.as_py() or b""):
                    counts += np.bincount(window_values(chunk), minlength=VALUES)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["value", "n"])

    counts = np.zeros(VALUES, np.int64)
    for value, n in texts.select("text").mapInArrow(count, "value long, n long").groupBy("value").agg(F.sum("n")).collect():
        counts[value] = n
    ranks = np.empty(VALUES, np.int32)
    ranks[np.lexsort((np.arange(VALUES), counts))] = np.arange(VALUES)
    return ranks


def digest(text: Column, ranks: np.ndarray) -> Column:
    """The fingerprint of each whole text; null counts as empty.  Equal texts have equal fingerprints."""
    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([text_digest(t.as_py(), ranks) for t in texts.cast(pa.large_binary())], pa.string())
    return fingerprint(text)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; null if either is."""
    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([None if x is None or y is None else digest_likeness(x, y)
                         for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())
    return compare(one, other)
