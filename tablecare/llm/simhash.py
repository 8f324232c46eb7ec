"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Search for near fingerprints, over distinct fingerprints only:

1. A fingerprint is cut into blocks, two more than the bits that may differ.
   Two near fingerprints agree in at least two whole blocks, so each is filed
   under every pair of its blocks.
2. Each filed fingerprint carries a row of the pivot table: its Hamming
   distances to a fixed set of reference fingerprints.  By the triangle
   inequality no such distance differs by more bits than the fingerprints do,
   so a pair whose largest coordinate difference is above the limit goes
   without a look at the fingerprints.
3. What survives is compared bit by bit.

A crowded file (thousands of lightly edited copies) would yield a quadratic
number of pairs.  Its members are filed anew under every point within one bit
of them: two fingerprints meet there exactly if they are near, and a point has
at most 65 members, so the links stay few and none is lost.

A text edited in a few places often changes more bits than may differ.  To
drop near copies, every text therefore gets several fingerprints of the same
shingles, and a pair counts as near if any of them is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecare.operators.components import connected_components
from tablecare.session import materialize

BITS = 64
HASH_SEED = 42
REFERENCES = 16
CROWDED = 32
CHUNK = 1 << 16
FINGERPRINTS = 4
# Odd numbers that give the same shingle hash other bits for every further fingerprint.
REMIX = np.array([1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _shingles(words: list[bytes], size: int) -> Iterator[bytes]:
    if len(words) < size:
        return iter([b" ".join(words)] if words else [])
    return map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))


def text_fingerprints(text: bytes | None, size: int, count: int) -> list[int]:
    """``count`` SimHashes of one text as signed 64-bit numbers; all 0 for a text without words."""
    digest = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    shingles = _shingles((text or b"").lower().split(), size)
    ones, total = np.zeros((count, BITS), np.int64), 0
    while len(hashes := np.fromiter(map(digest, islice(shingles, CHUNK)), np.uint64)):
        for i in range(count):
            mixed = hashes if i == 0 else (hashes ^ hashes >> np.uint64(32)) * REMIX[i]
            mixed = mixed if i == 0 else mixed ^ mixed >> np.uint64(29)
            ones[i] += np.unpackbits(mixed.astype(">u8").view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return [int.from_bytes(np.packbits(2 * row > total).tobytes(), "big", signed=True) for row in ones]


def text_fingerprint(text: bytes | None, size: int) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 for a text without words."""
    return text_fingerprints(text, size, 1)[0]


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text's word shingles, as a long.

    A-Z are lower-cased, words end at ASCII white space, and each shingle
    counts as often as it occurs.  A bit is set if it is set in over half of
    the shingles' XXH64 hashes.  Null counts as empty.
    """
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(t.as_py(), shingle_words)
                         for t in texts.cast(pa.large_binary())), pa.int64())
    return simhash(text)


def fingerprints(text: Column, shingle_words: int, count: int) -> Column:
    """An array of ``count`` fingerprints of each text, the first as :func:`fingerprint` gives it."""
    @F.arrow_udf("array<long>")
    def simhashes(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprints(t.as_py(), shingle_words, count) for t in texts.cast(pa.large_binary())], pa.list_(pa.int64()))
    return simhashes(text)


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _block_masks(max_bits: int) -> list[int]:
    edges = [BITS * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [_signed(a | b) for a, b in combinations(blocks, 2)]


def _reference_distances(value: Column) -> Column:
    """The pivot table's row of a fingerprint: its distance to each reference fingerprint."""
    return F.array(*[F.bit_count(value.bitwiseXOR(F.xxhash64(F.lit(i)))).cast("byte") for i in range(REFERENCES)])


def _crowded_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs that link all near fingerprints of ``prints(fp)`` through points within one bit of both."""
    one = [F.lit(_signed(1 << i)) for i in range(BITS)]
    if max_bits == 2:
        points = [F.col("fp"), *(F.col("fp").bitwiseXOR(b) for b in one)]
        keys = [F.struct(F.lit(0).alias("bit"), p.alias("point")) for p in points]
    else:
        keys = [F.struct(F.lit(i).alias("bit"), F.col("fp").bitwiseOR(b).alias("point")) for i, b in enumerate(one)]
    members = (prints.select("fp", F.explode(F.array(*keys)).alias("key"))
               .groupBy("key").agg(F.collect_set("fp").alias("near")).filter(F.size("near") > 1))
    return (members.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).filter("a <> b").distinct()
            .select("a", "b", _reference_distances(F.col("a")).alias("da"), _reference_distances(F.col("b")).alias("db")))


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(src, dst)`` links between distinct fingerprints ``prints(fp)`` that differ in at most ``max_bits`` (1 or 2).

    Any two near fingerprints are joined by a path of links, each of which
    holds; in crowded neighbourhoods not every pair gets a link of its own.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    files = F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
                      for i, m in enumerate(_block_masks(max_bits))])
    filed = prints.select("fp", F.explode(files).alias("file"))
    sizes = filed.groupBy("file").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    shared = materialize(filed.join(sizes, "file").withColumn("distances", _reference_distances(F.col("fp"))), "filed")
    few = shared.filter(F.col("members") <= CROWDED)
    a = few.select("file", F.col("fp").alias("a"), F.col("distances").alias("da"))
    b = few.select("file", F.col("fp").alias("b"), F.col("distances").alias("db"))
    pairs = a.join(b, "file").filter("a < b").drop("file")
    crowded = _crowded_pairs(shared.filter(F.col("members") > CROWDED).select("fp").distinct(), max_bits)
    apart = F.array_max(F.zip_with("da", "db", lambda x, y: F.abs(x - y)))
    return (pairs.unionByName(crowded).filter(apart <= max_bits)
            .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
            .select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct())


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(fp, root)`` for those distinct fingerprints of ``prints(fp)`` that have a near one."""
    return connected_components(near_links(prints, max_bits)).withColumnsRenamed({"node": "fp"})


def duplicate_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints; copies share a fingerprint and so a component.  Documents
    without words all have fingerprint zero.  Rows with a null id keep their
    row, and get a null component only if no member has an id.  Repeated rows
    are repeated in the result; an empty table gives an empty result.
    """
    signed = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    classes = materialize(signed.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "classes")
    rooted = (classes.join(linked_fingerprints(classes.select("fp"), max_bits), "fp", "left")
              .withColumn("root", F.coalesce("root", "fp")))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(first, "root").select("fp", "component_id")
    return signed.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def _linked_classes(classes: DataFrame, max_bits: int, count: int) -> DataFrame:
    """``(class, root)`` for the rows of ``classes(class, fps)`` that are near another in any of their fingerprints."""
    links = []
    for i in range(count):
        held = classes.select("class", F.get("fps", F.lit(i)).alias("fp"))
        first = materialize(held.groupBy("fp").agg(F.min("class").alias("first")), "fingerprints")
        ends = [first.select(F.col("fp").alias(end), F.col("first").alias(f"{end}_class")) for end in ("src", "dst")]
        near = near_links(first.select("fp"), max_bits).join(ends[0], "src").join(ends[1], "dst")
        links += [held.join(first, "fp").select(F.col("class").alias("src"), F.col("first").alias("dst")),
                  near.select(F.col("src_class").alias("src"), F.col("dst_class").alias("dst"))]
    return connected_components(reduce(DataFrame.unionByName, links)).withColumnsRenamed({"node": "class"})


def keep_one_per_group(docs: DataFrame, shingle_words: int, max_bits: int, count: int = FINGERPRINTS) -> DataFrame:
    """The rows of ``docs`` with one document left of each group of near duplicates.

    Two texts are near if any of their ``count`` fingerprints (at most 5)
    differs by ``max_bits`` or fewer.  The smallest id stays (a row without an
    id only if no member has one); among rows that share it, the smallest text.
    First one row per set of fingerprints is kept, then one per group; both
    cuts happen in each task before rows are shuffled, so a group of any size
    moves little.
    """
    signed = materialize(docs.withColumn("_fps", fingerprints(F.col("text"), shingle_words, count)), "fingerprints")
    classes = materialize(signed.select(F.col("_fps").alias("fps")).distinct().withColumn("class", F.monotonically_increasing_id()), "classes")
    roots = classes.join(_linked_classes(classes, max_bits, count), "class", "left").select(
        F.col("fps").alias("_fps"), F.coalesce("root", "class").alias("_root"))
    order = [F.col("doc_id").asc_nulls_last(), F.col("text")]

    def first_of(df: DataFrame, key: str) -> DataFrame:
        return df.withColumn("_n", F.row_number().over(Window.partitionBy(key).orderBy(*order))).filter("_n = 1")

    return first_of(first_of(signed, "_fps").join(roots, "_fps"), "_root").select(*docs.columns)
