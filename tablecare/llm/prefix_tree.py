"""The tree of conversations' common beginnings, and what sharing them saves.

Every distinct sequence of first turns is a node, from the root without turns
to whole conversations.  A model that keeps its state at a node need not read
the turns before it again, so the bytes saved below a node say how worthwhile
it is to keep, and its members can be trained on together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecare.llm.contraction import subtree_sums
from tablecare.session import materialize

KEY = ["depth", "a", "b"]
IDS_PER_PIECE = 1 << 16


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn with the key of the turns up to it (``a``, ``b``), the key before it, and whether it is the last.

    A key is 128 bits that combine the hashes of places and turns, so it can be
    carried along a sorted conversation without holding the turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", "first", "second")
    placed = (turns.filter("conv_id IS NOT NULL")
              .select("conv_id", "turn", F.xxhash64(role, text).alias("first"), F.xxhash64(F.lit("second"), text, role).alias("second"),
                      F.octet_length(text).cast("long").alias("bytes"))
              .withColumn("depth", F.row_number().over(order)).withColumn("last", F.lead("conv_id").over(order).isNull())
              .withColumn("first", F.xxhash64("depth", "first")).withColumn("second", F.xxhash64("depth", "second")))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return (placed.withColumn("a", F.bit_xor("first").over(so_far)).withColumn("b", F.bit_xor("second").over(so_far))
            .select("conv_id", *KEY, "last", "bytes", F.col("a").bitwiseXOR(F.col("first")).alias("up_a"),
                    F.col("b").bitwiseXOR(F.col("second")).alias("up_b")))


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ascending ids that end there, however many.

    Ids are joined in pieces of a fixed range each; a node's pieces then run through one digest.
    """
    ids = F.array_sort(F.collect_list("conv_id")).cast("array<string>")
    pieces = (ends.groupBy(*KEY, F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece"))
              .agg(F.array_join(ids, ",").alias("ids")).repartition(*KEY).sortWithinPartitions(*KEY, "piece"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        found = []
        for key, group in groupby(rows, lambda row: tuple(row[k] for k in KEY)):
            digest = sha256(next(group)["ids"].encode())
            for row in group:
                digest.update(b"," + row["ids"].encode())
            found.append(dict(zip(KEY, key)) | {"ends_sha256": digest.hexdigest()})
            if len(found) == 10_000:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([("depth", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    return pieces.mapInArrow(digests, "depth int, a long, b long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    ``conversations(conv_id)`` lists all conversations, so that those without
    turns count too (at the root); ids missing there are added from ``turns``.
    A node is named by its smallest member ``conv_id`` and its ``depth``, the
    number of turns.  ``n_convs`` conversations start with it, ``n_children``
    nodes follow directly, and ``n_leaves`` nodes of its subtree have none.
    ``saved_tokens`` adds up over the subtree the bytes of each node's last
    text times the members that need not read it again.  ``ends_sha256`` is
    the digest of the ids that end there.

    Turns are ordered by ``turn``, null first, and equal ones by a hash of
    their contents.  Null roles and texts count as empty.  Rows without a
    conversation id are left out; no conversations give no rows.  Other
    columns are ignored.
    """
    rows = materialize(_prefixes(turns), "prefixes")
    everyone = conversations.select("conv_id").filter("conv_id IS NOT NULL").unionByName(rows.filter("depth = 1").select("conv_id")).distinct()
    top = [F.lit(0).alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")]
    ends = rows.filter("last").select(*KEY, "conv_id").unionByName(
        everyone.join(rows.filter("depth = 1"), "conv_id", "left_anti").select(*top, "conv_id"))

    members = [F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")]
    below = rows.groupBy(*KEY).agg(*members, F.max("bytes").alias("bytes"), F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"))
    root = everyone.agg(*members).filter("n_convs > 0").select(
        *top, "conv_id", "n_convs", *[F.lit(None).cast("long").alias(c) for c in ("bytes", "up_a", "up_b")])
    nodes = materialize(below.unionByName(root).withColumn("node", F.monotonically_increasing_id()), "prefix-nodes")

    up = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                      F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = materialize(nodes.join(up, ["depth", "up_a", "up_b"], "left"), "prefix-nodes")
    children = linked.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = linked.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    totals = subtree_sums(counted.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                         ((F.col("n_convs") - 1) * F.coalesce("bytes", F.lit(0))).alias("saved_tokens")),
                          ["n_leaves", "saved_tokens"])
    return (counted.join(totals, "node").join(_end_digests(ends), KEY, "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256")))
