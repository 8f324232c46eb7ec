"""Sum values over every subtree of a forest by parallel tree contraction.

Going up a tree level by level takes as many steps as the tree is deep.  Here
each round first rakes: all leaves hand their totals to their parents and go.
Then it compresses: of the nodes left with a single child, a set without
neighbours is cut out, and the child hangs on its grandparent.  So long chains
shrink as fast as broad trees, and the number of rounds grows with the
logarithm of the tree's size.  At the end the nodes cut out are put back, last
round first; each one's total is its child's plus what it had itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.session import materialize


def _raked(tree: DataFrame, sums: list[str]) -> DataFrame:
    """The nodes with children, each having taken in those that were leaves; ``heir`` is the child of a single-child node."""
    leaf, stays = F.col("kids") == 0, F.col("kids") > 0
    given = (tree.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node"))
             .agg(F.count_if(stays).alias("kids"), F.min(F.when(stays, F.col("node"))).alias("heir"),
                  *[F.sum(F.when(leaf, F.col(s) + F.col(f"{s}_above")).otherwise(0)).alias(f"{s}_given") for s in sums]))
    return tree.filter(stays).drop("kids").join(given, "node").select(
        "node", "parent", "kids", "heir", *[(F.col(s) + F.col(f"{s}_given")).alias(s) for s in sums], *[f"{s}_above" for s in sums])


def _compressed(tree: DataFrame, sums: list[str], turn: int) -> DataFrame:
    """The tree without some single-child nodes; ``cut`` and ``*_gap`` at their children say how to put them back."""
    drawn = tree.filter((F.col("kids") == 1) & F.col("parent").isNotNull() & (F.xxhash64("node", F.lit(turn)) % 2 == 0))
    cut = drawn.join(drawn.select(F.col("heir").alias("node")), "node", "left_anti").select(
        F.col("node").alias("cut"), F.col("parent").alias("up"), F.col("heir").alias("node"),
        *[F.col(s).alias(f"{s}_cut") for s in sums], *[F.col(f"{s}_above").alias(f"{s}_cut_above") for s in sums])
    zero = F.lit(0)
    return tree.join(cut.select(F.col("cut").alias("node")), "node", "left_anti").join(cut, "node", "left").select(
        "node", F.coalesce("up", "parent").alias("parent"), "kids", "cut", *sums,
        *[(F.col(f"{s}_above") + F.coalesce(f"{s}_cut", zero) + F.coalesce(f"{s}_cut_above", zero)).alias(f"{s}_above") for s in sums],
        *[(F.col(f"{s}_above") + F.col(f"{s}_cut")).alias(f"{s}_gap") for s in sums])


def subtree_sums(nodes: DataFrame, sums: list[str]) -> DataFrame:
    """``(node, *sums)``: each column of ``sums`` added up over the node and all below it.

    ``nodes`` holds ``node`` (unique longs), ``parent`` (null at a root) and the
    columns to add up, without nulls.  Every parent must be a node and there
    must be no circles.  Each round's tree goes to the shared folder.
    """
    kids = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("kids"))
    tree = materialize(nodes.join(kids, "node", "left").select(
        "node", "parent", F.coalesce("kids", F.lit(0)).alias("kids"), *sums, *[F.lit(0).cast("long").alias(f"{s}_above") for s in sums]), "tree")
    trees = [tree]
    while not tree.isEmpty():
        raked = materialize(_raked(tree, sums), "tree")
        tree = materialize(_compressed(raked, sums, len(trees)), "tree")
        trees.append(tree)
    known = [t.filter("kids = 0").select("node", *sums) for t in trees]
    for turn in range(len(trees) - 1, 0, -1):
        cut = trees[turn].filter("cut IS NOT NULL").select("node", "cut", *[f"{s}_gap" for s in sums])
        if not cut.isEmpty():
            below = reduce(DataFrame.unionByName, known[turn:])
            back = cut.join(below, "node").select(F.col("cut").alias("node"), *[(F.col(s) + F.col(f"{s}_gap")).alias(s) for s in sums])
            known.append(materialize(back, "tree"))
    return reduce(DataFrame.unionByName, known)
