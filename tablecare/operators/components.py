"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.session import materialize


def _reversed(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _to_smallest(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Re-hang each node's neighbours on the smallest node next to it.

    With ``keep_larger`` only neighbours above the node move; otherwise the
    links all point downwards already and the node itself moves too.
    """
    least = links.groupBy("src").agg(F.min("dst").alias("low"))
    joined = links.join(least, "src").withColumn("low", F.least("low", "src"))
    if keep_larger:
        return joined.filter("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
    moved = joined.select(F.explode(F.array("src", "dst")).alias("src"), F.col("low").alias("dst"))
    return moved.filter("src > dst").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(src, dst)``, the root being its component's smallest node.

    Alternates two steps, hanging larger neighbours and then smaller ones on
    the smallest, until nothing changes.  Each round's links go to a table in
    the shared folder, so the plan stays short and a lost executor's work is
    read again.  The number of rounds grows with the logarithm of the longest
    chain.  Links with a null end and links of a node to itself are ignored.
    """
    clean = links.select("src", "dst").filter("src <> dst")
    current = materialize(clean.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                          .distinct(), "links")
    state = None
    while True:
        large = _to_smallest(current.unionByName(_reversed(current)), keep_larger=True)
        current = materialize(_to_smallest(large, keep_larger=False), "links")
        seen = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("root")).distinct()
    return current.select(F.col("src").alias("node"), F.col("dst").alias("root")).unionByName(roots)
