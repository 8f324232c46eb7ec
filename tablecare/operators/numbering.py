"""Gap-free numbering without a single-task window.

A window with no partition runs in one task, which cannot hold a large table.
Instead rows are grouped into buckets whose order agrees with the wanted
order; each bucket is numbered by a partitioned window, and offset by the
count of all earlier buckets.  Only the per-bucket counts (a few thousand
rows) pass through an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_ids(df: DataFrame, order_by: list, bucket: Column, start=1,
               id_col: str = "id") -> DataFrame:
    """Number rows ``start, start+1, ...`` with no gaps, in ``bucket`` then ``order_by`` order.

    ``bucket`` must be coarser than the order (rows of an earlier bucket come
    first) and should hold a bounded number of rows each; ``order_by`` must be
    a total order within a bucket so that a recomputed task numbers alike.
    ``start`` may be a number or a scalar-subquery column such as ``max(id) + 1``.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*order_by)
    return (b.join(offsets, "_bucket")
            .withColumn(id_col, (start_col + F.col("_offset") + F.row_number().over(within) - F.lit(1)).cast("long"))
            .drop("_bucket", "_offset"))


def hash_bucket(key: Column, hex_digits: int = 3) -> Column:
    """A bucket from the first hex digits of sha256(key): uniform, and in sha order."""
    return F.substring(F.sha2(key.cast("string"), 256), 1, hex_digits)


def number_by_hash(df: DataFrame, key: Column, start=1, id_col: str = "id",
                   hex_digits: int = 3) -> DataFrame:
    """Gap-free ids in the order of (sha256(key), key), for keys that are unique.

    The order is arbitrary but fixed, so the ids are the same on every run and
    can be reproduced in SQL as ``row_number() over (order by sha256(key), key)``.
    """
    sha = F.sha2(key.cast("string"), 256)
    return assign_ids(df, [sha, key], hash_bucket(key, hex_digits), start, id_col)


def next_id(existing: DataFrame, col: str) -> Column:
    """``max(col) + 1`` over ``existing``, or 1 when it is empty, as a scalar column."""
    return existing.select((F.coalesce(F.max(col), F.lit(0)) + F.lit(1)).cast("long")).scalar()
