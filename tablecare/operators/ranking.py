"""Rankings and lists: top groups per dimension, top rows and shares.

Top-N per dimension is a ``row_number`` window filtered to ``rank <= n``;
Spark plans it with a partial ``WindowGroupLimit`` before the shuffle, so each
task sends at most ``n`` rows per dimension and no task sorts a whole
dimension.  Every ranking has a total order (ties broken by key) so results
are repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def stack_dimensions(df: DataFrame, dimensions: dict, key_type: str, keep=()) -> DataFrame:
    """One row per input row and dimension: ``dimension``, ``group_key`` and the ``keep`` columns.

    A single scan feeds every dimension; the rows fan out only inside the task
    and are combined by the following aggregation before any shuffle.
    """
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), _c(col).cast(key_type).alias("group_key"))
        for name, col in dimensions.items()]))
    return df.select(stacked.alias("_d"), *keep).select("_d.dimension", "_d.group_key", *keep)


def rank_within(df: DataFrame, partition, order: list, n: int | None, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each partition in ``order``, numbered from 1."""
    parts = [partition] if isinstance(partition, str) else list(partition)
    w = Window.partitionBy(*parts).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(rank_col) <= n) if n is not None else ranked


def top_groups(df: DataFrame, dimensions: dict, measures: dict[str, Column], order_by: str,
               n: int = 10, key_type: str = "long", keep_null=(), keep_cols=None) -> DataFrame:
    """For each dimension, the ``n`` groups highest in ``order_by``.

    ``dimensions`` maps a dimension name to its column; groups whose value is
    NULL are dropped except for dimensions named in ``keep_null``.  Ties go to
    the smaller group key.  Returns ``dimension, group_key, rank`` and the
    measures.
    """
    needed = keep_cols if keep_cols is not None else [c for c in df.columns]
    stacked = stack_dimensions(df, dimensions, key_type, keep=needed)
    keep_null = list(keep_null)
    if keep_null:
        stacked = stacked.filter(F.col("group_key").isNotNull() | F.col("dimension").isin(keep_null))
    else:
        stacked = stacked.filter(F.col("group_key").isNotNull())
    grouped = stacked.groupBy("dimension", "group_key").agg(*[m.alias(k) for k, m in measures.items()])
    return rank_within(grouped, "dimension",
                       [F.col(order_by).desc_nulls_last(), F.col("group_key").asc_nulls_last()], n)


def top_rows(df: DataFrame, order: list, n: int = 10, position_col: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1 (a sort-limit, then a tiny window)."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def share_of_total(grouped: DataFrame, measure: str, by: str | None = None, share_col: str = "share") -> DataFrame:
    """Each group's measure over the total of all groups (per ``by``), before any cut.

    The totals are one row per ``by`` value (or a scalar subquery when
    ``by`` is None), so they are tiny; NULL when the total is 0.
    """
    if by is None:
        total = grouped.select(F.sum(measure)).scalar()
        return grouped.withColumn(share_col, F.try_divide(F.col(measure).cast("double"), total.cast("double")))
    totals = grouped.groupBy(by).agg(F.sum(measure).alias("_total"))
    return (grouped.join(totals, by)
            .withColumn(share_col, F.when(F.col("_total") != 0,
                                          F.col(measure).cast("double") / F.col("_total").cast("double")))
            .drop("_total"))
