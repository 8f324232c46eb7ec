"""Purchasing jobs over the purchase report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.operators.filters import filter_dimensions, filter_period
from tablecare.operators.ranking import top_groups
from tablecare.queries.common import AS_OF, table

DIMENSIONS = ["country_id", "partner_id", "category_id", "product_id", "user_id"]


def purchase_rankings_filtered(spark: SparkSession, root: str, countries=(101,), categories=(2, 3, 4, 5, 6),
                               vendors=(), products=(), buyers=(), days: int = 90) -> DataFrame:
    """Top ten groups by amount for each dimension, among lines that pass every filter; an empty filter keeps all."""
    lines = filter_period(table(spark, root, "purchase_report"), "date_order", days, AS_OF)
    chosen = filter_dimensions(lines, dict(zip(DIMENSIONS, (countries, vendors, categories, products, buyers))))
    ranked = top_groups(chosen, {d: d for d in DIMENSIONS},
                        {"orders": F.count_distinct("order_id"), "qty": F.sum("qty_ordered"), "amount": F.sum("untaxed_total")},
                        "amount", keep_cols=["order_id", "qty_ordered", "untaxed_total"])
    return ranked.select("dimension", "rank", F.col("group_key").alias("group_id"), F.col("orders").cast("long"), "qty",
                         F.col("amount").cast("decimal(18,2)"))


_GROUPS = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, {d} AS group_id, count(DISTINCT order_id) AS orders, sum(qty_ordered) AS qty, sum(untaxed_total) AS amount "
    f"FROM p WHERE {d} IS NOT NULL GROUP BY {d}" for d in DIMENSIONS)
PURCHASE_RANKINGS_FILTERED_SQL = f"""
WITH p AS (SELECT * FROM purchase_report WHERE country_id = 101 AND category_id BETWEEN 2 AND 6
           AND date_order >= TIMESTAMP '2026-10-03' AND date_order < TIMESTAMP '2027-01-01')
SELECT dimension, rank, group_id, orders, qty, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY amount DESC, group_id) AS rank FROM ({_GROUPS}))
WHERE rank <= 10"""
