"""Stock dashboard figures: on-hand quantities, late receipts, inventory value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.operators.filters import filter_related, late_receipts
from tablecare.operators.ranking import rank_within, stack_dimensions
from tablecare.session import materialize


def stock_on_hand(quants: DataFrame, locations: DataFrame, n: int = 10, lot_n: int = 9) -> DataFrame:
    """On-hand and reserved quantity in internal locations, ranked by quantity.

    Rankings: ``location`` (top ``n``), ``lot`` (non-NULL lots, top
    ``lot_n``), ``product`` (top ``n``), and ``location_total`` (every
    internal location, without a rank, as no task should sort them all).
    Groups are summed once and stored for the rankings to read.  Locations are filtered through their usage with a
    semi join, so quants never repeat.
    """
    internal = filter_related(quants, "location_id", locations, "location_id", F.col("usage") == "internal")
    stacked = stack_dimensions(internal, {"location": "location_id", "lot": "lot_id", "product": "product_id"},
                               "long", keep=["quantity", "reserved_quantity"])
    grouped = materialize(stacked.filter(F.col("group_key").isNotNull()).groupBy("dimension", "group_key")
                          .agg(F.sum("quantity").alias("quantity"), F.sum("reserved_quantity").alias("reserved_quantity")), "stock")
    totals = (grouped.filter(F.col("dimension") == "location")
              .withColumns({"dimension": F.lit("location_total"), "rank": F.lit(None).cast("int")}))
    order = [F.col("quantity").desc(), F.col("group_key").asc()]
    top = rank_within(grouped.filter(F.col("dimension") != "lot"), "dimension", order, n)
    lots = rank_within(grouped.filter(F.col("dimension") == "lot"), "dimension", order, lot_n)
    return (top.unionByName(lots).unionByName(totals)
            .select(F.col("dimension").alias("ranking"), "rank", F.col("group_key").alias("group_id"),
                    "quantity", "reserved_quantity"))


def inventory_value(layers: DataFrame, products: DataFrame, product_type: str = "product") -> DataFrame:
    """Total valuation of stockable products: one row with value, layers and products."""
    stockable = filter_related(layers, "product_id", products, "product_id", F.col("type") == product_type)
    return stockable.agg(F.sum("value").alias("total_value"), F.count(F.lit(1)).alias("layers"),
                         F.count_distinct("product_id").alias("products"))


def late_receipt_list(pickings: DataFrame, as_of: str) -> DataFrame:
    """Late incoming transfers, oldest scheduled first (ties by name)."""
    late = late_receipts(pickings, as_of)
    return late.select("name", "scheduled_date", "date_deadline", "has_deadline_issue", "state",
                       "partner_id", "user_id").orderBy(F.col("scheduled_date").asc_nulls_last(), "name")
