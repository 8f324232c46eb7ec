"""Purchasing and vendor dashboard figures over purchase lines.

Input: one row per purchase order line with ``order_id, date_order, state,
vendor, country, product, category, buyer, amount, qty, date_received,
line_no``.  Group keys are reported as text, since some dimensions are
names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.operators.aggregate import compare_periods, monthly_series, period_flags
from tablecare.operators.filters import filter_period
from tablecare.operators.ranking import rank_within, top_groups

REQUEST_STATES = ("draft", "sent", "to approve")
CONFIRMED_STATES = ("purchase", "done")
PURCHASE_DIMENSIONS = ["country", "vendor", "category", "product", "buyer"]
VENDOR_DIMENSIONS = ["country", "vendor", "buyer"]
DEFAULT_AS_OF = "2001-08-02 00:00:00"


def purchase_rankings(lines: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 90, n: int = 10) -> DataFrame:
    """Top groups by amount for each dimension; NULL groups dropped except vendor."""
    period = filter_period(lines, "date_order", days, as_of)
    ranked = top_groups(period, {d: d for d in PURCHASE_DIMENSIONS},
                        {"orders": F.count_distinct("order_id"), "qty": F.sum("qty"), "amount": F.sum("amount")},
                        "amount", n, key_type="string", keep_null=["vendor"], keep_cols=["order_id", "qty", "amount"])
    return ranked.select("dimension", "rank", "group_key", F.col("orders").cast("long"), "qty", "amount")


def purchase_orders(lines: DataFrame) -> DataFrame:
    """One row per order: summed amount, its state and the vendor of its first numbered line.

    Among lines that share the first number, the smallest known vendor counts.
    """
    first = F.when(F.col("line_no").isNotNull(), F.struct("line_no", F.col("vendor").isNull(), "vendor"))
    return lines.groupBy("order_id").agg(
        F.sum("amount").alias("amount_untaxed"), F.min("state").alias("state"),
        F.min(first).getField("vendor").alias("vendor"))


def purchase_lists(lines: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 90, n: int = 10) -> DataFrame:
    """The largest requests and the largest confirmed orders."""
    orders = purchase_orders(filter_period(lines, "date_order", days, as_of))
    listed = orders.withColumn("list", F.when(F.col("state").isin(list(REQUEST_STATES)), F.lit("requests"))
                               .when(F.col("state").isin(list(CONFIRMED_STATES)), F.lit("orders")))
    ranked = rank_within(listed.filter(F.col("list").isNotNull()), "list",
                         [F.col("amount_untaxed").desc(), F.col("order_id").asc()], n, rank_col="position")
    return ranked.select("list", "position", "order_id", "vendor", "amount_untaxed")


def _period_figures(lines: DataFrame, as_of: str, days: int, figures: dict) -> DataFrame:
    """Per-order partial sums for both periods, then one row of ``<kpi>_<period>`` values."""
    cur, prev = period_flags(F.col("date_order"), as_of, days)
    days_to_receive = F.datediff(F.col("date_received").cast("date"), F.col("date_order").cast("date"))
    per_order = (lines.filter(cur | prev)
                 .withColumn("period", F.when(cur, F.lit("current")).otherwise(F.lit("previous")))
                 .groupBy("period", "order_id")
                 .agg(F.sum("amount").alias("amount"), F.sum("qty").alias("qty"),
                      F.count(F.lit(1)).alias("lines"), F.sum(days_to_receive).alias("days"),
                      F.count(days_to_receive).alias("dated")))
    aggs = []
    for p in ("current", "previous"):
        here = F.col("period") == p
        aggs += [F.sum(F.when(here, F.col("amount"))).alias(f"amount_{p}"),
                 F.count(F.when(here, 1)).alias(f"orders_{p}"),
                 F.sum(F.when(here, F.col("qty"))).alias(f"qty_{p}"),
                 F.sum(F.when(here, F.col("lines"))).alias(f"lines_{p}"),
                 F.sum(F.when(here, F.col("days"))).alias(f"days_{p}"),
                 F.sum(F.when(here, F.col("dated"))).alias(f"dated_{p}")]
    out = per_order.agg(*aggs)
    for p in ("current", "previous"):
        out = out.withColumns({
            f"amount_{p}": F.coalesce(F.col(f"amount_{p}"), F.lit(0.0)),
            f"qty_{p}": F.coalesce(F.col(f"qty_{p}"), F.lit(0.0)),
            f"lines_{p}": F.coalesce(F.col(f"lines_{p}"), F.lit(0)),
            f"average_order_{p}": F.try_divide(F.col(f"amount_{p}"), F.col(f"orders_{p}").cast("double")),
            f"days_to_receive_{p}": F.try_divide(F.col(f"days_{p}").cast("double"), F.col(f"dated_{p}").cast("double")),
        })
    return compare_periods(out, figures)


def purchase_kpis(lines: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Amount, orders, average order, quantity and days to receive against the previous period."""
    return _period_figures(lines, as_of, days, ["amount", "orders", "average_order", "qty", "days_to_receive"])


def vendor_kpis(lines: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Amount, lines, orders, quantity and days to receive against the previous period."""
    return _period_figures(lines, as_of, days, ["amount", "lines", "orders", "qty", "days_to_receive"])


def purchase_monthly_amount(lines: DataFrame) -> DataFrame:
    """Confirmed purchase amount and distinct orders per month of order date."""
    out = monthly_series(lines.filter(F.col("state").isin(list(CONFIRMED_STATES))), "date_order",
                         {"amount": F.sum("amount"), "orders": F.count_distinct("order_id")})
    return out.select("month", "amount", F.col("orders").cast("long"))


def vendor_rankings(lines: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 90, n: int = 10,
                    n_orders: int = 40) -> DataFrame:
    """Top countries, vendors and buyers by amount, and the largest confirmed orders."""
    period = filter_period(lines, "date_order", days, as_of)
    ranks = top_groups(period, {d: d for d in VENDOR_DIMENSIONS},
                       {"orders": F.count_distinct("order_id"), "amount": F.sum("amount")},
                       "amount", n, key_type="string", keep_cols=["order_id", "amount"])
    ranks = ranks.select(F.lit("rank").alias("kind"), "dimension", "rank", "group_key",
                         F.col("orders").cast("long"), "amount")
    orders = purchase_orders(period).filter(F.col("state").isin(list(CONFIRMED_STATES)))
    top = rank_within(orders.withColumn("dimension", F.lit("order")), "dimension",
                      [F.col("amount_untaxed").desc(), F.col("order_id").asc()], n_orders)
    top = top.select(F.lit("order").alias("kind"), "dimension", "rank",
                     F.col("order_id").cast("string").alias("group_key"), F.lit(1).cast("long").alias("orders"),
                     F.col("amount_untaxed").alias("amount"))
    return ranks.unionByName(top)
