"""Sales dashboard figures over ``sale_report`` (one row per order line).

Order-level columns repeat on every line of an order, so order figures come
from a first aggregation per order; distinct counts are exact.  Every
ranking scans the table once: dimensions are stacked inside each task and
combined before the shuffle, so a customer holding a tenth of all lines
costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.operators.aggregate import compare_periods, monthly_series, period_flags, totals_by_status
from tablecare.operators.filters import filter_dimensions, filter_period, filter_related
from tablecare.operators.ranking import rank_within, share_of_total, stack_dimensions, top_groups, top_rows

MONEY = "decimal(18,2)"
UNCONFIRMED_STATES = ("draft", "sent", "cancel")
QUOTATION_STATES = ("draft", "sent")
ORDER_STATES = ("draft", "sent", "sale", "done", "cancel")
SALES_DIMENSIONS = ["categ_id", "partner_id", "country_id", "product_id",
                    "team_id", "user_id", "source_id", "medium_id"]
DEFAULT_AS_OF = "2027-01-01 00:00:00"


def confirmed(sales: DataFrame) -> DataFrame:
    """Lines in a state other than draft, sent or cancel."""
    return sales.filter(~F.col("state").isin(list(UNCONFIRMED_STATES)))


def sales_rankings(sales: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 90, offset: int = 0,
                   countries=(), partners=(), category=None, n: int = 10) -> DataFrame:
    """Top groups of confirmed sales by revenue for each dimension, with order counts.

    Filters: the period, chosen countries and partners (empty keeps all), and
    orders having a line of ``category`` (in any state); such an order's
    other lines count too, each once.
    """
    lines = filter_period(confirmed(sales), "date", days, as_of, offset)
    lines = filter_dimensions(lines, {"country_id": countries, "partner_id": partners})
    if category is not None:
        lines = filter_related(lines, "order_id", sales, "order_id", F.col("categ_id") == F.lit(category))
    ranked = top_groups(lines, {d: d for d in SALES_DIMENSIONS},
                        {"orders": F.count_distinct("order_id"), "revenue": F.sum("price_subtotal")},
                        "revenue", n, keep_cols=["order_id", "price_subtotal"])
    return ranked.select("dimension", F.col("group_key").alias("group_id"), "rank",
                         F.col("orders").cast("long"), F.col("revenue").cast(MONEY))


def orders_of(lines: DataFrame) -> DataFrame:
    """One row per order: untaxed amount and its order-level columns."""
    return lines.groupBy("order_id").agg(
        F.sum("price_subtotal").alias("amount_untaxed"),
        *[F.min(c).alias(c) for c in ("state", "name", "partner_id", "user_id", "invoice_status")])


def sales_lists(sales: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 90, n: int = 10) -> DataFrame:
    """The largest quotations and the largest confirmed orders (then by invoice status)."""
    orders = orders_of(filter_period(sales, "date", days, as_of))
    listed = orders.withColumn(
        "list", F.when(F.col("state").isin(list(QUOTATION_STATES)), F.lit("quotations"))
        .when(~F.col("state").isin(list(UNCONFIRMED_STATES)), F.lit("orders")))
    ranked = rank_within(listed.filter(F.col("list").isNotNull()), "list",
                         [F.col("amount_untaxed").desc(),
                          F.when(F.col("list") == "orders", F.col("invoice_status")).asc_nulls_first(),
                          F.col("order_id").asc()], n, rank_col="position")
    return ranked.select("list", "position", "order_id", "name", "partner_id", "user_id", "invoice_status",
                         F.col("amount_untaxed").cast(MONEY))


def sales_kpis(sales: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Quotations, orders, revenue and average order against the previous period."""
    cur, prev = period_flags(F.col("date"), as_of, days)
    per_order = (sales.filter(cur | prev)
                 .withColumn("period", F.when(cur, F.lit("current")).otherwise(F.lit("previous")))
                 .groupBy("period", "order_id")
                 .agg(F.max(F.col("state").isin(list(QUOTATION_STATES))).alias("is_quotation"),
                      F.max(F.col("state") == "sale").alias("is_sale"),
                      F.sum(F.when(F.col("state") == "sale", F.col("price_subtotal"))).alias("revenue")))
    aggs = []
    for p in ("current", "previous"):
        here = F.col("period") == p
        aggs += [F.count(F.when(here & F.col("is_quotation"), 1)).alias(f"quotations_{p}"),
                 F.count(F.when(here & F.col("is_sale"), 1)).alias(f"orders_{p}"),
                 F.coalesce(F.sum(F.when(here, F.col("revenue"))), F.lit(0)).alias(f"revenue_{p}")]
    figures = per_order.agg(*aggs)
    for p in ("current", "previous"):
        figures = figures.withColumn(f"average_order_{p}", F.try_divide(
            F.col(f"revenue_{p}").cast("double"), F.col(f"orders_{p}").cast("double")))
    return compare_periods(figures, ["quotations", "orders", "revenue", "average_order"])


def sales_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Confirmed revenue and distinct orders per calendar month."""
    out = monthly_series(confirmed(sales), "date",
                         {"revenue": F.sum("price_subtotal"), "orders": F.count_distinct("order_id")})
    return out.select("month", F.col("revenue").cast(MONEY), F.col("orders").cast("long"))


def best_sellers(sales: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30, n: int = 10) -> DataFrame:
    """Products and categories by confirmed revenue and by units."""
    lines = filter_period(confirmed(sales), "date", days, as_of)
    stacked = stack_dimensions(lines, {"product": "product_id", "category": "categ_id"}, "long",
                               keep=["product_uom_qty", "price_subtotal"])
    grouped = (stacked.filter(F.col("group_key").isNotNull()).groupBy("dimension", "group_key")
               .agg(F.sum("product_uom_qty").alias("units"), F.count(F.lit(1)).alias("lines"),
                    F.sum("price_subtotal").alias("revenue")))
    by = F.explode(F.array(F.lit("revenue"), F.lit("units"))).alias("measure")
    both = grouped.select("*", by).withColumn("ranking", F.concat_ws("_by_", "dimension", "measure"))
    ranked = rank_within(both, "ranking", [
        F.when(F.col("measure") == "revenue", F.col("revenue")).desc_nulls_last(),
        F.when(F.col("measure") == "units", F.col("units")).desc_nulls_last(),
        F.col("group_key").asc()], n)
    return ranked.select("ranking", "rank", F.col("group_key").alias("group_id"), "units",
                         F.col("lines").cast("long"), F.col("revenue").cast(MONEY))


def sales_by_status(sales: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Distinct orders and amount per state, plus quotations (draft and sent)."""
    lines = filter_period(sales, "date", days, as_of)
    out = totals_by_status(lines, "state", ORDER_STATES, "order_id", "price_subtotal",
                           {"quotation": list(QUOTATION_STATES)})
    names = [f"orders_{s}" for s in (*ORDER_STATES, "quotation")]
    amounts = [f"amount_{s}" for s in (*ORDER_STATES, "quotation")]
    return out.select(*[F.col(c).cast("long") for c in names], *[F.col(c).cast(MONEY) for c in amounts])


def customer_revenue_share(sales: DataFrame) -> DataFrame:
    """Each customer's confirmed revenue and its share of all customers' revenue."""
    per = confirmed(sales).groupBy("partner_id").agg(F.sum("price_subtotal").alias("revenue"))
    return share_of_total(per, "revenue").select("partner_id", F.col("revenue").cast(MONEY), "share")


def approx_distinct_orders_by_category(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct confirmed orders per category (HyperLogLog++, ~1% error)."""
    return (confirmed(sales).groupBy("categ_id")
            .agg(F.approx_count_distinct("order_id", rsd).cast("long").alias("orders_approx")))


def rank_customers(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` partners with the most confirmed revenue: rank, partner_id, orders, revenue."""
    per = confirmed(sales).groupBy("partner_id").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("price_subtotal").alias("revenue"))
    return top_rows(per, [F.col("revenue").desc(), F.col("partner_id").asc()], n, position_col="rank")


def top_customers(sales: DataFrame, partners: DataFrame, n: int = 10, top: DataFrame | None = None) -> DataFrame:
    """Customers ranked by confirmed revenue over the whole history, with their (masked) name and ref.

    The per-partner totals are cut to ``n`` rows (or ``top``, from
    :func:`rank_customers`) before meeting the partner table, so the join
    carries a bounded side.
    """
    top = top if top is not None else rank_customers(sales, n)
    names = partners.select(F.col("id").alias("partner_id"), "name", "ref")
    return (names.join(F.broadcast(top), "partner_id", "right")
            .select("rank", "partner_id", "name", "ref", F.col("orders").cast("long"), F.col("revenue").cast(MONEY)))
