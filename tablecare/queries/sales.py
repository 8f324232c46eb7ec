"""Sales dashboard jobs over ``sale_report``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecare.plans import sales
from tablecare.plans.sales_trend import daily_summaries
from tablecare.plans.sales_trend import sales_trend as trend_of
from tablecare.queries.common import table
from tablecare.session import materialize

CONFIRMED = "state NOT IN ('draft', 'sent', 'cancel')"
PERIOD_90 = "date >= TIMESTAMP '2026-10-03 00:00:00' AND date < TIMESTAMP '2027-01-01 00:00:00'"
PERIOD_30 = "date >= TIMESTAMP '2026-12-02 00:00:00' AND date < TIMESTAMP '2027-01-01 00:00:00'"
DIMENSIONS = sales.SALES_DIMENSIONS

# The filters the filtered ranking applies: the 30 days before the last 30,
# two countries, every partner, and orders holding a line of category 2.
FILTER_DAYS, FILTER_OFFSET, FILTER_COUNTRIES, FILTER_PARTNERS, FILTER_CATEGORY = 30, 1, (101, 134), (), 2


def _ranking_sql(lines: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, {d} AS group_id, order_id, price_subtotal FROM ({lines}) WHERE {d} IS NOT NULL"
        for d in DIMENSIONS)
    return f"""
SELECT dimension, group_id, rank, orders, revenue FROM (
  SELECT dimension, group_id, count(DISTINCT order_id) AS orders, CAST(sum(price_subtotal) AS DECIMAL(18,2)) AS revenue,
         row_number() OVER (PARTITION BY dimension ORDER BY sum(price_subtotal) DESC, group_id) AS rank
  FROM ({parts}) GROUP BY dimension, group_id
) WHERE rank <= 10"""


def sales_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Top ten confirmed-sales groups by revenue for eight dimensions (last 90 days)."""
    return sales.sales_rankings(table(spark, root, "sale_report"))


SALES_RANKINGS_SQL = _ranking_sql(f"SELECT * FROM sale_report WHERE {CONFIRMED} AND {PERIOD_90}")


def sales_rankings_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Sales rankings under dashboard filters: the previous 30 days, chosen countries, one category."""
    return sales.sales_rankings(table(spark, root, "sale_report"), days=FILTER_DAYS, offset=FILTER_OFFSET,
                                countries=FILTER_COUNTRIES, partners=FILTER_PARTNERS, category=FILTER_CATEGORY)


SALES_RANKINGS_FILTERED_SQL = _ranking_sql(f"""
SELECT * FROM sale_report
WHERE {CONFIRMED}
  AND date >= TIMESTAMP '2026-11-02 00:00:00' AND date < TIMESTAMP '2026-12-02 00:00:00'
  AND country_id IN (101, 134)
  AND order_id IN (SELECT order_id FROM sale_report WHERE categ_id = 2)""")


def sales_lists(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest quotations and confirmed orders of the last 90 days."""
    return sales.sales_lists(table(spark, root, "sale_report"))


SALES_LISTS_SQL = f"""
WITH o AS (
  SELECT order_id, sum(price_subtotal) AS amount_untaxed, min(state) AS state, min(name) AS name,
         min(partner_id) AS partner_id, min(user_id) AS user_id, min(invoice_status) AS invoice_status
  FROM sale_report WHERE {PERIOD_90} GROUP BY order_id
), l AS (
  SELECT *, CASE WHEN state IN ('draft', 'sent') THEN 'quotations'
                 WHEN state NOT IN ('draft', 'sent', 'cancel') THEN 'orders' END AS list FROM o
)
SELECT list, position, order_id, name, partner_id, user_id, invoice_status,
       CAST(amount_untaxed AS DECIMAL(18,2)) AS amount_untaxed FROM (
  SELECT *, row_number() OVER (PARTITION BY list ORDER BY amount_untaxed DESC,
            CASE WHEN list = 'orders' THEN invoice_status END NULLS FIRST, order_id) AS position
  FROM l WHERE list IS NOT NULL) WHERE position <= 10"""


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Quotations, orders, revenue and average order: last 90 days against the 90 before."""
    return sales.sales_kpis(table(spark, root, "sale_report"))


SALES_KPIS_SQL = """
WITH f AS (
  SELECT CASE WHEN date >= TIMESTAMP '2026-10-03 00:00:00' THEN 'c' ELSE 'p' END AS period, *
  FROM sale_report WHERE date >= TIMESTAMP '2026-07-05 00:00:00' AND date < TIMESTAMP '2027-01-01 00:00:00'
), o AS (
  SELECT period, order_id, bool_or(state IN ('draft', 'sent')) AS q, bool_or(state = 'sale') AS s,
         sum(CASE WHEN state = 'sale' THEN price_subtotal END) AS revenue
  FROM f GROUP BY period, order_id
), t AS (
  SELECT count(*) FILTER (WHERE period = 'c' AND q) AS qc, count(*) FILTER (WHERE period = 'p' AND q) AS qp,
         count(*) FILTER (WHERE period = 'c' AND s) AS oc, count(*) FILTER (WHERE period = 'p' AND s) AS op,
         coalesce(sum(revenue) FILTER (WHERE period = 'c'), 0) AS rc,
         coalesce(sum(revenue) FILTER (WHERE period = 'p'), 0) AS rp
  FROM o
), k AS (
  SELECT 'quotations' AS kpi, CAST(qc AS DOUBLE) AS cur, CAST(qp AS DOUBLE) AS prev FROM t UNION ALL
  SELECT 'orders', oc, op FROM t UNION ALL
  SELECT 'revenue', CAST(rc AS DOUBLE), CAST(rp AS DOUBLE) FROM t UNION ALL
  SELECT 'average_order', CASE WHEN oc > 0 THEN CAST(rc AS DOUBLE) / oc END,
         CASE WHEN op > 0 THEN CAST(rp AS DOUBLE) / op END FROM t
)
SELECT kpi, cur AS current, prev AS previous,
       CASE WHEN prev IS NOT NULL AND prev <> 0 THEN (cur - prev) / prev * 100 END AS change_pct FROM k"""


def sales_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed revenue per calendar month over the whole history."""
    return sales.sales_monthly_revenue(table(spark, root, "sale_report"))


SALES_MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(price_subtotal) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT order_id) AS orders
FROM sale_report WHERE {CONFIRMED} GROUP BY 1"""


def best_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Best-selling products and categories of the last 30 days by revenue and by units."""
    return sales.best_sellers(table(spark, root, "sale_report"))


BEST_SELLERS_SQL = f"""
WITH g AS (
  SELECT d, group_id, sum(product_uom_qty) AS units, count(*) AS lines, sum(price_subtotal) AS revenue FROM (
    SELECT 'product' AS d, product_id AS group_id, * FROM sale_report WHERE {CONFIRMED} AND {PERIOD_30}
    UNION ALL
    SELECT 'category', categ_id, * FROM sale_report WHERE {CONFIRMED} AND {PERIOD_30})
  WHERE group_id IS NOT NULL GROUP BY d, group_id
), r AS (
  SELECT d || '_by_revenue' AS ranking, row_number() OVER (PARTITION BY d ORDER BY revenue DESC, group_id) AS rank, * FROM g
  UNION ALL
  SELECT d || '_by_units', row_number() OVER (PARTITION BY d ORDER BY units DESC, group_id), * FROM g
)
SELECT ranking, rank, group_id, units, lines, CAST(revenue AS DECIMAL(18,2)) AS revenue FROM r WHERE rank <= 10"""


def sales_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders and amount per order state in the last 90 days, one column each."""
    return sales.sales_by_status(table(spark, root, "sale_report"))


def _status_sql() -> str:
    states = list(sales.ORDER_STATES) + ["quotation"]
    member = {s: f"state = '{s}'" for s in sales.ORDER_STATES}
    member["quotation"] = "state IN ('draft', 'sent')"
    cols = [f"count(DISTINCT CASE WHEN {member[s]} THEN order_id END) AS orders_{s}" for s in states]
    cols += [f"CAST(coalesce(sum(CASE WHEN {member[s]} THEN price_subtotal END), 0) AS DECIMAL(18,2)) AS amount_{s}"
             for s in states]
    return f"SELECT {', '.join(cols)} FROM sale_report WHERE {PERIOD_90}"


SALES_BY_STATUS_SQL = _status_sql()


def customer_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's confirmed revenue and share of the total, before any top-N cut."""
    return sales.customer_revenue_share(table(spark, root, "sale_report"))


CUSTOMER_REVENUE_SHARE_SQL = f"""
WITH p AS (SELECT partner_id, sum(price_subtotal) AS revenue FROM sale_report WHERE {CONFIRMED} GROUP BY 1)
SELECT partner_id, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CASE WHEN (SELECT sum(revenue) FROM p) <> 0 THEN CAST(revenue AS DOUBLE) / (SELECT sum(revenue) FROM p) END AS share
FROM p"""


def approx_distinct_orders_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct confirmed orders per category (about 1% error)."""
    return sales.approx_distinct_orders_by_category(table(spark, root, "sale_report"))


EXACT_DISTINCT_ORDERS_BY_CATEGORY_SQL = f"""
SELECT categ_id, count(DISTINCT order_id) AS orders FROM sale_report WHERE {CONFIRMED} GROUP BY categ_id"""


def sales_trend(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and customers of the last 90 days as seen on each day, from stored daily summaries."""
    return trend_of(materialize(daily_summaries(table(spark, root, "sale_report")), "sales-by-day"), "2018-01-02", "2027-01-01")


# Orders and customers are counted exactly here; the job estimates them.
EXACT_SALES_TREND_SQL = f"""
SELECT d::DATE AS as_of, CAST(coalesce(sum(price_subtotal), 0) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT partner_id) AS customers
FROM range(DATE '2018-01-02', DATE '2027-01-02', INTERVAL 1 DAY) t(d)
LEFT JOIN (SELECT * FROM sale_report WHERE {CONFIRMED}) s ON s.date >= d - INTERVAL 90 DAY AND s.date < d
GROUP BY 1"""
