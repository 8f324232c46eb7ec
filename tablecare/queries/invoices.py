"""Invoicing dashboard jobs over ``invoice_report``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecare.plans import invoices
from tablecare.queries.common import table

BOOKED = "state NOT IN ('draft', 'cancel')"
CUSTOMER = "move_type IN ('out_invoice', 'out_refund')"
PERIOD = "invoice_date >= DATE '2026-10-03' AND invoice_date < DATE '2027-01-01'"


def invoice_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Top ten invoiced groups by amount for four dimensions, with their share of the total."""
    return invoices.invoice_rankings(table(spark, root, "invoice_report"))


# The filters the filtered ranking applies: the last 90 days, two countries,
# every partner, and invoices holding a line of category 2.
FILTER_COUNTRIES, FILTER_PARTNERS, FILTER_CATEGORY = (101, 60), (), 2


def invoice_rankings_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Invoice rankings under dashboard filters: chosen countries and invoices with a line of one category."""
    return invoices.invoice_rankings(table(spark, root, "invoice_report"), countries=FILTER_COUNTRIES,
                                     partners=FILTER_PARTNERS, category=FILTER_CATEGORY)


def _rankings_sql(extra: str = "") -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, {d} AS group_id, price_subtotal FROM invoice_report "
        f"WHERE {BOOKED} AND {PERIOD} AND price_subtotal >= 0 AND {d} IS NOT NULL{extra}"
        for d in invoices.INVOICE_DIMENSIONS)
    return f"""
WITH g AS (SELECT dimension, group_id, sum(price_subtotal) AS amount FROM ({parts}) GROUP BY dimension, group_id),
s AS (SELECT g.*, CASE WHEN sum(amount) OVER (PARTITION BY dimension) <> 0
                       THEN CAST(amount AS DOUBLE) / sum(amount) OVER (PARTITION BY dimension) END AS share,
             row_number() OVER (PARTITION BY dimension ORDER BY amount DESC, group_id) AS rank FROM g)
SELECT dimension, rank, group_id, CAST(amount AS DECIMAL(18,2)) AS amount, share FROM s WHERE rank <= 10"""


INVOICE_RANKINGS_SQL = _rankings_sql()
INVOICE_RANKINGS_FILTERED_SQL = _rankings_sql(
    " AND country_id IN (101, 60)"
    " AND move_id IN (SELECT move_id FROM invoice_report WHERE product_categ_id = 2)")


def top_invoices(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest customer invoices of the last 90 days by signed total."""
    return invoices.top_invoices(table(spark, root, "invoice_report"))


TOP_INVOICES_SQL = f"""
WITH m AS (
  SELECT move_id, min(move_name) AS move_name, min(partner_id) AS partner_id, min(invoice_date) AS invoice_date,
         min(amount_untaxed_signed) AS amount_untaxed_signed, min(amount_total_signed) AS amount_total_signed,
         min(payment_state) AS payment_state
  FROM invoice_report WHERE {PERIOD} AND move_type = 'out_invoice' GROUP BY move_id)
SELECT row_number() OVER (ORDER BY amount_total_signed DESC, move_id) AS position, * FROM m
ORDER BY position LIMIT 10"""


def invoice_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Invoiced, unpaid, invoice count and average invoice over the last 90 days."""
    return invoices.invoice_kpis(table(spark, root, "invoice_report"))


INVOICE_KPIS_SQL = f"""
WITH t AS (
  SELECT coalesce(sum(price_subtotal), 0) AS invoiced,
         coalesce(sum(price_subtotal) FILTER (WHERE payment_state = 'not_paid'), 0) AS unpaid,
         count(DISTINCT move_id) AS n
  FROM invoice_report WHERE {BOOKED} AND {CUSTOMER} AND {PERIOD})
SELECT 'invoiced' AS kpi, CAST(invoiced AS DOUBLE) AS value FROM t UNION ALL
SELECT 'unpaid', CAST(unpaid AS DOUBLE) FROM t UNION ALL
SELECT 'count', CAST(n AS DOUBLE) FROM t UNION ALL
SELECT 'average', CASE WHEN n > 0 THEN CAST(invoiced AS DOUBLE) / n END FROM t"""


def invoice_monthly_amount(spark: SparkSession, root: str) -> DataFrame:
    """Customer invoice and refund amount per calendar month of invoice date."""
    return invoices.invoice_monthly_amount(table(spark, root, "invoice_report"))


INVOICE_MONTHLY_AMOUNT_SQL = f"""
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, CAST(sum(price_subtotal) AS DECIMAL(18,2)) AS amount,
       count(DISTINCT move_id) AS invoices
FROM invoice_report WHERE {BOOKED} AND {CUSTOMER} AND invoice_date IS NOT NULL GROUP BY 1"""
