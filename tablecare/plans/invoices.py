"""Invoicing dashboard figures over ``invoice_report`` (one row per invoice line)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.operators.aggregate import account_balances, days_sales_outstanding, monthly_series
from tablecare.operators.filters import filter_dimensions, filter_period, filter_related
from tablecare.operators.ranking import rank_within, share_of_total, stack_dimensions, top_rows

MONEY = "decimal(18,2)"
OPEN_STATES = ("draft", "cancel")
CUSTOMER_MOVES = ("out_invoice", "out_refund")
INVOICE_DIMENSIONS = ["product_categ_id", "country_id", "product_id", "invoice_user_id"]
DEFAULT_AS_OF = "2027-01-01"


def booked(invoices: DataFrame) -> DataFrame:
    """Lines not in draft or cancel."""
    return invoices.filter(~F.col("state").isin(list(OPEN_STATES)))


def invoice_rankings(invoices: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 90, n: int = 10,
                     offset: int = 0, countries=(), partners=(), category=None) -> DataFrame:
    """Top invoiced groups per dimension with each group's share of the dimension total.

    Filters: the period (``offset`` periods back), chosen countries and
    partners (empty keeps all), and invoices having a line of ``category``
    in any state; such an invoice's other lines count too, each once.
    Shares are over the filtered lines.
    """
    lines = filter_period(booked(invoices), "invoice_date", days, as_of, offset).filter(F.col("price_subtotal") >= 0)
    lines = filter_dimensions(lines, {"country_id": countries, "partner_id": partners})
    if category is not None:
        lines = filter_related(lines, "move_id", invoices, "move_id", F.col("product_categ_id") == F.lit(category))
    stacked = stack_dimensions(lines, {d: d for d in INVOICE_DIMENSIONS}, "long", keep=["price_subtotal"])
    grouped = (stacked.filter(F.col("group_key").isNotNull()).groupBy("dimension", "group_key")
               .agg(F.sum("price_subtotal").alias("amount")))
    shared = share_of_total(grouped, "amount", by="dimension")
    ranked = rank_within(shared, "dimension", [F.col("amount").desc(), F.col("group_key").asc()], n)
    return ranked.select("dimension", "rank", F.col("group_key").alias("group_id"),
                         F.col("amount").cast(MONEY), "share")


def top_invoices(invoices: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 90, n: int = 10) -> DataFrame:
    """The largest customer invoices (any state) by signed total."""
    lines = filter_period(invoices, "invoice_date", days, as_of).filter(F.col("move_type") == "out_invoice")
    moves = lines.groupBy("move_id").agg(*[F.min(c).alias(c) for c in (
        "move_name", "partner_id", "invoice_date", "amount_untaxed_signed", "amount_total_signed", "payment_state")])
    top = top_rows(moves, [F.col("amount_total_signed").desc(), F.col("move_id").asc()], n)
    return top.select("position", "move_id", "move_name", "partner_id", "invoice_date",
                      F.col("amount_untaxed_signed").cast(MONEY), F.col("amount_total_signed").cast(MONEY),
                      "payment_state")


def customer_lines(invoices: DataFrame) -> DataFrame:
    return booked(invoices).filter(F.col("move_type").isin(list(CUSTOMER_MOVES)))


def invoice_kpis(invoices: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Invoiced, unpaid, invoice count and average invoice over customer invoices and refunds."""
    lines = filter_period(customer_lines(invoices), "invoice_date", days, as_of)
    t = lines.agg(
        F.coalesce(F.sum("price_subtotal"), F.lit(0)).alias("invoiced"),
        F.coalesce(F.sum(F.when(F.col("payment_state") == "not_paid", F.col("price_subtotal"))), F.lit(0)).alias("unpaid"),
        F.count_distinct("move_id").alias("count"))
    t = t.withColumn("average", F.try_divide(F.col("invoiced").cast("double"), F.col("count").cast("double")))
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(k).cast("double").alias("value"))
                                  for k in ("invoiced", "unpaid", "count", "average")]))
    return t.select(stacked.alias("s")).select("s.kpi", "s.value")


def invoice_monthly_amount(invoices: DataFrame) -> DataFrame:
    """Customer invoice and refund amount and distinct invoices per month of invoice date."""
    out = monthly_series(customer_lines(invoices), "invoice_date",
                         {"amount": F.sum("price_subtotal"), "invoices": F.count_distinct("move_id")})
    return out.select("month", F.col("amount").cast(MONEY), F.col("invoices").cast("long"))


def dso_report(ledger: DataFrame, accounts: DataFrame, year: int) -> DataFrame:
    """Receivable, income, direct cost and days sales outstanding for one year."""
    return days_sales_outstanding(account_balances(ledger, accounts, year))
