"""Aggregates: duplicate keys, the name pool, grouped and period figures, ledger balances.

All aggregations are plain ``groupBy().agg()`` so Spark combines on the map
side before the shuffle; a hot key costs one partial row per task, not a
third of the table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.operators.numbering import number_by_hash


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def duplicate_keys(df: DataFrame, key, count_distinct=None) -> DataFrame:
    """Non-NULL key values held by more than one row, with ``n_rows``.

    With ``count_distinct`` (a column name) also the number of distinct values
    of that column among those rows, as ``n_<col>s``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    if count_distinct:
        aggs.append(F.count_distinct(count_distinct).alias(f"n_{count_distinct.split('_')[0]}s"))
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond).groupBy(*keys).agg(*aggs).filter(F.col("n_rows") > 1)


def build_pool(df: DataFrame, cols=("given_name", "middle_name", "family_name")) -> DataFrame:
    """Number every distinct name part: ``rid`` 1..n and ``name``.

    Names are trimmed of spaces; the empty string counts; names equal ignoring
    case are one entry, kept in their smallest spelling.  The numbering follows
    sha256 of the lower-cased name, so it is spread evenly over tasks and the
    same on every run.
    """
    parts = df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("raw"))
    names = (parts.filter(F.col("raw").isNotNull())
             .select(F.trim(F.col("raw")).alias("name"))
             .groupBy(F.lower(F.col("name")).alias("name_key"))
             .agg(F.min("name").alias("name")))
    return number_by_hash(names, F.col("name_key"), id_col="rid").select("rid", "name")


def totals_by_status(df: DataFrame, status: str, values, order_key: str, amount: str,
                     combined: dict[str, list] | None = None) -> DataFrame:
    """One row: distinct orders and amount per listed state, plus combined states.

    Distinct orders are counted after a first aggregation to one row per
    ``(state, order)``, so each state's count is exact and the pivot runs on
    small data.  Missing states give 0 and 0.00.
    """
    combined = combined or {}
    amount_type = df.schema[amount].dataType
    per_order = (df.filter(F.col(status).isin(list(values)))
                 .groupBy(status, order_key).agg(F.sum(amount).alias("_amount")))
    aggs = []
    for v in values:
        hit = F.col(status) == F.lit(v)
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"orders_{v}"))
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("_amount"))), F.lit(0)).cast(amount_type).alias(f"amount_{v}"))
    for name, members in combined.items():
        hit = F.col(status).isin(list(members))
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"orders_{name}"))
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("_amount"))), F.lit(0)).cast(amount_type).alias(f"amount_{name}"))
    return per_order.agg(*aggs)


def monthly_series(df: DataFrame, date: str, measures: dict[str, Column]) -> DataFrame:
    """Measures per calendar month (``month`` is the first day)."""
    month = F.trunc(F.col(date).cast("date"), "month").alias("month")
    return (df.filter(F.col(date).isNotNull()).groupBy(month)
            .agg(*[m.alias(n) for n, m in measures.items()]))


def period_flags(date: Column, as_of, days: int):
    """Conditions for the current period [as_of - days, as_of) and the one before."""
    end = F.lit(as_of).cast("timestamp_ntz")
    start = F.timestamp_add("DAY", F.lit(-days), end)
    prev = F.timestamp_add("DAY", F.lit(-2 * days), end)
    d = date.cast("timestamp_ntz")
    return (d >= start) & (d < end), (d >= prev) & (d < start)


def change_pct(current: Column, previous: Column) -> Column:
    """(current - previous) / previous * 100, NULL when previous is 0 or NULL."""
    return F.when(previous.isNotNull() & (previous != F.lit(0)),
                  (current - previous) / previous * F.lit(100.0))


def compare_periods(figures: DataFrame, order=None) -> DataFrame:
    """Turn a one-row frame of ``<kpi>_current``/``<kpi>_previous`` columns into
    one row per kpi: ``kpi, current, previous, change_pct``."""
    kpis = order or [c[: -len("_current")] for c in figures.columns if c.endswith("_current")]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(k).alias("kpi"),
                 F.col(f"{k}_current").cast("double").alias("current"),
                 F.col(f"{k}_previous").cast("double").alias("previous"))
        for k in kpis]))
    return (figures.select(stacked.alias("s")).select("s.*")
            .withColumn("change_pct", change_pct(F.col("current"), F.col("previous"))))


def account_balances(lines: DataFrame, accounts: DataFrame, year: int,
                     receivable: str = "asset_receivable", income: str = "income",
                     direct_cost: str = "expense_direct_cost") -> DataFrame:
    """Ledger balances for one year by account type.

    Receivables accumulate from the start up to the year's end; income
    (negated, so sales are positive) and direct cost cover that year.  The
    account dictionary is joined after a first aggregation per account, so
    only one row per account meets it.
    """
    end = F.lit(f"{year + 1}-01-01").cast("date")
    start = F.lit(f"{year}-01-01").cast("date")
    in_year = (F.col("date") >= start) & (F.col("date") < end)
    per_account = (lines.filter(F.col("date") < end).groupBy("account_id")
                   .agg(F.sum(F.col("debit") - F.col("credit")).alias("to_date"),
                        F.sum(F.when(in_year, F.col("debit") - F.col("credit"))).alias("in_year")))
    typed = per_account.join(accounts.select("account_id", "account_type"), "account_id")
    kind = F.col("account_type")
    return typed.agg(
        F.lit(year).alias("year"),
        F.coalesce(F.sum(F.when(kind == receivable, F.col("to_date"))), F.lit(0)).alias("receivable"),
        F.coalesce(-F.sum(F.when(kind == income, F.col("in_year"))), F.lit(0)).alias("income"),
        F.coalesce(F.sum(F.when(kind == direct_cost, F.col("in_year"))), F.lit(0)).alias("direct_cost"),
    )


def days_sales_outstanding(balances: DataFrame) -> DataFrame:
    """round(receivable / (income - direct cost) * 365); NULL when the margin is 0."""
    margin = F.col("income") - F.col("direct_cost")
    ratio = F.try_divide(F.col("receivable").cast("double"), margin.cast("double"))
    return balances.withColumn("dso", F.round(ratio * F.lit(365.0)).cast("long"))
