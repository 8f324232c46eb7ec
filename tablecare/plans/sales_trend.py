"""The sales dashboard of every day, answered from one stored summary per day of sales.

A summary holds the day's revenue and sketches of its orders and customers.
Sketches of several days merge into that of all of them, so a customer who
buys on many days still counts once, and no period reads the sales lines again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecare.plans.sales import MONEY, confirmed

# Sketches of 2^14 registers are off by 0.8 % typically, so estimates stay within 5 % even over thousands of days.
PRECISION = 14
COUNTED = {"orders": "order_id", "customers": "partner_id"}


def daily_summaries(sales: DataFrame) -> DataFrame:
    """``(day, revenue, orders, customers)`` per day with confirmed sales; the last two are sketches.

    Days never change each other, so new days can be appended to those stored.
    """
    return confirmed(sales).groupBy(F.to_date("date").alias("day")).agg(
        F.sum("price_subtotal").cast(MONEY).alias("revenue"),
        *[F.hll_sketch_agg(c, PRECISION).alias(name) for name, c in COUNTED.items()])


def sales_trend(summaries: DataFrame, first: str, last: str, days: int = 90) -> DataFrame:
    """Revenue (exact), orders and customers (estimated) of the ``days`` before each day from ``first`` to ``last``.

    The calendar is cut into blocks as long as the period, so every period is
    the end of one block and the beginning of the next.  Summaries are merged
    once from each block's start onwards and once from its end backwards;
    a period then takes a single merge of two.
    """
    spark = summaries.sparkSession
    dates = spark.range(1).select(F.explode(F.sequence(F.date_sub(F.lit(first).cast("date"), days), F.lit(last).cast("date"))).alias("day"))
    block = F.floor(F.unix_date("day") / days)
    filled = dates.join(summaries, "day", "left").withColumn("block", block)
    runs = {"onwards": Window.partitionBy("block").orderBy("day"), "backwards": Window.partitionBy("block").orderBy(F.desc("day"))}

    def merged(direction: str) -> list[Column]:
        run = runs[direction].rowsBetween(Window.unboundedPreceding, 0)
        return [F.sum("revenue").over(run).alias(f"revenue_{direction}"),
                *[F.when(F.count(c).over(run) > 0, F.hll_union_agg(c).over(run)).alias(f"{c}_{direction}") for c in COUNTED]]

    def estimate(one: str, other: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.coalesce(F.hll_union(one, other), one, other)), F.lit(0))

    begun = filled.select(F.date_add("day", 1).alias("as_of"), *merged("onwards"))
    ended = filled.select(F.date_add("day", days).alias("as_of"), (F.pmod(F.unix_date("day"), F.lit(days)) == 0).alias("whole"), *merged("backwards"))
    # A period that starts with a block is that block, which both runs hold whole.
    revenue = F.coalesce("revenue_backwards", F.lit(0)) + F.when(F.col("whole"), 0).otherwise(F.coalesce("revenue_onwards", F.lit(0)))
    return (begun.join(ended, "as_of").filter(F.col("as_of").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
            .select("as_of", revenue.cast(MONEY).alias("revenue"), *[estimate(f"{c}_backwards", f"{c}_onwards").alias(c) for c in COUNTED]))
