"""Mix sources of documents to target weights by entropy balancing.

A mix takes each document at some rate.  Of all rates that bring every source
to its number of words, entropy balancing picks those closest to taking each
document once: ``exp(a * size)``, with one factor ``a`` per source, held at
the most copies allowed.  The factors solve a convex dual problem, one
equation per source, by Newton steps that run as aggregations over the
``(source, size)`` histogram.  The rates are then rounded into whole copies so
that each source keeps its total.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecare.session import materialize

MAX_COPIES = 3
WEIGHTS = (1, 2, 3)
TOLERANCE = 1e-7
MAX_STEPS = 200
ROWS_PER_BUCKET = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame) -> DataFrame:
    """``(source, source_no, source_size, docs, target)`` for the sources of ``sized(source, size)``.

    Sources in code-point order (null last) weigh 1, 2, 3, 1, ... and share as
    many words as there are.  A target stops at three times its source's size
    and the others take up the excess by weight.  That is a water level: the
    highest ``(words left) / (weight left)`` when sources are capped in the
    order in which the level reaches their caps.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = (totals.withColumn("source_no", F.row_number().over(in_order))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("source_no") - 1) % len(WEIGHTS) + 1))
               .withColumn("cap", F.col("source_size") * MAX_COPIES))
    onwards = Window.orderBy(F.col("cap") / F.col("weight"), "source_no").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    capped_before = F.sum("cap").over(everyone) - F.sum("cap").over(onwards)
    level = (F.sum("source_size").over(everyone) - capped_before) / F.sum("weight").over(onwards)
    return (weighed.withColumn("level", level).withColumn("level", F.max("level").over(everyone))
            .select("source", "source_no", "source_size", "docs",
                    F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _rate(factor: str = "factor") -> Column:
    return F.least(F.exp(F.col(factor) * F.col("size") / F.col("mean")), F.lit(float(MAX_COPIES)))


def _exact_sum(value: Column) -> Column:
    """A sum that does not depend on the order of rows, so that reruns agree to the last digit."""
    return F.sum(value.cast("decimal(38,12)")).cast("double")


def balance(histogram: DataFrame, sources: DataFrame) -> DataFrame:
    """``(source_no, mean, factor)`` that bring each source to its target.

    ``histogram(source_no, size, docs)`` has positive sizes.  A Newton step
    that leaves the interval known to hold the solution is replaced by its
    middle, so the search always ends.
    """
    mean = F.col("source_size") / F.col("docs")
    full = F.col("target") >= F.col("source_size") * MAX_COPIES * (1 - TOLERANCE)
    top = F.log(F.lit(float(MAX_COPIES))) * mean + 1
    state = materialize(sources.filter("source_size > 0").select(
        "source_no", mean.alias("mean"), (F.col("target") / mean).alias("goal"),
        (-F.col("docs") * mean / F.col("target") / math.e - 1).alias("low"), top.alias("high"),
        F.when(full, top).otherwise(F.log(F.col("target") / F.col("source_size"))).alias("factor"),
        F.lit(math.inf).alias("off")), "factors")
    for _ in range(MAX_STEPS):
        z = F.col("size") / F.col("mean")
        sums = histogram.join(state.select("source_no", "mean", "factor"), "source_no").groupBy("source_no").agg(
            _exact_sum(F.col("docs") * z * _rate()).alias("reached"),
            _exact_sum(F.when(_rate() < MAX_COPIES, F.col("docs") * z * z * _rate()).otherwise(0)).alias("slope"))
        excess = F.col("reached") - F.col("goal")
        low, high = F.when(excess < 0, F.col("factor")).otherwise(F.col("low")), F.when(excess > 0, F.col("factor")).otherwise(F.col("high"))
        step = F.when(F.col("slope") > 0, F.col("factor") - excess / F.col("slope"))
        done = F.abs(excess) <= TOLERANCE * F.col("goal")
        state = materialize(state.join(sums, "source_no").select(
            "source_no", "mean", "goal", low.alias("low"), high.alias("high"),
            F.when(done, F.col("factor")).when((step > low) & (step < high), step).otherwise((low + high) / 2).alias("factor"),
            (F.abs(excess) / F.col("goal")).alias("off")), "factors")
        if (state.agg(F.max("off")).first()[0] or 0) <= TOLERANCE:
            break
    return state.select("source_no", "mean", "factor")


def mix(sized: DataFrame) -> DataFrame:
    """``sized`` with ``source_size``, ``target`` and ``copies`` (0 to 3) for each row.

    ``sized`` has ``doc_id``, ``source``, ``size`` in words, and ``row``, which
    tells rows apart that share an id; it is read several times, so store it.
    Documents without words are taken once, as they change no total.  Null
    sources form one source, the last.  Which documents of one size are taken
    is decided by a hash of the id, so reruns agree.
    """
    sources = materialize(source_targets(sized), "sources")
    numbers = sources.select(F.col("source").alias("_source"), "source_no", "source_size", "target")
    classes = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")).filter("size > 0")
    histogram = materialize(classes.join(numbers, F.col("source").eqNullSafe(F.col("_source"))).select(
        "source_no", "size", "docs"), "histogram")
    # Whole copies for all, and from the largest size down one more for as many as the fractions add up to.
    rated = histogram.join(balance(histogram, sources), "source_no").withColumn("rate", _rate())
    down = Window.partitionBy("source_no").orderBy(F.col("size").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    part = F.col("docs") * (F.col("rate") - F.floor("rate"))
    upto = F.sum(part).over(down)
    rounded = materialize(rated.withColumn("extra", F.floor(upto + 0.5) - F.floor(upto - part + 0.5)).select(
        "source_no", "size", "docs", F.floor("rate").alias("whole"), F.greatest(F.least("extra", "docs"), F.lit(0)).alias("extra")), "copies")
    # The extra copies of a large class are dealt out over buckets by their rows, so no task ranks a whole class.
    spread = F.pmod(F.xxhash64("doc_id"), F.floor(F.col("docs") / ROWS_PER_BUCKET) + 1)
    dealt = (sized.join(numbers, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .join(rounded, ["source_no", "size"], "left").withColumn("bucket", spread))
    key = ["source_no", "size", "bucket"]
    over = Window.partitionBy("source_no", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = dealt.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"), F.max("docs").alias("docs"), F.max("extra").alias("extra"))
    reached = F.sum("rows").over(over)
    shares = buckets.select(*key, (F.floor(F.col("extra") * (reached / F.col("docs")))
                                   - F.floor(F.col("extra") * ((reached - F.col("rows")) / F.col("docs")))).alias("more"))
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.xxhash64("doc_id"), "doc_id", "row"))
    chosen = dealt.withColumn("rank", rank).join(shares.withColumnRenamed("bucket", "_bucket").withColumnsRenamed(
        {"source_no": "_no", "size": "_size"}), (F.col("source_no") == F.col("_no")) & (F.col("size") == F.col("_size"))
        & F.col("bucket").eqNullSafe(F.col("_bucket")), "left")
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("whole") + F.when(F.col("rank") <= F.col("more"), 1).otherwise(0))
    return chosen.select(*sized.columns, "source_size", "target", copies.cast("long").alias("copies"))


def with_sizes(docs: DataFrame, *columns: str) -> DataFrame:
    """``row``, ``size`` and the given columns of ``docs``, stored, for :func:`mix`."""
    return materialize(docs.select(F.monotonically_increasing_id().alias("row"), word_count(F.col("text")).alias("size"),
                                   *columns), "sized")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    held = with_sizes(docs.withColumn("_row", F.struct(*docs.columns)), "doc_id", "source", "_row")
    copies = mix(held.drop("_row")).filter("copies > 0").select("row", "copies")
    repeated = held.join(copies, "row").select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select("_row.*")
