"""Readers for the header-first CSV files the loaders take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.session import materialize

RANGE_FIELDS = ["concept_uuid", "gender", "min_age", "max_age",
                "normal_low", "normal_high", "valid_low", "valid_high"]
# Quotes inside a quoted field are doubled; outer spaces belong to the value.
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_ranges(spark: SparkSession, path: str, named_folders: bool = False) -> DataFrame:
    """Result-range rows as text, by position, with ``source_file`` and ``line_no``.

    Rows count from 2, the header being 1.  ``source_file`` is the file's name;
    with ``named_folders`` each file lies in a folder ``source_file=NAME``
    instead, as Spark writes them.  Quoted fields may hold line breaks, so a
    file is read by one task, row by row.  Its rows then have consecutive ids,
    and a row's number is its distance to the file's first: nothing is sorted.
    """
    fields = ", ".join(f"{c} string" for c in RANGE_FIELDS)
    rows = spark.read.csv(path, schema=f"{fields}, source_file string" if named_folders else fields, multiLine=True, **CSV_FORMAT)
    name = F.col("source_file") if named_folders else F.col("_metadata.file_name")
    placed = materialize(rows.select(name.alias("source_file"), F.col("_metadata.file_path").alias("_file"),
                                     F.monotonically_increasing_id().alias("_at"), *RANGE_FIELDS), "range-rows")
    first = placed.groupBy("_file").agg(F.min("_at").alias("_first"))
    return placed.join(first, "_file").select("source_file", (F.col("_at") - F.col("_first") + 2).alias("line_no"), *RANGE_FIELDS)


def read_keys(spark: SparkSession, path: str) -> DataFrame:
    """The first column of a header-first CSV file, as ``key``."""
    df = spark.read.option("header", "true").csv(path)
    return df.select(F.col(f"`{df.columns[0]}`").alias("key"))
