"""Reset a database to a snapshot by writing only those parts of its tables that differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.session import materialize
from tablecare.sources.tables import Tables
from tablecare.sources.versions import current, new_folder, publish_folders

PART = "_part"
KEYS_PER_PART = 1_000_000


def _part(df: DataFrame, keys_per_part: int) -> Column:
    """The part a row belongs to: a range of the table's first column."""
    return F.coalesce(F.floor(F.col(df.columns[0]) / keys_per_part), F.lit(0)).cast("long").alias(PART)


def _write_parts(df: DataFrame, store: str, name: str, keys_per_part: int, parts: list[int]) -> dict[int, str]:
    """Write a table's rows with a folder for each of ``parts``, which must be all that it has."""
    folder = new_folder(name)
    if parts:
        df.withColumn(PART, _part(df, keys_per_part)).repartition(PART).write.partitionBy(PART).parquet(f"{store}/{folder}")
    return {p: f"{folder}/{PART}={p}" for p in parts}


def publish_in_parts(spark: SparkSession, store: str, tables: Tables, keys_per_part: int = KEYS_PER_PART) -> int:
    """Publish ``tables`` as a new version whose tables can be restored in parts; returns its number.

    A part holds the rows of ``keys_per_part`` neighbouring keys; choose so
    many that a part is worth a file.  Each table also gets an empty folder
    that keeps its columns when all rows are gone.
    """
    folders = {}
    for name, df in tables.items():
        parts = [r[0] for r in df.select(_part(df, keys_per_part)).distinct().collect()]
        bare = new_folder(name)
        df.limit(0).write.parquet(f"{store}/{bare}")
        folders[name] = [bare, *_write_parts(df, store, name, keys_per_part, sorted(parts)).values()]
    return publish_folders(spark, store, folders)


def _digested(df: DataFrame, keys_per_part: int) -> DataFrame:
    """``(row_id, _part, one, two)``: 128 bits of hash over a row's values, in which NULL differs from every value."""
    values = [F.lit(df.schema.simpleString()), *[c for name in df.columns for c in (F.col(name).isNull(), F.col(name))]]
    return df.select(F.col(df.columns[0]).cast("long").alias("row_id"), _part(df, keys_per_part),
                     F.xxhash64(*values).alias("one"), F.xxhash64(F.lit("two"), *reversed(values)).alias("two"))


def _sums(rows: DataFrame, side: str) -> DataFrame:
    total = [F.sum(F.col(c).cast("decimal(38,0)")) for c in ("one", "two")]
    return rows.groupBy(PART).agg(F.struct(F.count(F.lit(1)), *total).alias(side))


def restore_changed_rows(spark: SparkSession, store: str, snapshot: Tables, keys_per_part: int = KEYS_PER_PART) -> DataFrame:
    """Make the store's current version equal to ``snapshot``; returns ``(table_name, row_id, change)`` per row that differed.

    ``change`` is ``extra`` for a row that only the store had, ``missing`` for
    one that only the snapshot has, and ``changed`` for other values under the
    same key.  A table's key is its first column, unique and a whole number.

    One digest per part of each table says where to look.  Only rows of parts
    whose digests differ are compared, and only these parts are written; the
    new version takes the others over as they lie, and appears at once.
    The store must have been published in parts of the same ``keys_per_part``.
    Its tables that the snapshot lacks stay as they are.
    """
    held = current(spark, store)
    folders, changes = dict(held.folders), []
    for name, wanted in snapshot.items():
        have = held.table(spark, name)
        new, old = _digested(wanted, keys_per_part), _digested(have, keys_per_part)
        parts = (_sums(new, "new").join(_sums(old, "old"), PART, "full").filter(~F.col("new").eqNullSafe(F.col("old")))
                 .select(PART, F.col("new").isNotNull().alias("kept")).collect())  # one row per part that differs
        if not parts:
            continue
        differ = F.col(PART).isin([p[PART] for p in parts])
        sides = [rows.filter(differ).select("row_id", F.struct("one", "two").alias(side)) for rows, side in ((new, "new"), (old, "old"))]
        found = sides[0].join(sides[1], "row_id", "full").filter(~F.col("new").eqNullSafe(F.col("old")))
        changes.append(materialize(found.select(F.lit(name).alias("table_name"), "row_id", F.when(F.col("new").isNull(), "extra")
                                                .when(F.col("old").isNull(), "missing").otherwise("changed").alias("change")), "changes"))
        gone = tuple(f"/{PART}={p[PART]}" for p in parts)
        written = _write_parts(wanted.filter(_part(wanted, keys_per_part).isin([p[PART] for p in parts])), store, name, keys_per_part,
                               [p[PART] for p in parts if p["kept"]])
        folders[name] = [f for f in folders[name] if not f.endswith(gone)] + list(written.values())
    if not changes:
        return spark.createDataFrame([], "table_name string, row_id long, change string")
    publish_folders(spark, store, folders)
    return reduce(DataFrame.unionByName, changes)
