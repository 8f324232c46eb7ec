"""A database is a dict of named DataFrames, stored as one parquet folder per table."""

from __future__ import annotations

import os
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Tables = dict[str, DataFrame]


def _path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Open one table; filters and column choices later reach the parquet scan."""
    return spark.read.parquet(_path(root, name))


def read_tables(spark: SparkSession, root: str, names) -> Tables:
    """Open the named tables of one database."""
    return {name: read_table(spark, root, name) for name in names}


def write_tables(tables: Tables, target: str, mode: str = "overwrite") -> dict[str, str]:
    """Store each table whole under ``target``; returns the paths written.

    ``overwrite`` replaces a table completely, so a rerun after a failure
    never leaves old and new rows mixed; ``append`` adds rows.
    """
    paths = {}
    for name, df in tables.items():
        path = _path(target, name)
        df.write.mode(mode).parquet(path)
        paths[name] = path
    return paths


def reads_from(df: DataFrame, path: str) -> bool:
    """Whether any file of ``df`` lies in the folder ``path``."""
    folder = unquote(urlsplit(path).path).rstrip("/")
    files = {os.path.normpath(unquote(urlsplit(f).path)) for f in df.inputFiles()}
    return any(f"{f}/".startswith(f"{os.path.normpath(folder)}/") for f in files)


def restore_snapshot(spark: SparkSession, snapshot: Tables, target: str) -> DataFrame:
    """Replace each table of ``target`` with the snapshot's table, exactly.

    Tables of the target that the snapshot lacks are left alone.  A snapshot
    table read from the very folder it is to replace is refused, since Spark
    would delete its input before reading it.  Returns ``(table_name, rows)``
    counted from what was written.
    """
    for name, df in snapshot.items():
        if reads_from(df, _path(target, name)):
            raise ValueError(f"snapshot table {name} is read from its own target")
    write_tables(snapshot, target, mode="overwrite")
    counts = [
        read_table(spark, target, name).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), F.col("rows").cast("long"))
        for name in snapshot
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out
