"""References between tables: find rows that refer to rows which are not there."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Reference(NamedTuple):
    """``table.column`` holds keys of ``parent.key``."""

    table: str
    column: str
    parent: str
    key: str


def orphaned_keys(tables: dict, references: list[Reference]) -> DataFrame:
    """``(table_name, column_name, missing_key, n_rows)`` for each key that its parent table lacks.

    NULL refers to nothing.  Rows are counted by key first, so a key that most
    rows share costs one row per task, and each parent is joined once however
    many columns refer to it.
    """
    def held(ref: Reference) -> DataFrame:
        return (tables[ref.table].filter(F.col(ref.column).isNotNull())
                .groupBy(F.col(ref.column).alias("missing_key")).agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(ref.table).alias("table_name"), F.lit(ref.column).alias("column_name"), "missing_key", "n_rows"))

    missing = []
    for parent, key in dict.fromkeys((r.parent, r.key) for r in references):
        keys = reduce(DataFrame.unionByName, [held(r) for r in references if (r.parent, r.key) == (parent, key)])
        missing.append(keys.join(tables[parent].select(F.col(key).alias("missing_key")), "missing_key", "left_anti"))
    return reduce(DataFrame.unionByName, missing).select("table_name", "column_name", "missing_key", "n_rows")
