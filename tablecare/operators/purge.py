"""Deletes: empty tables, keep referenced rows, drop rows by value or pattern.

Deletes are filters and semi or anti joins producing new tables; inputs are
never changed in place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def truncate(tables: dict, names) -> dict:
    """Empty the named tables, keeping their schemas; unknown or repeated names are harmless."""
    out = dict(tables)
    for name in dict.fromkeys(names):
        if name in out:
            out[name] = out[name].limit(0)
    return out


def cascade_closure(names, fks) -> list[str]:
    """The named tables plus every table that references them, transitively.

    ``fks`` is a list of ``(child, parent)`` table pairs; cycles are fine.
    """
    found = list(dict.fromkeys(names))
    seen = set(found)
    changed = True
    while changed:
        changed = False
        for child, parent in fks:
            if parent in seen and child not in seen:
                seen.add(child)
                found.append(child)
                changed = True
    return found


def truncate_cascade(tables: dict, names, fks) -> dict:
    """Empty the named tables and all that reference them, wholly."""
    return truncate(tables, cascade_closure(names, fks))


def keep_ids(df: DataFrame, key: str, ids) -> DataFrame:
    """Keep only rows whose key is one of ``ids``."""
    return df.filter(F.col(key).isin(list(ids)))


def retain_referenced(df: DataFrame, key: str, referrers, protect=()) -> DataFrame:
    """Keep rows whose key some referrer holds, or that are protected.

    ``referrers`` is a list of ``(DataFrame, column)``.  Their keys are unioned
    into one frame and met with a single left semi join (an OR of two
    subqueries would plan a nested-loop join); protected ids are kept even
    when every referrer is empty.
    """
    spark = df.sparkSession
    key_type = df.schema[key].dataType
    parts = [r.select(F.col(c).cast(key_type).alias(key)) for r, c in referrers]
    if protect:
        parts.append(spark.createDataFrame([(p,) for p in protect], f"{key} {key_type.simpleString()}"))
    keys = reduce(DataFrame.unionByName, parts).filter(F.col(key).isNotNull())
    return df.join(keys, key, "left_semi")


def delete_values(df: DataFrame, col: str, values, ignore_case: bool = False) -> DataFrame:
    """Drop rows whose column takes one of ``values``; NULLs stay."""
    c = F.lower(F.col(col)) if ignore_case else F.col(col)
    vals = [v.lower() for v in values] if ignore_case else list(values)
    return df.filter(~F.coalesce(c.isin(vals), F.lit(False)))


def delete_like(df: DataFrame, col: str, patterns) -> DataFrame:
    """Drop rows whose column matches any SQL LIKE pattern; NULLs stay."""
    hit = reduce(lambda a, b: a | b, [F.col(col).like(p) for p in patterns])
    return df.filter(~F.coalesce(hit, F.lit(False)))
