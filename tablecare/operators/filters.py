"""Report filters: trailing periods, dimension choices, parent or child conditions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def period_bounds(as_of, days: int, offset: int = 0, kind: str = "timestamp"):
    """[start, end) of the period as literals of the column's kind (both fold to constants)."""
    if kind == "date":
        end = F.date_sub(F.lit(as_of).cast("date"), offset * days)
        return F.date_sub(end, days), end
    end = F.timestamp_add("DAY", F.lit(-offset * days), F.lit(as_of).cast("timestamp_ntz"))
    start = F.timestamp_add("DAY", F.lit(-days), end)
    return start, end


def filter_period(df: DataFrame, date: str, days: int, as_of, offset: int = 0) -> DataFrame:
    """Rows with ``date`` in [as_of - (offset+1)*days, as_of - offset*days).

    Written as a plain range on the column so parquet can skip row groups.
    """
    kind = "date" if df.schema[date].dataType.typeName() == "date" else "timestamp"
    start, end = period_bounds(as_of, days, offset, kind)
    return df.filter((F.col(date) >= start) & (F.col(date) < end))


def filter_dimensions(df: DataFrame, selections: dict) -> DataFrame:
    """Keep rows whose columns take one of the chosen values; an empty choice keeps all."""
    for col, values in selections.items():
        if values:
            df = df.filter(F.col(col).isin(list(values)))
    return df


def filter_related(df: DataFrame, key: str, related: DataFrame, related_key: str, condition: Column) -> DataFrame:
    """Keep rows having a related row (parent or child) that meets ``condition``.

    A left semi join: rows never repeat however many related rows match.
    """
    matches = related.filter(condition).select(F.col(related_key).alias(key))
    return df.join(matches, key, "left_semi")


def late_receipts(pickings: DataFrame, as_of, states=("assigned", "waiting", "confirmed")) -> DataFrame:
    """Incoming transfers in an open state that are flagged or past their deadline or schedule."""
    now = F.lit(as_of).cast("timestamp_ntz")
    late = (F.coalesce(F.col("has_deadline_issue"), F.lit(False))
            | F.coalesce(F.col("date_deadline") < now, F.lit(False))
            | F.coalesce(F.col("scheduled_date") < now, F.lit(False)))
    return pickings.filter((F.col("picking_type_code") == "incoming") & F.col("state").isin(list(states)) & late)
