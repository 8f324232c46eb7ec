"""Load result-range lines into the laboratory's result limits.

One join looks every line's test up, one projection cleans the values, one
numbering pass gives gap-free ids in file order, and one append stores them.
Every input line gets an outcome with its line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.operators.link import lookup_first
from tablecare.operators.load import classify_rows, normalise_ranges
from tablecare.operators.numbering import assign_ids, next_id

# Lines per numbering bucket: buckets are ranges of line numbers within a file.
LINES_PER_BUCKET = 1 << 16

RESULT_LIMIT_COLUMNS = ["id", "test_id", "test_result_type_id", "gender", "min_age", "max_age",
                        "low_normal", "high_normal", "low_valid", "high_valid"]


def load_result_ranges(lines: DataFrame, tests: DataFrame, existing: DataFrame | None = None,
                       defaults: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Classify, number and clean range lines.

    Returns ``(log, new_limits)``: the log has one row per line with
    ``source_file, line_no, concept_uuid, outcome, id`` (id only for inserted
    lines, from max existing id + 1, gap-free in file and line order); the new
    limits are the result_limits rows to append.
    """
    classified = classify_rows(lines, tests)
    inserted = classified.filter(F.col("outcome") == "inserted")
    start = next_id(existing, "id") if existing is not None else 1
    bucket = F.struct(F.col("source_file"), F.floor(F.col("line_no") / F.lit(LINES_PER_BUCKET)))
    numbered = assign_ids(inserted, [F.col("source_file"), F.col("line_no")], bucket, start=start)
    log = (classified.filter(F.col("outcome") != "inserted").withColumn("id", F.lit(None).cast("long"))
           .unionByName(numbered.select(*classified.columns, "id"))
           .select("source_file", "line_no", "concept_uuid", "outcome", "id"))
    with_test = lookup_first(numbered, tests, "concept_uuid", "external_id", "item_id", "test_id")
    limits = normalise_ranges(with_test, defaults).select(*RESULT_LIMIT_COLUMNS)
    return log, limits
