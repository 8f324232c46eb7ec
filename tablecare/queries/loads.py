"""Load jobs: result ranges into result limits, and the saleable attribute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.operators.load import ensure_attribute
from tablecare.plans.ranges import load_result_ranges
from tablecare.queries.common import table
from tablecare.session import run_dir

# Attribute types the concept store knows.
CONCEPT_ATTRIBUTE_TYPES = ("saleable",)
DECIMAL_RE = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"


def _load(spark: SparkSession, root: str):
    lines = table(spark, root, "range_rows")
    tests = table(spark, root, "lab_test_ref")
    return load_result_ranges(lines, tests)


def range_load_log(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per result-range line; inserted lines get gap-free ids; new limits written."""
    log, limits = _load(spark, root)
    limits.write.mode("append").parquet(f"{run_dir(spark, 'result-limits')}/result_limits.parquet")
    return log


def _empty(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


def _bad(c: str) -> str:
    return f"(NOT {_empty(c)} AND NOT coalesce(regexp_full_match(trim({c}, ' '), {DECIMAL_RE}), false))"


_FIELDS = ["min_age", "max_age", "normal_low", "normal_high", "valid_low", "valid_high"]
_CLASSIFIED = f"""
classified AS (
  SELECT r.*, CASE WHEN {_empty('r.concept_uuid')} THEN 'empty key'
                   WHEN r.concept_uuid NOT IN (SELECT external_id FROM lab_test_ref) THEN 'unknown key'
                   WHEN {' OR '.join(_bad('r.' + c) for c in _FIELDS)} THEN 'failed'
                   ELSE 'inserted' END AS outcome
  FROM range_rows r
),
numbered AS (
  SELECT *, CASE WHEN outcome = 'inserted'
                 THEN row_number() OVER (PARTITION BY outcome = 'inserted' ORDER BY source_file, line_no) END AS id
  FROM classified
)"""

RANGE_LOAD_LOG_SQL = f"WITH {_CLASSIFIED} SELECT source_file, line_no, concept_uuid, outcome, id FROM numbered"


def result_limit_rows(spark: SparkSession, root: str) -> DataFrame:
    """The result-limit rows the load appends: test id, one-letter gender, numbers with defaults."""
    _, limits = _load(spark, root)
    return limits


def _num(c: str, default: str) -> str:
    return f"CASE WHEN {_empty(c)} THEN {default} ELSE CAST(trim({c}, ' ') AS DOUBLE) END"


RESULT_LIMIT_ROWS_SQL = f"""
WITH {_CLASSIFIED}
SELECT n.id, (SELECT min(item_id) FROM lab_test_ref t WHERE t.external_id = n.concept_uuid) AS test_id,
       4 AS test_result_type_id,
       CASE WHEN {_empty('n.gender')} THEN NULL ELSE upper(substring(n.gender, 1, 1)) END AS gender,
       {_num('n.min_age', '0.0')} AS min_age, {_num('n.max_age', 'NULL')} AS max_age,
       {_num('n.normal_low', 'NULL')} AS low_normal, {_num('n.normal_high', 'NULL')} AS high_normal,
       {_num('n.valid_low', 'NULL')} AS low_valid, {_num('n.valid_high', 'NULL')} AS high_valid
FROM numbered n WHERE n.outcome = 'inserted'"""


def saleable_attribute_rows(spark: SparkSession, root: str, existing: DataFrame | None = None) -> DataFrame:
    """New 'saleable = true' attributes for listed, known concepts that lack one."""
    keys = table(spark, root, "range_rows").select("concept_uuid")
    known = table(spark, root, "lab_test_ref")
    if existing is None:
        existing = spark.createDataFrame([], "concept_uuid string, attribute string, value string")
    return ensure_attribute(keys, known, existing, CONCEPT_ATTRIBUTE_TYPES)


SALEABLE_ATTRIBUTE_ROWS_SQL = """
SELECT DISTINCT concept_uuid, 'saleable' AS attribute, 'true' AS value FROM range_rows
WHERE concept_uuid IS NOT NULL AND concept_uuid <> '' AND concept_uuid IN (SELECT external_id FROM lab_test_ref)"""
