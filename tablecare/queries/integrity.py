"""Checks of a masked or purged copy: dangling references, cascading deletes, recognisable patients."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.operators.cascade import dependent_rows, without_rows
from tablecare.operators.purge import cascade_closure, truncate
from tablecare.operators.references import Reference, orphaned_keys
from tablecare.plans.patient_index import index_patients, patient_records
from tablecare.plans.risk import LEVELS, SHOWN, coarsened_patients, small_groups
from tablecare.queries.common import table
from tablecare.session import run_dir
from tablecare.sources.tables import read_tables, write_tables

REFERENCES = [
    Reference("person_name", "person_id", "person", "person_id"),
    Reference("person_address", "person_id", "person", "person_id"),
    Reference("person_attribute", "person_id", "person", "person_id"),
    Reference("emr_users", "person_id", "person", "person_id"),
    Reference("patient_identifier", "patient_id", "person", "person_id"),
    Reference("person", "creator", "emr_users", "user_id"),
    Reference("patient_identifier", "creator", "emr_users", "user_id"),
    Reference("sale_report", "partner_id", "res_partner", "id"),
    Reference("invoice_report", "partner_id", "res_partner", "id"),
    Reference("purchase_report", "partner_id", "res_partner", "id"),
    Reference("res_users", "partner_id", "res_partner", "id"),
    Reference("lab_identity", "patient_id", "lab_patient", "id"),
]
# Links between the databases, by value: laboratory patients by uuid, billing partners by hospital number.
LINKS = [Reference("lab_patient", "uuid", "person", "uuid"), Reference("res_partner", "ref", "patient_identifier", "identifier")]
SYSTEM_ACCOUNTS = (1, 2, 3, 4)
MASTER_TABLES = ["person", "person_name", "person_address", "patient_identifier", "person_attribute", "emr_users",
                 "res_partner", "res_users", "lab_patient", "lab_identity"]


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Keys that rows of the three databases refer to but no row has.

    Masks and purges run with the databases' own key checks switched off, so
    what they leave dangling shows up here.
    """
    names = dict.fromkeys(n for r in REFERENCES for n in (r.table, r.parent))
    return orphaned_keys(read_tables(spark, root, names), REFERENCES)


ORPHAN_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{r.table}' AS table_name, '{r.column}' AS column_name, {r.column} AS missing_key, count(*) AS n_rows "
    f"FROM {r.table} c WHERE {r.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {r.parent} p WHERE p.{r.key} = c.{r.column}) "
    f"GROUP BY {r.column}" for r in REFERENCES)


def _row_counts(tables: dict, name: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [df.agg(F.count(F.lit(1)).alias(name)).select(F.lit(t).alias("table_name"), name)
                                          for t, df in tables.items()])


def emptied_tables(spark: SparkSession, root: str, chosen=("emr_users", "lab_patient")) -> DataFrame:
    """Empty the chosen tables and all that refer to them, directly or not; rows before and after.

    The emptied tables are written with their columns and types; the others
    stay where they are.
    """
    tables = read_tables(spark, root, MASTER_TABLES)
    emptied = [n for n in cascade_closure(chosen, [(r.table, r.parent) for r in REFERENCES]) if n in tables]
    target = run_dir(spark, "emptied")
    write_tables({n: df for n, df in truncate(tables, emptied).items() if n in emptied}, target)
    after = tables | read_tables(spark, target, emptied)
    return _row_counts(tables, "rows_before").join(_row_counts(after, "rows_after"), "table_name")


EMPTIED_TABLES_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM {t}" for t in ("res_partner", "res_users")]
    + [f"SELECT '{t}', count(*), 0 FROM {t}" for t in MASTER_TABLES if not t.startswith("res_")])


def recognisable_patients(spark: SparkSession, root: str) -> DataFrame:
    """Groups of fewer than five patients whom gender and place of living set apart."""
    return small_groups(table(spark, root, "person"), table(spark, root, "patient_identifier"), table(spark, root, "person_address"))


RECOGNISABLE_PATIENTS_SQL = """
WITH a AS (SELECT * FROM person_address WHERE preferred = 1 AND voided = 0
           QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY person_address_id) = 1)
SELECT nullif(lower(trim(gender, ' ')), '') AS gender, nullif(lower(trim(city_village, ' ')), '') AS city_village,
       nullif(lower(trim(county_district, ' ')), '') AS county_district, nullif(lower(trim(state_province, ' ')), '') AS state_province,
       nullif(lower(trim(postal_code, ' ')), '') AS postal_code, count(*) AS patients
FROM person p LEFT JOIN a USING (person_id) WHERE p.person_id IN (SELECT patient_id FROM patient_identifier)
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) < 5"""


def coarsened_release(spark: SparkSession, root: str) -> DataFrame:
    """Gender, birth year and place of patients, each as finely as five or more share them.

    How many patients settled at each level, and how many are withheld, is
    written as table ``levels`` beside the release.
    """
    release, report = coarsened_patients(*[table(spark, root, n) for n in ("person", "patient_identifier", "person_address")])
    target = run_dir(spark, "release")
    write_tables({"release": release, "levels": report}, target)
    return read_tables(spark, target, ["release"])["release"]


def _coarsened_sql(k: int = 5) -> str:
    steps, waiting = [], "patients"
    for level, shown in enumerate(LEVELS, 1):
        year = "birth_year // 10 * 10" if level > 2 else "birth_year"
        values = ", ".join(f"{year if c == 'birth_year' else c if c in shown else 'NULL'} AS shown_{c}" if c in shown else f"NULL AS shown_{c}" for c in SHOWN)
        over = ", ".join(f"shown_{c}" for c in SHOWN)
        steps.append(f"s{level} AS (SELECT *, count(*) OVER (PARTITION BY {over}) AS n FROM (SELECT *, {values} FROM {waiting}))")
        waiting = f"(SELECT * EXCLUDE (n, {over}) FROM s{level} WHERE n < {k})"
    settled = " UNION ALL ".join(f"SELECT person_id, {i} AS level, {', '.join(f'shown_{c} AS {c}' for c in SHOWN)}, n AS patients FROM s{i} WHERE n >= {k}"
                                 for i in range(1, len(LEVELS) + 1))
    return f"""
WITH a AS (SELECT * FROM person_address WHERE preferred = 1 AND voided = 0
           QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY person_address_id) = 1),
patients AS (SELECT p.person_id, nullif(lower(trim(gender, ' ')), '') AS gender, year(birthdate) AS birth_year,
                    nullif(lower(trim(state_province, ' ')), '') AS state_province, nullif(lower(trim(county_district, ' ')), '') AS county_district,
                    nullif(lower(trim(city_village, ' ')), '') AS city_village
             FROM person p LEFT JOIN a USING (person_id) WHERE p.person_id IN (SELECT patient_id FROM patient_identifier)),
{", ".join(steps)}
{settled}"""


COARSENED_RELEASE_SQL = _coarsened_sql()


def deleted_with_dependents(spark: SparkSession, root: str) -> DataFrame:
    """Delete voided persons and every row of the three databases that depends on them.

    Writes all tables without these rows; returns what was deleted.
    """
    references = REFERENCES + LINKS
    tables = read_tables(spark, root, dict.fromkeys(n for r in references for n in (r.parent, r.table)))
    voided = tables["person"].filter("voided = 1").select(F.col("person_id").alias("row_id"))
    gone = dependent_rows(tables, references, {"person": voided}, {"person": SYSTEM_ACCOUNTS})
    write_tables(without_rows(tables, gone), run_dir(spark, "deleted"))
    none = spark.createDataFrame([], "table_name string, row_id long")
    return reduce(DataFrame.unionByName, [ids.select(F.lit(name).alias("table_name"), F.col("row_id").cast("long").alias("row_id"))
                                          for name, ids in gone.items()], none)


def indexed_patients(spark: SparkSession, root: str) -> DataFrame:
    """Which records of the three databases are of one patient."""
    return index_patients(*patient_records(*[table(spark, root, n) for n in (
        "person", "patient_identifier", "lab_patient", "lab_identity", "res_partner")]))
