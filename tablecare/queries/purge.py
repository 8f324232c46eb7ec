"""Purge jobs: remove patient data and transactions, keep staff and master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.plans import purge as purge_plan
from tablecare.queries.common import table
from tablecare.session import run_dir
from tablecare.sources.tables import read_table, write_tables

EMR_READ = ["person", "person_name", "person_address", "person_attribute", "patient_identifier",
            "emr_users", "event_records"]
ERP_READ = ["res_partner", "sale_report", "invoice_report", "event_records"]
PERSON_COLUMNS = ["person_id", "uuid", "gender", "birthdate", "birthdate_estimated", "dead", "death_date",
                  "voided", "creator", "date_created", "date_changed"]


def _read(spark: SparkSession, root: str, names) -> dict:
    return {n: table(spark, root, n) for n in names}


def purged_emr(spark: SparkSession, root: str) -> DataFrame:
    """Purge the medical-record copy (tables written); returns the persons kept."""
    out = purge_plan.purge_emr(_read(spark, root, EMR_READ))
    target = run_dir(spark, "purge-emr")
    write_tables(out, target)
    return read_table(spark, target, "person").select(*PERSON_COLUMNS)


KEPT_PERSONS_SQL = """
SELECT * FROM person
WHERE person_id IN (SELECT person_id FROM emr_users WHERE person_id IS NOT NULL) OR person_id = 1"""


def purged_erp(spark: SparkSession, root: str) -> DataFrame:
    """Purge the billing copy (tables written); returns the partners kept."""
    out = purge_plan.purge_erp(_read(spark, root, ERP_READ))
    target = run_dir(spark, "purge-erp")
    write_tables(out, target)
    return read_table(spark, target, "res_partner").select("id", "name", "ref", "customer", "supplier", "user_ids")


KEPT_PARTNERS_SQL = "SELECT id, name, ref, customer, supplier, user_ids FROM res_partner WHERE len(user_ids) > 0 OR id = 1"


def purge_all(spark: SparkSession, root: str) -> DataFrame:
    """Purge EMR, then ERP, and report exact row counts before and after per table."""
    return purge_databases(spark, root)[0]


def purge_databases(spark: SparkSession, root: str, configured=("emr", "erp")) -> tuple[DataFrame, DataFrame]:
    """Purge EMR, then ERP, writing each; returns row counts per table and ``(database, status)``.

    The status is also written as table ``purge_status`` beside the purged
    tables.  A database not in ``configured`` is skipped (its counts do not change);
    a failure in one database is reported in ``status`` and the next still runs.
    """
    before = _read(spark, root, list(dict.fromkeys(EMR_READ + ERP_READ)))
    after = dict(before)
    status = {}
    target = run_dir(spark, "purge-all")
    for db, plan, names in (("emr", purge_plan.purge_emr, EMR_READ), ("erp", purge_plan.purge_erp, ERP_READ)):
        if db not in configured:
            status[db] = "skipped"
            continue
        try:
            out = plan({n: after[n] for n in names})
            written = write_tables({n: out[n] for n in names}, f"{target}/{db}")
            for n in names:
                after[n] = read_table(spark, f"{target}/{db}", n)
            status[db] = "purged" if written else "nothing to purge"
        except Exception as exc:
            status[db] = f"failed: {type(exc).__name__}"
    counts_before = purge_plan.row_counts(spark, before, "rows_before")
    counts_after = purge_plan.row_counts(spark, after, "rows_after")
    write_tables({"purge_status": spark.createDataFrame(list(status.items()), "database string, status string")}, target)
    return counts_before.join(counts_after, "table_name"), read_table(spark, target, "purge_status")


PURGE_COUNTS_SQL = """
WITH kept AS (SELECT * FROM person WHERE person_id IN (SELECT person_id FROM emr_users WHERE person_id IS NOT NULL) OR person_id = 1)
SELECT 'person' AS table_name, (SELECT count(*) FROM person) AS rows_before, (SELECT count(*) FROM kept) AS rows_after UNION ALL
SELECT 'person_name', (SELECT count(*) FROM person_name), (SELECT count(*) FROM person_name WHERE person_id IN (SELECT person_id FROM kept)) UNION ALL
SELECT 'person_address', (SELECT count(*) FROM person_address), (SELECT count(*) FROM person_address WHERE person_id = 1) UNION ALL
SELECT 'person_attribute', (SELECT count(*) FROM person_attribute), (SELECT count(*) FROM person_attribute WHERE person_id = 1) UNION ALL
SELECT 'patient_identifier', (SELECT count(*) FROM patient_identifier), 0 UNION ALL
SELECT 'emr_users', (SELECT count(*) FROM emr_users), (SELECT count(*) FROM emr_users) UNION ALL
SELECT 'event_records', (SELECT count(*) FROM event_records),
       (SELECT count(*) FROM event_records WHERE NOT coalesce(lower(category) IN ('patient', 'encounter'), false)
                                             AND NOT coalesce(category = 'product', false)) UNION ALL
SELECT 'res_partner', (SELECT count(*) FROM res_partner), (SELECT count(*) FROM res_partner WHERE len(user_ids) > 0 OR id = 1) UNION ALL
SELECT 'sale_report', (SELECT count(*) FROM sale_report), 0 UNION ALL
SELECT 'invoice_report', (SELECT count(*) FROM invoice_report), 0"""
