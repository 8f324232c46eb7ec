"""Remove patient and transaction data while keeping staff, providers and master data.

Each purge is a set of filters and semi joins producing new tables.  A
second purge of a purged copy changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.operators.purge import delete_like, delete_values, keep_ids, retain_referenced, truncate
from tablecare.operators.mask import set_values

# EMR patient, visit and clinical tables that the purge empties.
EMR_PURGED_TABLES = [
    "test_order", "drug_order", "note", "obs_relationship", "concept_proposal",
    "concept_proposal_tag_map", "obs", "orders", "relationship", "visit_attribute",
    "bed_patient_assignment_map", "encounter_provider", "episode_encounter", "order_group",
    "encounter", "appointmentscheduling_appointment",
    "appointmentscheduling_appointment_status_history", "visit", "patient_identifier",
    "appointmentscheduling_appointment_request", "conditions", "cohort_member",
    "patient_program", "episode_patient_program", "patient_program_attribute",
    "patient_state", "patient", "episode", "audit_log", "event_records_offset_marker",
]
# LAB patient, sample and result tables that the purge empties.
LAB_PURGED_TABLES = [
    "result_signature", "referral_result", "referral", "result_inventory", "result",
    "worksheet_analyte", "note", "report_external_export", "report_external_import",
    "analysis_qaevent", "analysis_storages", "analysis_users", "analysis", "sample_qaevent",
    "sample_requester", "sample_human", "sample_newborn", "sample_animal",
    "sample_environmental", "sample_item", "sample_organization", "sample_projects", "sample",
    "observation_history", "patient", "patient_identity", "patient_occupation",
    "person_address", "patient_patient_type", "patient_relations", "organization_contact",
    "event_records_offset_marker",
]
# ERP transaction tables, then partner side tables, that the purge empties.
ERP_PURGED_TABLES = [
    "sale_order", "sale_order_line", "sale_make_invoice", "sale_order_invoice_rel",
    "sale_order_line_invoice_rel", "sale_order_line_make_invoice",
    "sale_order_line_property_rel", "sale_order_tax", "sale_order_group",
    "account_invoice_line", "ledger_journal_rel", "reconcile_account_rel",
    "validate_account_move", "procurement_order", "purchase_order", "purchase_order_line",
    "purchase_invoice_rel", "stock_picking", "stock_partial_picking",
    "stock_partial_picking_line", "stock_partial_move", "stock_partial_move_line",
    "stock_move", "stock_move_split", "stock_move_split_lines",
    "stock_return_picking_memory", "stock_inventory_move_rel", "stock_move_history_ids",
    "account_invoice_line_tax", "account_invoice", "account_invoice_refund",
    "account_invoice_tax", "account_invoice_cancel", "account_invoice_confirm",
    "purchase_order_line_invoice_rel", "stock_warehouse_orderpoint", "purchase_order_taxe",
    "account_voucher", "account_bank_statement_line", "account_voucher_line",
    "account_bank_statement_line_move_rel", "account_move_line", "account_move_line_relation",
    "account_analytic_line", "hr_analytic_timesheet",
    "res_partner_attributes", "res_partner_address", "res_partner_bank_type_field",
    "res_partner_res_partner_category_rel", "res_partner_category",
    "event_records_offset_marker",
    # The report views over the emptied transactions.
    "sale_report", "invoice_report",
]

SYSTEM_PERSON = 1
COMPANY_PARTNER = 1
EMR_EVENT_CATEGORIES = ("patient", "encounter")
LAB_EVENT_CATEGORIES = ("patient",)
ERP_EVENT_CATEGORIES = ("product",)
EMR_FEEDS = ("%feed/patient/recent%",)
LAB_ERP_FEEDS = ("%atomfeed/encounter/recent%", "%atomfeed/patient/recent%")


def purge_emr_events(events: DataFrame) -> DataFrame:
    """Drop patient and encounter events, ignoring case; NULL categories stay."""
    return delete_values(events, "category", EMR_EVENT_CATEGORIES, ignore_case=True)


def purge_erp_events(events: DataFrame) -> DataFrame:
    """Drop product events (exact category)."""
    return delete_values(events, "category", ERP_EVENT_CATEGORIES)


def purge_emr(emr: dict) -> dict:
    """Keep staff (persons holding a user, retired too, or a provider) and person 1."""
    out = truncate(dict(emr), EMR_PURGED_TABLES)
    referrers = [(emr[t], "person_id") for t in ("emr_users", "users", "provider") if t in emr]
    out["person"] = retain_referenced(emr["person"], "person_id", referrers, protect=(SYSTEM_PERSON,))
    if "person_name" in emr:
        out["person_name"] = emr["person_name"].join(out["person"].select("person_id"), "person_id", "left_semi")
    for t in ("person_address", "person_attribute"):
        if t in emr:
            out[t] = keep_ids(emr[t], "person_id", [SYSTEM_PERSON])
    if "event_records" in emr:
        out["event_records"] = purge_emr_events(emr["event_records"])
    if "markers" in emr:
        out["markers"] = delete_like(emr["markers"], "feed_uri", EMR_FEEDS)
    if "bed" in emr:
        out["bed"] = set_values(emr["bed"], {"status": "AVAILABLE"})
    return out


def purge_lab(lab: dict) -> dict:
    """Keep only LAB persons some provider references; no protected id."""
    out = truncate(dict(lab), LAB_PURGED_TABLES)
    out["person"] = retain_referenced(lab["person"], "id", [(lab["provider"], "person_id")])
    if "event_records" in lab:
        out["event_records"] = delete_values(lab["event_records"], "category", LAB_EVENT_CATEGORIES)
    if "markers" in lab:
        out["markers"] = delete_like(lab["markers"], "feed_uri", LAB_ERP_FEEDS)
    return out


def partners_of_users(partner: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Partners linked to a user (by ``user_ids`` or a users table), and the company."""
    linked = F.coalesce(F.size(F.col("user_ids")) > 0, F.lit(False)) if "user_ids" in partner.columns else F.lit(False)
    kept = partner.filter(linked | (F.col("id") == COMPANY_PARTNER))
    if users is None:
        return kept
    by_table = retain_referenced(partner, "id", [(users, "partner_id")])
    return kept.unionByName(by_table.join(kept.select("id"), "id", "left_anti"))


def purge_erp(erp: dict) -> dict:
    """Keep partners of users and the company; empty transactions and partner side tables."""
    out = truncate(dict(erp), ERP_PURGED_TABLES)
    out["res_partner"] = partners_of_users(erp["res_partner"], erp.get("res_users"))
    if "event_records" in erp:
        out["event_records"] = purge_erp_events(erp["event_records"])
    if "markers" in erp:
        out["markers"] = delete_like(erp["markers"], "feed_uri", LAB_ERP_FEEDS)
    return out


def row_counts(spark: SparkSession, tables: dict, column: str) -> DataFrame:
    """``table_name`` and the exact row count of each table, in one union."""
    parts = [df.agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("table_name"), column)
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
