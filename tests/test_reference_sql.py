"""Each job over the real tables equals its reference SQL run by DuckDB."""

import os

import pytest

from compare import compare, duck
from tablecare.queries import emr, erp, integrity, invoices, loads, outbox, purchases, purge, sales

CASES = {
    "purchase_rankings_filtered": (purchases.purchase_rankings_filtered, purchases.PURCHASE_RANKINGS_FILTERED_SQL),
    "orphan_rows": (integrity.orphan_rows, integrity.ORPHAN_ROWS_SQL),
    "emptied_tables": (integrity.emptied_tables, integrity.EMPTIED_TABLES_SQL),
    "recognisable_patients": (integrity.recognisable_patients, integrity.RECOGNISABLE_PATIENTS_SQL),
    "identity_leaks": (erp.identity_leaks, erp.IDENTITY_LEAKS_SQL),
    "name_pool": (emr.name_pool, emr.NAME_POOL_SQL),
    "substituted_names": (emr.substituted_names, emr.SUBSTITUTED_NAMES_SQL),
    "lite_names": (emr.lite_names, emr.LITE_NAMES_SQL),
    "jittered_birthdates": (emr.jittered_birthdates, emr.JITTERED_BIRTHDATES_SQL),
    "jittered_death_dates": (emr.jittered_death_dates, emr.JITTERED_DEATH_DATES_SQL),
    "fresh_identifiers": (emr.fresh_identifiers, emr.FRESH_IDENTIFIERS_SQL),
    "masked_addresses": (emr.masked_addresses, emr.MASKED_ADDRESSES_SQL),
    "masked_logins": (emr.masked_logins, emr.MASKED_LOGINS_SQL),
    "reset_logins": (emr.reset_logins, emr.RESET_LOGINS_SQL),
    "masked_attributes": (emr.masked_attributes, emr.MASKED_ATTRIBUTES_SQL),
    "masked_persons": (emr.masked_persons, emr.MASKED_PERSONS_SQL),
    "masked_lite_names": (emr.masked_lite_names, emr.LITE_NAMES_SQL),
    "masked_crosswalk": (emr.masked_crosswalk, emr.MASKED_CROSSWALK_SQL),
    "plain_crosswalk": (emr.plain_crosswalk, emr.PLAIN_CROSSWALK_SQL),
    "duplicate_identifiers": (emr.duplicate_identifiers, emr.DUPLICATE_IDENTIFIERS_SQL),
    "patients_without_name": (emr.patients_without_name, emr.PATIENTS_WITHOUT_NAME_SQL),
    "crosswalk_file_lines": (emr.crosswalk_file_lines, emr.CROSSWALK_LINES_SQL),
    "crosswalk_file_round_trip": (emr.crosswalk_file_round_trip, emr.PLAIN_CROSSWALK_SQL),
    "sales_rankings": (sales.sales_rankings, sales.SALES_RANKINGS_SQL),
    "sales_rankings_filtered": (sales.sales_rankings_filtered, sales.SALES_RANKINGS_FILTERED_SQL),
    "sales_lists": (sales.sales_lists, sales.SALES_LISTS_SQL),
    "sales_kpis": (sales.sales_kpis, sales.SALES_KPIS_SQL),
    "sales_monthly_revenue": (sales.sales_monthly_revenue, sales.SALES_MONTHLY_REVENUE_SQL),
    "best_sellers": (sales.best_sellers, sales.BEST_SELLERS_SQL),
    "sales_by_status": (sales.sales_by_status, sales.SALES_BY_STATUS_SQL),
    "customer_revenue_share": (sales.customer_revenue_share, sales.CUSTOMER_REVENUE_SHARE_SQL),
    "invoice_rankings": (invoices.invoice_rankings, invoices.INVOICE_RANKINGS_SQL),
    "invoice_rankings_filtered": (invoices.invoice_rankings_filtered, invoices.INVOICE_RANKINGS_FILTERED_SQL),
    "top_invoices": (invoices.top_invoices, invoices.TOP_INVOICES_SQL),
    "invoice_kpis": (invoices.invoice_kpis, invoices.INVOICE_KPIS_SQL),
    "invoice_monthly_amount": (invoices.invoice_monthly_amount, invoices.INVOICE_MONTHLY_AMOUNT_SQL),
    "masked_partners": (erp.masked_partners, erp.MASKED_PARTNERS_SQL),
    "lite_masked_partners": (erp.lite_masked_partners, erp.LITE_MASKED_PARTNERS_SQL),
    "unmatched_partners": (erp.unmatched_partners, erp.UNMATCHED_PARTNERS_SQL),
    "pseudonymous_top_customers": (erp.pseudonymous_top_customers, erp.PSEUDONYMOUS_TOP_CUSTOMERS_SQL),
    "check_identity_consistency": (erp.check_identity_consistency, erp.NO_MISMATCHES_SQL),
    "redacted_events": (erp.redacted_events, erp.REDACTED_EVENTS_SQL),
    "remaining_events": (erp.remaining_events, erp.REMAINING_EVENTS_SQL),
    "purged_emr": (purge.purged_emr, purge.KEPT_PERSONS_SQL),
    "purged_erp": (purge.purged_erp, purge.KEPT_PARTNERS_SQL),
    "purge_all": (purge.purge_all, purge.PURGE_COUNTS_SQL),
    "range_load_log": (loads.range_load_log, loads.RANGE_LOAD_LOG_SQL),
    "result_limit_rows": (loads.result_limit_rows, loads.RESULT_LIMIT_ROWS_SQL),
    "saleable_attribute_rows": (loads.saleable_attribute_rows, loads.SALEABLE_ATTRIBUTE_ROWS_SQL),
    "outbox_stream_redact": (outbox.outbox_stream_redact, outbox.PUBLISHED_EVENTS_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, con, name):
    job, sql = CASES[name]
    diffs = compare(job(spark, folder), con, sql, rel=1e-7)
    assert not diffs, "\n".join(diffs)


def test_approximate_distinct_orders_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = {r["categ_id"]: r["orders_approx"] for r in sales.approx_distinct_orders_by_category(spark, root).collect()}
    exact = dict(duck(root).execute(sales.EXACT_DISTINCT_ORDERS_BY_CATEGORY_SQL).fetchall())
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)
