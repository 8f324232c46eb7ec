"""Plan checks: jobs stay in JVM expressions and never plan nested-loop or cartesian joins."""

import os

import pytest

from tablecare.queries import emr, erp, invoices, loads, sales

JOBS = [emr.name_pool, emr.substituted_names, emr.jittered_death_dates, emr.fresh_identifiers,
        emr.masked_attributes, emr.masked_crosswalk, emr.patients_without_name, emr.duplicate_identifiers,
        sales.sales_rankings, sales.sales_rankings_filtered, sales.sales_lists, sales.sales_kpis,
        sales.best_sellers, sales.sales_by_status, sales.customer_revenue_share,
        invoices.invoice_rankings, invoices.top_invoices, invoices.invoice_kpis,
        erp.unmatched_partners, erp.pseudonymous_top_customers, erp.redacted_events,
        loads.result_limit_rows, loads.saleable_attribute_rows]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct", "PythonUDF")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_or_nested_loop(spark, data_dir, job):
    df = job(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{word} in plan of {job.__name__}"


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = sales.sales_rankings(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), Not(In(state, [cancel,draft,sent]" in plan
    assert "DataFilters: [isnotnull(date" in plan
    assert "ReadSchema: struct<order_id:bigint,date:timestamp_ntz,state:string" in plan


def test_top_n_is_cut_before_the_shuffle(spark, data_dir):
    df = sales.sales_rankings(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
