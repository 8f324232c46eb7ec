"""Invariants: masks keep rows and schema, results do not depend on partitioning."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablecare.operators.mask import mask_address
from tablecare.operators.numbering import assign_ids
from tablecare.plans import emr as emr_plan
from tablecare.plans.settings import MaskSettings
from tablecare.sources.tables import read_tables

S = MaskSettings(secret="invariant-secret", as_of="2027-01-01 00:00:00")
EMR = ["person", "person_name", "person_address", "patient_identifier", "person_attribute", "emr_users"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def emr(spark, data_dir, request):
    return read_tables(spark, os.path.join(data_dir, request.param), EMR)


def _same_schema(a, b):
    return [(f.name, f.dataType) for f in a.schema] == [(f.name, f.dataType) for f in b.schema]


def test_row_masks_keep_rows_and_schema(emr):
    masked = {
        "person_name": emr_plan.mask_names(emr["person_name"], S),
        "person": emr_plan.mask_persons(emr["person"], S),
        "person_address": mask_address(emr["person_address"], "person_id", S.as_of),
        "emr_users": emr_plan.mask_users(emr["emr_users"], S),
    }
    for name, out in masked.items():
        assert _same_schema(out, emr[name]), name
        assert out.count() == emr[name].count(), name


def test_masked_keys_are_untouched(emr):
    before = emr["person_name"].select("person_name_id", "person_id")
    after = emr_plan.mask_names(emr["person_name"], S).select("person_name_id", "person_id")
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_crosswalk_does_not_depend_on_partitioning(spark, emr):
    def crosswalk(tables):
        out, xw = emr_plan.deidentify_emr(tables, S)
        return xw
    plain = _rows(crosswalk(emr))
    shuffled = {k: v.repartition(7) for k, v in emr.items()}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = _rows(crosswalk(shuffled))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert plain == again


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 10_000)), min_size=0, max_size=60, unique_by=lambda t: t[1]),
       st.integers(1, 5))
def test_gap_free_ids_for_any_buckets_and_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "b int, k int").repartition(parts)
    out = assign_ids(df, [F.col("k")], F.col("b"), start=1).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(1, len(rows) + 1))
    expected = {k: i + 1 for i, (_, k) in enumerate(sorted(rows))}
    assert {r["k"]: r["id"] for r in out} == expected
