"""Purchase, stock and purge results on small made-up tables, worked out by hand."""

import datetime as dt

import pytest

from tablecare.operators.mask import regenerate_identifiers
from tablecare.plans import purchases, purge, stock

LINES = ("order_id long, line_no int, date_order timestamp_ntz, state string, vendor long, country long, product long, "
         "category string, buyer string, amount double, qty double, date_received date")


@pytest.fixture(scope="module")
def lines(spark):
    """The current period runs from 4 May to 1 August 2001, both included."""
    day = dt.datetime
    return spark.createDataFrame([
        (1, 2, day(2001, 7, 1), "purchase", 7, 1, 70, "x", "ann", 10.0, 1.0, dt.date(2001, 7, 5)),
        (1, 1, day(2001, 7, 1), "purchase", 8, None, 70, None, "ann", 5.0, 2.0, None),
        (2, 1, day(2001, 5, 4), "sent", None, 1, 71, "x", None, 15.0, 3.0, None),
        (3, 1, day(2001, 8, 2), "purchase", 9, 1, 70, "x", "ann", 100.0, 1.0, None),
        (4, 1, day(2001, 5, 3), "done", 7, 1, 70, "x", "ann", 20.0, 4.0, dt.date(2001, 5, 13)),
        (5, 1, None, "done", 7, 1, 70, "x", "ann", 1000.0, 1.0, None)], LINES)


def test_purchase_rankings(lines):
    rows = {tuple(r) for r in purchases.purchase_rankings(lines).collect()}
    assert rows == {
        ("country", 1, "1", 2, 4.0, 25.0),
        ("vendor", 1, None, 1, 3.0, 15.0), ("vendor", 2, "7", 1, 1.0, 10.0), ("vendor", 3, "8", 1, 2.0, 5.0),
        ("category", 1, "x", 2, 4.0, 25.0),
        ("product", 1, "70", 1, 3.0, 15.0), ("product", 2, "71", 1, 3.0, 15.0),
        ("buyer", 1, "ann", 1, 3.0, 15.0)}


def test_largest_orders_show_the_first_lines_vendor(lines):
    assert {tuple(r) for r in purchases.purchase_lists(lines).collect()} == {
        ("requests", 1, 2, None, 15.0), ("orders", 1, 1, 8, 15.0)}


def test_purchase_kpis_against_the_period_before(lines):
    assert {r["kpi"]: tuple(r)[1:] for r in purchases.purchase_kpis(lines).collect()} == {
        "amount": (30.0, 20.0, 50.0), "orders": (2.0, 1.0, 100.0), "average_order": (15.0, 20.0, -25.0),
        "qty": (6.0, 4.0, 50.0), "days_to_receive": (4.0, 10.0, -60.0)}


def test_monthly_amount_counts_confirmed_orders(lines):
    assert {tuple(r) for r in purchases.purchase_monthly_amount(lines).collect()} == {
        (dt.date(2001, 5, 1), 20.0, 1), (dt.date(2001, 7, 1), 15.0, 1), (dt.date(2001, 8, 1), 100.0, 1)}


def test_stock_on_hand_leaves_out_other_locations(spark):
    quants = spark.createDataFrame([
        (1, None, 10, 5.0, 1.0), (1, 100, 11, 5.0, 0.0), (2, 100, 10, 10.0, 2.0), (3, 101, 10, 99.0, 0.0)],
        "location_id long, lot_id long, product_id long, quantity double, reserved_quantity double")
    places = spark.createDataFrame([(1, "internal"), (2, "internal"), (3, "supplier")], "location_id long, usage string")
    assert {tuple(r) for r in stock.stock_on_hand(quants, places).collect()} == {
        ("location", 1, 1, 10.0, 1.0), ("location", 2, 2, 10.0, 2.0), ("lot", 1, 100, 15.0, 2.0),
        ("product", 1, 10, 15.0, 3.0), ("product", 2, 11, 5.0, 0.0),
        ("location_total", None, 1, 10.0, 1.0), ("location_total", None, 2, 10.0, 2.0)}


def test_purges_reset_beds_and_forget_feed_positions(spark):
    feeds = ["http://emr/feed/patient/recent", "http://emr/atomfeed/encounter/recent", "http://emr/feed/concept/recent"]
    markers = spark.createDataFrame([(f,) for f in feeds], "feed_uri string")
    offsets = spark.createDataFrame([(1,)], "id long")
    person = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "person_id long, id long")
    staff = person.filter("id = 2").select("person_id")
    beds = spark.createDataFrame([(1, "OCCUPIED"), (2, "AVAILABLE"), (3, None)], "bed_id long, status string")
    shared = {"markers": markers, "event_records_offset_marker": offsets}
    emr = purge.purge_emr(shared | {"person": person, "provider": staff, "bed": beds})
    lab = purge.purge_lab(shared | {"person": person, "provider": staff})
    erp = purge.purge_erp(shared | {"res_partner": person, "res_users": staff.toDF("partner_id")})
    assert {r["status"] for r in emr["bed"].collect()} == {"AVAILABLE"} and emr["bed"].count() == 3
    assert {r[0] for r in emr["markers"].collect()} == {feeds[1], feeds[2]}
    for purged in (lab, erp):
        assert {r[0] for r in purged["markers"].collect()} == {feeds[0], feeds[2]}
    assert all(purged["event_records_offset_marker"].isEmpty() for purged in (emr, lab, erp))
    assert {r["id"] for r in emr["person"].collect()} == {1, 2}
    assert {r["id"] for r in lab["person"].collect()} == {2}
    assert {r["id"] for r in erp["res_partner"].collect()} == {1, 2}


def test_each_patient_gets_one_identifier_whatever_the_prefix_source(spark):
    patients = spark.range(500).selectExpr("id % 250 AS patient_id")
    prefixes = spark.createDataFrame([("GAN",), ("SEM",), ("BAM",)], "prefix string")
    rows = regenerate_identifiers(patients, prefixes, "made-up secret").collect()
    assert sorted(r["patient_id"] for r in rows) == list(range(250))
    assert all(r["identifier"][3:] == str(r["patient_id"]) for r in rows)
    assert {r["identifier"][:3] for r in rows} == {"GAN", "SEM", "BAM"}
