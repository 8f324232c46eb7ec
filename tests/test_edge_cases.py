"""Hand-built rows for the edge cases of each operator."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tablecare.functions.keyed import draw_whole, keyed_uuid, uniform
from tablecare.operators import mask
from tablecare.operators.aggregate import build_pool
from tablecare.operators.link import rekey_partners, rename_linked_logins, rename_orphans, update_from
from tablecare.operators.load import classify_rows, ensure_attribute, normalise_ranges
from tablecare.operators.numbering import assign_ids, number_by_hash
from tablecare.operators.purge import cascade_closure, delete_values, retain_referenced
from tablecare.operators.ranking import top_groups
from tablecare.plans import emr as emr_plan
from tablecare.plans import erp as erp_plan
from tablecare.plans import purge as purge_plan
from tablecare.plans.settings import MaskSettings
from tablecare.sources.crosswalk_csv import read_crosswalk, write_crosswalk

S = MaskSettings(secret="test-secret", as_of="2027-01-01 00:00:00")
NAME_SCHEMA = ("person_name_id long, person_id long, preferred int, given_name string, middle_name string, "
               "family_name string, voided int")


def test_draws_repeat_and_ignore_partitioning(spark):
    df = spark.range(2000).withColumn("u", uniform("k", "t", F.col("id")))
    a = {r["id"]: r["u"] for r in df.collect()}
    b = {r["id"]: r["u"] for r in df.repartition(7).collect()}
    assert a == b
    assert all(0 <= v < 1 for v in a.values())
    other = {r["id"]: r["u"] for r in spark.range(2000).withColumn("u", uniform("k2", "t", F.col("id"))).collect()}
    assert sum(a[i] == other[i] for i in a) == 0


def test_whole_draws_cover_their_range_only(spark):
    vals = [r[0] for r in spark.range(5000).select(draw_whole("k", "t", F.col("id"), -91, 0)).collect()]
    assert min(vals) == -91 and max(vals) == 0


def test_keyed_uuid_is_version_4_and_distinct(spark):
    rows = [r[0] for r in spark.range(5000).select(keyed_uuid("k", "id", F.col("id"))).collect()]
    assert len(set(rows)) == len(rows)
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pattern.match(u) for u in rows)


def test_pool_merges_case_trims_spaces_keeps_accents(spark):
    # Made-up names for the test.
    names = spark.createDataFrame([
        (1, 1, 1, " Asha ", None, "KUMAR", 0), (2, 2, 1, "asha", "", "Kumar", 1),
        (3, 3, 0, "Ásha", None, None, 0)], NAME_SCHEMA)
    pool = {r["name"]: r["rid"] for r in build_pool(names).collect()}
    assert set(pool) == {"Asha", "", "KUMAR", "Ásha"}
    assert sorted(pool.values()) == [1, 2, 3, 4]


def test_one_drawn_name_in_every_position_of_every_row(spark):
    # Made-up names for the test.
    names = spark.createDataFrame([
        (1, 7, 1, "Ravi", None, "Shah", 0), (2, 7, 0, None, "", "Old", 1), (3, 8, 1, "Mina", "J", "Rao", 0)],
        NAME_SCHEMA)
    out = emr_plan.mask_names(names, S).collect()
    by_person = {}
    for r in out:
        assert r["given_name"] == r["middle_name"] == r["family_name"]
        by_person.setdefault(r["person_id"], set()).add(r["given_name"])
    assert all(len(v) == 1 for v in by_person.values())
    lite = emr_plan.mask_names(names, MaskSettings(secret="x", profile="lite")).collect()
    assert all(len(r["given_name"]) <= 20 for r in lite)


@pytest.mark.parametrize("age_days,limit", [(1824, 30), (1825, 91), (5475, 91), (5476, 182)])
def test_birthdate_shift_stays_within_its_age_band(spark, age_days, limit):
    as_of = dt.date(2027, 1, 1)
    born = as_of - dt.timedelta(days=age_days)
    rows = [(i, born) for i in range(400)]
    df = spark.createDataFrame(rows, "person_id long, birthdate date").withColumn("birthdate_estimated", F.lit(0))
    out = emr_plan.mask_birthdates(df, S).collect()
    shifts = [(born - r["birthdate"]).days for r in out]
    assert min(shifts) >= 0 and max(shifts) <= limit and max(shifts) > limit // 2
    flags = {r["birthdate_estimated"] for r in out}
    assert flags == {0, 1}


def test_death_is_never_before_masked_birth(spark):
    df = spark.createDataFrame(
        [(i, dt.date(2020, 1, 10), dt.datetime(2020, 1, 10, 8, 30)) for i in range(300)]
        + [(999, None, None)],
        "person_id long, birthdate date, death_date timestamp_ntz").withColumn("birthdate_estimated", F.lit(0))
    out = emr_plan.mask_persons(df, S).collect()
    for r in out:
        if r["person_id"] == 999:
            assert r["death_date"] is None and r["birthdate"] is None
        else:
            assert r["death_date"] >= dt.datetime.combine(r["birthdate"], dt.time())
            assert r["death_date"] <= dt.datetime(2020, 1, 10, 8, 30)


def test_logins_allow_list_ignores_case_and_null_logins_are_reset(spark):
    # Made-up accounts and hashes for the test.
    users = spark.createDataFrame(
        [(1, "Admin", "h1", "s1", "q", "a"), (2, None, "h2", "s2", None, None), (3, "nurse.x", "h3", "s3", "q", "a")],
        "user_id long, username string, password string, salt string, secret_question string, secret_answer string")
    out = {r["user_id"]: r for r in emr_plan.mask_users(users, S).collect()}
    assert out[1]["username"] == "Admin" and out[1]["password"] == "h1"
    assert out[2]["username"] is None and out[2]["password"] == S.password
    assert out[3]["username"] == "username-3" and out[3]["secret_question"] is None


def test_redaction_matches_exact_spacing_and_is_idempotent(spark):
    # Made-up payloads for the test.
    rows = [(1, "sale_order", '{"customerId": "ABC1", "x": {"customerId": ""}}'),
            (2, "sale_order", '{"customerId":"ABC2"}'), (3, "Sale_order", '{"customerId": "ABC3"}'),
            (4, None, '{"customerId": "ABC4"}'), (5, "sale_order", '{"other": 1}')]
    df = spark.createDataFrame(rows, "id long, category string, object string")
    once = erp_plan.redact_sale_orders(df)
    twice = erp_plan.redact_sale_orders(once)
    got = {r["id"]: r["object"] for r in once.collect()}
    assert got[1] == '{"customerId": "XXX123456", "x": {"customerId": "XXX123456"}}'
    assert got[2] == rows[1][2] and got[3] == rows[2][2] and got[4] == rows[3][2] and got[5] == rows[4][2]
    assert sorted(once.collect()) == sorted(twice.collect())


def test_first_only_redaction_replaces_one_occurrence(spark):
    df = spark.createDataFrame([(1, '"customerId": "A" "customerId": "B"')], "id long, object string")
    out = mask.redact_field(df, "object", "customerId", "X", first_only=True).first()["object"]
    assert out == '"customerId": "X" "customerId": "B"'


def test_lab_logins_match_on_old_names_orphans_on_new(spark):
    logins = spark.createDataFrame([(10, "admin"), (11, "lab.a"), (12, None), (13, "lab.a")], "id long, login_name string")
    profiles = spark.createDataFrame([(1, "lab.a"), (2, "admin"), (3, "ghost"), (4, None)], "id long, login_name string")
    new_logins, renamed = rename_linked_logins(logins, profiles)
    out = {r["id"]: r["login_name"] for r in rename_orphans(renamed, new_logins).collect()}
    assert out == {1: "user-11", 2: "admin", 3: "userwologin-3", 4: None}


def test_protected_person_kept_when_no_referrer_exists(spark):
    person = spark.createDataFrame([(1,), (2,), (3,)], "person_id long")
    users = spark.createDataFrame([], "person_id long")
    kept = [r[0] for r in retain_referenced(person, "person_id", [(users, "person_id")], protect=(1,)).collect()]
    assert kept == [1]


def test_purge_twice_equals_purge_once(spark):
    person = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "c")], "person_id long, uuid string")
    users = spark.createDataFrame([(2,), (None,)], "person_id long")
    events = spark.createDataFrame([(1, "Patient"), (2, None), (3, "product"), (4, "drug")], "id long, category string")
    once = purge_plan.purge_emr({"person": person, "emr_users": users, "event_records": events})
    twice = purge_plan.purge_emr(once)
    for name in ("person", "event_records"):
        assert sorted(once[name].collect()) == sorted(twice[name].collect())
    assert sorted(r[0] for r in once["person"].collect()) == [1, 2]
    assert sorted(r[0] for r in once["event_records"].collect()) == [2, 3, 4]


def test_value_deletes_keep_nulls(spark):
    df = spark.createDataFrame([(1, "product"), (2, None), (3, "Product")], "id long, category string")
    assert sorted(r[0] for r in delete_values(df, "category", ["product"]).collect()) == [2, 3]


def test_cascade_follows_references_transitively_through_cycles():
    fks = [("b", "a"), ("c", "b"), ("a", "c"), ("d", "x")]
    assert set(cascade_closure(["a"], fks)) == {"a", "b", "c"}


def test_update_from_overwrites_with_nulls_and_skips_null_keys(spark):
    target = spark.createDataFrame([(1, "r1", "old"), (2, None, "keep"), (3, "r3", "stay")],
                                   "id long, ref string, name string")
    source = spark.createDataFrame([("r1", None), ("zz", "x")], "k string, v string")
    out = {r["id"]: (r["name"], r["hit"]) for r in update_from(target, source, "ref", "k", {"name": "v"}, "hit").collect()}
    assert out == {1: (None, True), 2: ("keep", False), 3: ("stay", False)}


def test_partner_rekey_exact_match_two_spaces_smallest_uuid(spark):
    # Made-up identities for the test.
    xw = spark.createDataFrame([
        ("u2", "OLD1", "NEW2", "Bo", None, "Li", dt.date(1990, 1, 1)),
        ("u1", "OLD1", "NEW1", "Al", None, "Ng", dt.date(1980, 1, 1))],
        "uuid string, old_identifier string, identifier string, given_name string, middle_name string, "
        "family_name string, birthdate date")
    partners = spark.createDataFrame([(1, "Real Name", "OLD1", "local", None), (2, "Other", "old1 ", "l2", None)],
                                     "id long, name string, ref string, local_name string, birthdate date")
    out = {r["id"]: r for r in rekey_partners(partners, xw).collect()}
    assert out[1]["ref"] == "NEW1" and out[1]["name"] == "Al  Ng" and out[1]["local_name"] == ""
    assert out[2]["ref"] is None and out[2]["name"] == "Other"


def test_gap_free_ids_follow_order_across_buckets(spark):
    df = spark.range(0, 30000, 3).withColumn("f", F.lit("a.csv")).withColumnRenamed("id", "line_no")
    out = assign_ids(df, [F.col("line_no")], F.floor(F.col("line_no") / 1000), start=41)
    rows = sorted(out.collect(), key=lambda r: r["line_no"])
    assert [r["id"] for r in rows] == list(range(41, 41 + len(rows)))


def test_hash_numbering_is_a_permutation(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"))
    ids = sorted(r["id"] for r in number_by_hash(df, F.col("k")).collect())
    assert ids == list(range(1, 5001))


def test_crosswalk_file_round_trip_keeps_odd_values(spark, tmp_path):
    # Made-up identities for the test, with quotes, commas, a literal \N, empty text and NULLs.
    rows = [("u1", "u1", "A,1", "N1", 'Jo "Jr"', "", None, dt.date(2000, 2, 29), None, "F"),
            ("u2", "u2", "\\N", "N2", "Ana", None, "Sá", None, dt.date(2021, 5, 1), None),
            ("u3", "u3", "B", "N3", "line\nfeed", "carriage\rreturn\r\n", "x" * 20_000, None, None, "")]
    schema = ("uuid string, old_uuid string, old_identifier string, identifier string, given_name string, "
              "middle_name string, family_name string, birthdate date, death_date date, gender string")
    xw = spark.createDataFrame(rows, schema)
    path = write_crosswalk(xw, str(tmp_path / "xw"))
    back = read_crosswalk(spark, path)
    assert sorted(back.collect()) == sorted(xw.collect())
    text = sorted(r[0] for r in spark.read.text(path).collect())
    assert next(t for t in text if "u1" in t).startswith('"u1","u1","A,1","N1","Jo ""Jr""","",\\N,"2000-02-29",\\N,"F"')


def test_crosswalk_reader_refuses_repeated_keys_and_bad_lines(spark, tmp_path):
    good = '"u1","u1","A","N","g","m","f","2000-01-01",\\N,"F"'
    (tmp_path / "dup").mkdir()
    (tmp_path / "dup" / "part.txt").write_text(good + "\n" + good + "\n")
    with pytest.raises(ValueError):
        read_crosswalk(spark, str(tmp_path / "dup"))
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part.txt").write_text('"u1","u1","A"\n')
    with pytest.raises(Exception):
        read_crosswalk(spark, str(tmp_path / "bad"))
    (tmp_path / "date").mkdir()
    (tmp_path / "date" / "part.txt").write_text(good.replace("2000-01-01", "2000-13-45") + "\n")
    with pytest.raises(Exception, match="date"):
        read_crosswalk(spark, str(tmp_path / "date"))


def test_restoring_a_table_from_its_own_target_is_refused(spark, tmp_path):
    from tablecare.sources.tables import read_table, restore_snapshot, write_tables
    target = str(tmp_path / "db")
    write_tables({"a": spark.range(3), "b": spark.range(4)}, target)
    with pytest.raises(ValueError):
        restore_snapshot(spark, {"b": spark.range(1), "a": read_table(spark, target, "a")}, target)
    assert (read_table(spark, target, "a").count(), read_table(spark, target, "b").count()) == (3, 4)


def test_first_line_vendor_skips_lines_without_a_number(spark):
    from tablecare.plans.purchases import purchase_orders
    rows = [(1, None, 5), (1, 2, None), (1, 2, 8), (1, 2, 7), (1, 3, 1), (2, None, 4)]
    lines = spark.createDataFrame(rows, "order_id long, line_no int, vendor long").withColumns(
        {"amount": F.lit(1.0), "state": F.lit("done")})
    assert {r["order_id"]: r["vendor"] for r in purchase_orders(lines).collect()} == {1: 7, 2: None}


def test_purge_reports_failed_and_skipped_databases(spark, data_dir, monkeypatch):
    import os
    from tablecare.queries import purge
    root = os.path.join(data_dir, "sf0.001")

    def broken(tables):
        raise OSError("no connection")
    monkeypatch.setattr(purge.purge_plan, "purge_emr", broken)
    counts, status = purge.purge_databases(spark, root, configured=("emr",))
    assert {r["database"]: r["status"] for r in status.collect()} == {"emr": "failed: OSError", "erp": "skipped"}
    assert all(r["rows_before"] == r["rows_after"] for r in counts.collect())


def test_range_outcomes_and_cleaning(spark):
    tests = spark.createDataFrame([("C1", 5), ("C1", 3), ("C2", 9)], "external_id string, item_id long")
    lines = spark.createDataFrame([
        ("f", 2, "", "M", "", "", "", "", "", ""), ("f", 3, "c1", "M", "", "", "", "", "", ""),
        ("f", 4, "C1", " f", "abc", "", "", "", "", ""), ("f", 5, "C1", "Male", "", " 7 ", "1..5", "", "", ""),
        ("f", 6, "C2", "", " 2 ", "9", "", "", "", "")],
        "source_file string, line_no long, concept_uuid string, gender string, min_age string, max_age string, "
        "normal_low string, normal_high string, valid_low string, valid_high string")
    out = {r["line_no"]: r["outcome"] for r in classify_rows(lines, tests).collect()}
    assert out == {2: "empty key", 3: "unknown key", 4: "failed", 5: "failed", 6: "inserted"}
    clean = normalise_ranges(lines.filter("line_no = 6")).first()
    assert clean["gender"] is None and clean["min_age"] == 2.0 and clean["max_age"] == 9.0 and clean["low_normal"] is None
    spaced = normalise_ranges(lines.filter("line_no = 4")).first()
    assert spaced["gender"] == " "


def test_saleable_attribute_keeps_existing_false_and_needs_the_type(spark):
    keys = spark.createDataFrame([("C1",), ("C1",), ("C2",), ("",), ("ZZ",)], "concept_uuid string")
    known = spark.createDataFrame([("C1",), ("C2",)], "external_id string")
    existing = spark.createDataFrame([("C2", "saleable", "false")], "concept_uuid string, attribute string, value string")
    out = ensure_attribute(keys, known, existing, ["saleable"]).collect()
    assert [(r[0], r[1], r[2]) for r in out] == [("C1", "saleable", "true")]
    with pytest.raises(ValueError):
        ensure_attribute(keys, known, existing, ["other"])


def test_rankings_break_ties_by_key_and_drop_null_groups(spark):
    rows = [(g, 10.0) for g in range(12)] + [(None, 99.0)]
    df = spark.createDataFrame(rows, "g long, amount double")
    out = top_groups(df, {"g": "g"}, {"amount": F.sum("amount")}, "amount", n=10).orderBy("rank").collect()
    assert [r["group_key"] for r in out] == list(range(10))


def test_attribute_mask_survives_repeated_types_and_null_conditions(spark):
    from tablecare.operators.link import mask_attribute
    attrs = spark.createDataFrame(
        [(1, 10, 1, "a"), (2, 11, 1, None), (3, 12, 2, "c"), (4, None, None, "d")],
        "id long, person_id long, type_id long, value string")
    # the "relative" type is listed twice, as a repeated dimension row would be
    types = spark.createDataFrame([(1, "relative"), (1, "relative"), (2, "contact")], "id long, name string")
    out = mask_attribute(attrs, types, "type_id", "name", "relative",
                         {"value": F.concat(F.lit("rel-"), F.col("person_id").cast("string"))},
                         where=F.col("value").isNotNull(), types_key="id")
    got = {r["id"]: r["value"] for r in out.collect()}
    assert out.count() == 4
    assert got == {1: "rel-10", 2: None, 3: "c", 4: "d"}


def test_seeding_twice_adds_nothing_and_unknown_logins_get_no_roles(spark):
    from tablecare.plans.seed import SeedSpec, seed_environment
    person = spark.createDataFrame([(5, "u5")], "person_id long, uuid string")
    users = spark.createDataFrame([(7, 5, "registration")], "user_id long, person_id long, username string")
    spec = SeedSpec(user_roles=(("registration", "Registration"), ("nobody", "Clinician")))
    seeded, report = seed_environment(spark, {"person": person, "emr_users": users}, spec)
    added = {r["table_name"]: r["rows_added"] for r in report.collect()}
    # "registration" exists already, so only the second account is created
    assert added["person"] == 1 and added["emr_users"] == 1 and added["provider"] == 1
    assert [r["person_id"] for r in seeded["person"].filter(F.col("person_id") != 5).collect()] == [6]
    roles = {(r["user_id"], r["role"]) for r in seeded["user_role"].collect()}
    assert roles == {(7, "Registration")}
    assert added["location_tag_map"] == len(spec.location_tags)
    _, again = seed_environment(spark, seeded, spec)
    assert {r["rows_added"] for r in again.collect()} == {0}


def test_stream_publishes_each_event_once_however_late(spark, tmp_path):
    from tablecare.streaming.outbox import redact_outbox_stream
    # made-up outbox events: id 1 is delivered twice, id 2 once, id 3 comes in a later file with an old timestamp
    rows = [(1, "u1", "t", "sale_order", dt.datetime(2026, 1, 1, 10), "/o/1", '{"customerId": "C-9"}', None),
            (1, "u1", "t", "sale_order", dt.datetime(2026, 1, 1, 10), "/o/1", '{"customerId": "C-9"}', None),
            (2, "u2", "t", "patient", dt.datetime(2026, 1, 1, 11), "/p/2", '{"customerId": "C-8"}', None)]
    schema = ("id long, uuid string, title string, category string, timestamp timestamp_ntz, uri string, "
              "object string, tags string")
    src = str(tmp_path / "feed")
    spark.createDataFrame(rows, schema).write.parquet(src)
    q = redact_outbox_stream(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"),
                             spark.read.parquet(src).schema)
    q.awaitTermination()
    late = [(3, "u3", "t", "patient", dt.datetime(2020, 1, 1), "/p/3", "x", None), rows[0]]
    spark.createDataFrame(late, schema).write.mode("append").parquet(src)
    redact_outbox_stream(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"), spark.read.parquet(src).schema).awaitTermination()
    out = {r["id"]: r["object"] for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
    assert out == {1: '{"customerId": "XXX123456"}', 2: '{"customerId": "C-8"}', 3: "x"}


def test_top_customers_without_confirmed_sales_is_empty(spark, data_dir):
    import os
    from tablecare.plans.anonymise import pseudonymous_top_customers
    from tablecare.sources.tables import read_tables
    root = os.path.join(data_dir, "sf0.001")
    t = read_tables(spark, root, ["person", "person_name", "patient_identifier", "res_partner", "sale_report"])
    drafts = t["sale_report"].withColumn("state", F.lit("draft"))
    out = pseudonymous_top_customers(t, t["res_partner"], drafts, S)
    assert out.columns == ["rank", "partner_id", "name", "ref", "orders", "revenue"]
    assert out.count() == 0


def test_materialize_stores_under_the_shared_folder_and_keeps_rows(spark):
    from tablecare.session import materialize
    df = spark.range(100).withColumn("v", F.col("id") % 7)
    stored = materialize(df, "probe")
    def plain(path):
        return re.sub(r"^file:/*", "/", path)
    shared = plain(spark.conf.get("spark.checkpoint.dir")).rstrip("/")
    assert stored.inputFiles() and all(plain(f).startswith(shared + "/") for f in stored.inputFiles())
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, df.collect()))


def test_leak_search_splits_a_very_frequent_identifier(spark, capsys):
    """One made-up identifier in every event does not gather all matches in one task."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k"}
    before = {name: spark.conf.get(name) for name in conf}
    events = spark.range(0, 20000, 1, 8).select(
        "id", F.lit("Visit").alias("title"), F.lit("visit").alias("category"), F.lit("/visit").alias("uri"),
        F.lit("rma000001 saw RMA000001, not RMA0000012 or xRMA000001").alias("object"), F.lit(None).cast("string").alias("tags"))
    identifiers = spark.createDataFrame([(" RMA000001 ",), ("RMA000002",), ("RMA_00003",)], "identifier string")
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        leaks = erp_plan.identity_leaks(events.union(events.limit(50)), identifiers)
        rows = leaks.collect()
        leaks.explain()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) == 20000 and {tuple(r)[1:] for r in rows} == {("object", "RMA000001", "visit", 2)}
    assert "skew=true" in capsys.readouterr().out
