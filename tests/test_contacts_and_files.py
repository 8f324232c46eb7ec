"""Laboratory contacts, range files and references on small hand-built tables."""

from tablecare.operators.references import Reference, orphaned_keys
from tablecare.plans import lab as lab_plan
from tablecare.plans.risk import small_groups
from tablecare.sources.delimited import read_ranges


def test_lab_numbers_follow_the_twin_and_no_row_is_lost_or_repeated(spark):
    person = spark.createDataFrame([(7, "u1"), (3, "u1"), (9, "u2"), (5, "U3")], "person_id long, uuid string")
    names = spark.createDataFrame([(i, p, 1, 0, "A", None, "B") for i, p in enumerate([7, 7, 3, 5])],
                                  "person_name_id long, person_id long, preferred int, voided int, "
                                  "given_name string, middle_name string, family_name string")
    new_ids = spark.createDataFrame([(p, f"NEW{p}") for p in (3, 5, 7, 9)], "patient_id long, identifier string")
    patient = spark.createDataFrame([(1, "u1"), (2, "u2"), (3, "u3"), (4, None)], "id long, uuid string")
    identity = spark.createDataFrame([(10, 1, 1, "old"), (11, 1, 1, None), (12, 2, 1, "old"), (13, 3, 1, "old"), (14, 4, 1, "old"),
                                      (15, 99, 2, None), (16, 1, 3, "farmer")],
                                     "id long, patient_id long, identity_type_id long, identity_data string")
    types = spark.createDataFrame([(1, "ST"), (1, "ST"), (2, "PRIMARYRELATIVE")], "id long, identity_type string")
    address = spark.createDataFrame([(1, 7, 1, ""), (2, 7, 1, None), (3, 7, 2, "Pune")], "id long, person_id long, address_part_id long, value string")
    parts = spark.createDataFrame([(1, "level1"), (2, "level2")], "id long, part_name string")
    out = lab_plan.mask_contacts(patient, identity, types, address, parts, lab_plan.identifiers_by_uuid(person, names, new_ids))
    assert sorted((r["id"], r["identity_data"]) for r in out["lab_identity"].collect()) == [
        (10, "NEW3"), (11, "NEW3"), (12, "old"), (13, "old"), (14, "old"), (15, "PRIMARYRELATIVE-99"), (16, "farmer")]
    assert sorted((r["id"], r["value"]) for r in out["lab_address"].collect()) == [(1, "address1-7"), (2, None), (3, "Pune")]
    assert sorted(r["id"] for r in out["patients_without_twin"].collect()) == [2, 3, 4]


def test_range_files_keep_order_spaces_quotes_and_line_breaks(spark, tmp_path):
    head = "concept_uuid,gender,min_age,max_age,normal_low,normal_high,valid_low,valid_high\n"
    (tmp_path / "a.csv").write_text(head + 'u1, M ,1,2,3,4,5,6\n"x,""y""\nz",,,,,,,\nu3,F,,,,,,9')
    (tmp_path / "b.csv").write_text(head + "u4,F,,,,,,\n")
    (tmp_path / "empty.csv").write_text(head)
    got = sorted((r["source_file"], r["line_no"], r["concept_uuid"], r["gender"], r["valid_high"]) for r in read_ranges(spark, str(tmp_path)).collect())
    assert got == [("a.csv", 2, "u1", " M ", "6"), ("a.csv", 3, 'x,"y"\nz', None, None), ("a.csv", 4, "u3", "F", "9"), ("b.csv", 2, "u4", "F", None)]


def test_orphans_are_counted_per_key_and_null_is_none(spark):
    tables = {"child": spark.createDataFrame([(1,), (2,), (2,), (None,)], "parent_id long"),
              "parent": spark.createDataFrame([(1,), (1,)], "id long")}
    refs = [Reference("child", "parent_id", "parent", "id")]
    assert [tuple(r) for r in orphaned_keys(tables, refs).collect()] == [("child", "parent_id", 2, 2)]
    whole = tables | {"parent": spark.createDataFrame([(1,), (2,)], "id long")}
    assert orphaned_keys(whole, refs).collect() == []


def test_small_groups_ignore_case_and_padding(spark):
    person = spark.createDataFrame([(1, "M"), (2, " m "), (3, "F"), (4, ""), (5, None), (6, "F")], "person_id long, gender string")
    ids = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 5)], "patient_id long")
    place = "person_address_id long, person_id long, preferred int, voided int, city_village string, county_district string, state_province string, postal_code string"
    addresses = spark.createDataFrame([(1, 1, 1, 0, "Pune ", None, "", "1"), (2, 2, 1, 0, "PUNE", "", None, "1"), (3, 3, 1, 1, "Pune", None, None, "1"),
                                       (4, 1, 1, 0, "Goa", None, None, "1")], place)
    got = {tuple(r) for r in small_groups(person, ids, addresses, k=3).collect()}
    assert got == {("m", "pune", None, None, "1", 2), ("f", None, None, None, None, 1), (None, None, None, None, None, 2)}
    assert {r["patients"] for r in small_groups(person, ids, addresses, k=2).collect()} == {1}
