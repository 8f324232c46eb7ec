"""Steps of masking and importing that only hand-built rows show."""

import datetime as dt

from pyspark.sql import functions as F

from tablecare.operators.mask import root_key_of, shift_related_dates
from tablecare.plans.anonymise import label_unmatched_lab_names, unmatched_lab_patients
from tablecare.plans.emr import new_identifiers
from tablecare.plans.imports import REGISTRATION_COLUMNS, import_patients
from tablecare.plans.lab import PATIENT_VIEW_COLUMNS, deidentify_lab
from tablecare.plans.settings import MaskSettings
from tablecare.sources.delimited import read_keys


def lab_copy(spark):
    """Made-up patients: one known to the medical records, two not, one of whom shares a person with a known one."""
    patient = spark.createDataFrame([(1, 11, "known"), (2, 12, "strange"), (3, 13, None), (4, 11, "other")], "id long, person_id long, uuid string").withColumns(
        {c: F.lit(None).cast("string") for c in ("gender", "birth_date", "death_date")})
    person = spark.createDataFrame([(i, f"First{i}", None, f"Last{i}") for i in (11, 12, 13, 14)], "id long, first_name string, middle_name string, last_name string")
    view = patient.join(person.withColumnRenamed("id", "person_id"), "person_id").withColumn("identifier", F.lit("X1"))
    crosswalk = spark.createDataFrame([("known", "O1", "N1", "Una", "Una", "Una", None, None, None)],
                                      "old_uuid string, old_identifier string, identifier string, given_name string, middle_name string, family_name string, "
                                      "gender string, birthdate string, death_date string")
    return {"patient": patient, "person": person, "patient_view": view.select("id", "uuid", *PATIENT_VIEW_COLUMNS)}, crosswalk


def test_patients_unknown_to_the_medical_records_lose_their_names(spark):
    lab, crosswalk = lab_copy(spark)
    for tables in (lab, {n: lab[n] for n in ("patient", "person")}, {"patient_view": lab["patient_view"]}):
        masked = label_unmatched_lab_names(deidentify_lab(tables, crosswalk, MaskSettings("s")), tables, crosswalk)
        assert {r["id"] for r in unmatched_lab_patients(tables, crosswalk).collect()} == {2, 3, 4}
        if "person" in tables:
            names = {r["id"]: (r["first_name"], r["middle_name"], r["last_name"]) for r in masked["person"].collect()}
            label = lambda i: (f"first_name-{i}", f"middle_name-{i}", f"last_name-{i}")
            assert names == {11: ("Una",) * 3, 12: label(12), 13: label(13), 14: ("First14", None, "Last14")}
        if "patient_view" in tables:
            assert {r["id"]: r["first_name"] for r in masked["patient_view"].collect()} == {1: "Una", 2: "first_name-2", 3: "first_name-3", 4: "first_name-4"}


def test_import_rejects_bad_ages_and_takes_the_rest(spark):
    ages = ["34", " 7 ", "", None, "about 30", "-1", "999", "3.5", "99999999999"]
    rows = [(i, f"R{i}", "A", "", "B", "F", age, "D", "S") for i, age in enumerate(ages)] + [(90, "R4", "A", "", "B", "F", "30", "D", "S"), (91, "", *"AABF", "1", "D", "S")]
    columns = ["line_no", *REGISTRATION_COLUMNS]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` {'long' if c == 'line_no' else 'string'}" for c in columns))
    done = import_patients(df, "2027-01-01")
    born = {r["identifier"]: r["birthdate"] for r in done.patients.collect()}
    assert born == {"R0": dt.date(1993, 1, 1), "R1": dt.date(2020, 1, 1), "R2": None, "R3": None, "R4": dt.date(1997, 1, 1)}
    reasons = {r["line_no"]: r["reason"] for r in done.rejected.collect()}
    assert reasons == {i: "age is not a number of years" for i in range(4, 9)} | {91: "empty registration number"}


def test_dates_shift_along_any_number_of_references(spark):
    day = dt.datetime(2020, 5, 1, 8)
    visits = spark.createDataFrame([(i, day, None if i % 2 else day + dt.timedelta(2)) for i in range(1, 30)], "visit_id long, start timestamp_ntz, stop timestamp_ntz")
    encounters = spark.createDataFrame([(100 + i, i) for i in range(1, 30)] + [(101, 1), (None, 2)], "encounter_id long, visit long")
    groups = spark.createDataFrame([(200 + i, 100 + i) for i in range(1, 30)], "group_id long, encounter long")
    notes = spark.createDataFrame([(200 + i, day + dt.timedelta(hours=i)) for i in range(1, 30)] + [(None, day), (999, day)], "in_group long, noted timestamp_ntz")
    placed = root_key_of(notes, [("in_group", groups, "group_id"), ("encounter", encounters, "encounter_id"), ("visit", visits, "visit_id")], "visit_id")
    assert placed.count() == notes.count() and placed.columns == [*notes.columns, "visit_id"]
    moved, (moved_notes,) = shift_related_dates(visits, "visit_id", ["start", "stop"], [(placed, "visit_id", ["noted"])], "s")
    offsets = {r["visit_id"]: r["offset_days"] for r in moved.collect()}
    assert len(set(offsets.values())) > 10
    assert all(r["stop"] is None or r["stop"] - r["start"] == dt.timedelta(2) for r in moved.collect())
    assert all(r["noted"] == day + dt.timedelta(days=offsets[r["visit_id"]], hours=r["visit_id"]) for r in moved_notes.filter("visit_id IS NOT NULL").collect())


def test_new_identifiers_take_the_type_of_that_name(spark):
    held = spark.createDataFrame([(1, "ABC1", 3)], "patient_id long, identifier string, identifier_type long")
    types = spark.createDataFrame([(3, "Old"), (8, "Main")], "patient_identifier_type_id long, name string")
    of = lambda settings: new_identifiers(held, settings, types).first()["identifier_type"]
    assert (of(MaskSettings("s", main_identifier_name="Main")), of(MaskSettings("s"))) == (8, 3)


def test_keys_are_read_from_the_first_column(spark, tmp_path):
    (tmp_path / "keys.csv").write_text("uuid,name\na-1,One\n\"b,2\",Two\n")
    assert [r["key"] for r in read_keys(spark, str(tmp_path / "keys.csv")).collect()] == ["a-1", "b,2"]
