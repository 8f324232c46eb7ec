"""Masked copies brought up to date: known patients keep their identity, new ones get one."""

import datetime as dt

from tablecare.plans.anonymise import anonymise
from tablecare.plans.settings import MaskSettings

DAY = dt.datetime(2020, 1, 1)


def databases(spark, people, identifiers):
    """Made-up patients ``(id, birth, death)`` with the identifiers ``(id, value)``; one billing partner each."""
    ids = [p[0] for p in people]
    emr = {
        "person": spark.createDataFrame(
            [(i, f"u{i}", "F", birth, 0, death) for i, birth, death in people],
            "person_id long, uuid string, gender string, birthdate date, birthdate_estimated int, death_date timestamp_ntz"),
        "person_name": spark.createDataFrame(
            [(i, i, 1, 0, f"Given{i}", None, f"Family{i}") for i in ids],
            "person_name_id long, person_id long, preferred int, voided int, given_name string, middle_name string, family_name string"),
        "patient_identifier": spark.createDataFrame(
            [(i, value, 3) for i, value in identifiers], "patient_id long, identifier string, identifier_type long"),
    }
    partner = spark.createDataFrame(
        [(i, f"Given{i}  Family{i}", value, None, None, [], None, None) for i, value in identifiers],
        "id long, name string, ref string, local_name string, birthdate date, user_ids array<long>, image_medium binary, image_small binary")
    return emr, {}, {"res_partner": partner}


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_known_patients_keep_their_identity_and_new_ones_are_reported(spark, tmp_path):
    born = dt.date(2008, 9, 1)
    people = [(i, born, None) for i in range(1, 31)]
    numbers = [(i, f"ABC{i}") for i in range(1, 31)]
    before = anonymise(*databases(spark, people, numbers), MaskSettings("s", as_of="2022-01-01 00:00:00")).crosswalk.cache()
    # Since then one patient died, one got a second number, and twenty came, with new names and prefixes.
    people = [(1, born, DAY)] + people[1:] + [(i, born, DAY) for i in range(31, 51)]
    numbers = numbers + [(2, "OLD2")] + [(i, f"XYZ{i}") for i in range(31, 51)]
    today, settings = databases(spark, people, numbers), MaskSettings("s", as_of="2027-01-01 00:00:00")
    done = anonymise(*today, settings, target=str(tmp_path / "today"), earlier=before)

    refreshed, fresh = rows(done.crosswalk), rows(anonymise(*today, settings).crosswalk)
    known = {r[0]: r for r in rows(before)}
    assert [r for r in refreshed if r[0] in known and r[2] != "OLD2"] == rows(before)
    second = next(r for r in refreshed if r[2] == "OLD2")
    assert second[3:] == known["u2"][3:]
    assert [r for r in refreshed if r[0] not in known] == [r for r in fresh if r[0] not in known]
    assert refreshed != fresh
    assert {r["old_uuid"] for r in done.new_patients.collect()} == {f"u{i}" for i in range(31, 51)}
    names = {r["ref"]: r["name"] for r in done.erp["res_partner"].collect()}
    assert all(names[r[3]] == " ".join(r[4:7]) for r in refreshed)

    again = anonymise(*today, settings, earlier=done.crosswalk)
    assert rows(again.crosswalk) == refreshed and again.new_patients.isEmpty()


def test_an_empty_earlier_crosswalk_gives_a_first_run(spark):
    copies = databases(spark, [(1, None, None), (2, dt.date(1990, 1, 1), DAY)], [(1, "ABC1"), (2, None)])
    first = anonymise(*copies, MaskSettings("s"))
    done = anonymise(*copies, MaskSettings("s"), earlier=first.crosswalk.limit(0))
    assert rows(done.crosswalk) == rows(first.crosswalk) and done.new_patients.count() == 1
