"""Carry the EMR crosswalk into the laboratory database (LAB) and mask its staff.

LAB patients match EMR persons by UUID; matching patients take the
substitute identifier, names and demographics of their EMR twin, NULLs
included.  Logins are renamed after their id and everyone's password reset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.operators import mask
from tablecare.operators.link import (
    crosswalk_by_uuid,
    mask_attribute,
    preferred_names,
    rename_linked_logins,
    rename_orphans,
    smallest_per_key,
    update_from,
)
from tablecare.operators.purge import truncate
from tablecare.plans.settings import LAB_ALLOW_LIST, MaskSettings

# LAB tables that masking empties.
LAB_UNUSED_TABLES = ["failed_events"]


def apply_crosswalk_to_patients(patients: DataFrame, crosswalk: DataFrame, columns: dict[str, str],
                                uuid_col: str = "uuid", matched_col: str = "matched") -> DataFrame:
    """Overwrite patient columns from the crosswalk row with ``old_uuid == uuid``.

    ``columns`` maps a patient column to a crosswalk column.  Matching is
    exact; unmatched patients keep their values and get ``matched = false``.
    """
    return update_from(patients, crosswalk_by_uuid(crosswalk), uuid_col, "old_uuid", columns,
                       matched_col=matched_col)


# Flat LAB patient view: patient column -> crosswalk column.
PATIENT_VIEW_COLUMNS = {
    "identifier": "identifier", "first_name": "given_name", "middle_name": "middle_name",
    "last_name": "family_name", "gender": "gender", "birth_date": "birthdate", "death_date": "death_date",
}


def identifiers_by_uuid(person: DataFrame, names: DataFrame, new_ids: DataFrame) -> DataFrame:
    """``(old_uuid, identifier)``: the new identifier of each patient who has a preferred, unvoided name.

    Of several patients with one uuid, the smallest person id counts.
    """
    named = person.select("person_id", "uuid").join(preferred_names(names), "person_id", "left_semi")
    numbered = named.join(new_ids.select(F.col("patient_id").alias("person_id"), "identifier"), "person_id")
    return smallest_per_key(numbered, "uuid", "person_id", ["identifier"]).withColumnRenamed("uuid", "old_uuid")


def propagate_identifier(identity: DataFrame, patient: DataFrame, types: DataFrame,
                         identifiers: DataFrame, identity_type: str = "ST") -> DataFrame:
    """Give identities of the main type the new identifier, through the patient's UUID.

    ``identifiers(old_uuid, identifier)`` has one row per uuid.
    """
    owners = (patient.select(F.col("id").alias("_patient"), F.col("uuid").alias("old_uuid"))
              .join(identifiers.select("old_uuid", "identifier"), "old_uuid")
              .groupBy("_patient").agg(F.min("identifier").alias("_new")))
    keyed = identity.join(owners, F.col("patient_id") == F.col("_patient"), "left")
    return mask_attribute(keyed, types, "identity_type_id", "identity_type", identity_type,
                          {"identity_data": F.col("_new")}, where=F.col("_new").isNotNull(), types_key="id").select(*identity.columns)


def propagate_names(person: DataFrame, patient: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Copy first, middle and last name to LAB persons who are matched patients."""
    names = (patient.select("person_id", "uuid")
             .join(crosswalk_by_uuid(crosswalk).withColumnRenamed("old_uuid", "uuid"), "uuid")
             .select("person_id", "given_name", "middle_name", "family_name"))
    return update_from(person, names, "id", "person_id",
                       {"first_name": "given_name", "middle_name": "middle_name", "last_name": "family_name"})


def propagate_demographics(patient: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Copy gender, birth date and death date, NULLs included."""
    return update_from(patient, crosswalk_by_uuid(crosswalk), "uuid", "old_uuid",
                       {"gender": "gender", "birth_date": "birthdate", "death_date": "death_date"})


def mask_lab_logins(login_user: DataFrame, system_user: DataFrame, password: str) -> tuple[DataFrame, DataFrame]:
    """Rename logins and linked staff profiles, label orphans, reset passwords, copy names.

    Statement order matters: profiles are matched on the original login
    names, orphans on the new ones.
    """
    logins, profiles = rename_linked_logins(login_user, system_user, keep=LAB_ALLOW_LIST)
    if "password" in logins.columns:
        logins = logins.withColumn("password", F.lit(password))
    profiles = rename_orphans(profiles, logins)
    profiles = mask.copy_column(profiles, "login_name", ["first_name", "last_name"])
    return logins, profiles


def mask_lab_addresses(address: DataFrame, parts: DataFrame, part_name: str = "level1") -> DataFrame:
    """Label the non-NULL address values of one part with the person id."""
    label = F.concat(F.lit("address1-"), F.col("person_id").cast("string"))
    return mask_attribute(address, parts, "address_part_id", "part_name", part_name, {"value": label},
                          where=F.col("value").isNotNull(), types_key="id")


def mask_lab_relatives(identity: DataFrame, types: DataFrame) -> DataFrame:
    """Label primary-relative identities with the patient id."""
    label = F.concat(F.lit("PRIMARYRELATIVE-"), F.col("patient_id").cast("string"))
    return mask_attribute(identity, types, "identity_type_id", "identity_type", "PRIMARYRELATIVE",
                          {"identity_data": label}, types_key="id")


def mask_contacts(patient: DataFrame, identity: DataFrame, identity_types: DataFrame, address: DataFrame,
                  address_parts: DataFrame, identifiers: DataFrame) -> dict:
    """Mask hospital numbers, relatives and street lines, and list the patients unknown to the medical records.

    ``identifiers(old_uuid, identifier)`` are the new ones of the
    medical-record copy; a patient it does not have keeps its number, and is
    listed in ``patients_without_twin`` for someone to look at.
    """
    relatives = mask_lab_relatives(identity, identity_types)
    known = identifiers.select(F.col("old_uuid").alias("uuid"))
    return {"lab_identity": propagate_identifier(relatives, patient, identity_types, identifiers),
            "lab_address": mask_lab_addresses(address, address_parts),
            "patients_without_twin": patient.join(known, "uuid", "left_anti").select(*patient.columns)}


def deidentify_lab(lab: dict, crosswalk: DataFrame, settings: MaskSettings) -> dict:
    """Mask a LAB copy with the crosswalk of the same run; tables it lacks are skipped."""
    out = truncate(dict(lab), LAB_UNUSED_TABLES)
    if "person_address" in lab and "address_part" in lab:
        out["person_address"] = mask_lab_addresses(lab["person_address"], lab["address_part"])
    if "patient_identity" in lab and "patient_identity_type" in lab:
        ident = mask_lab_relatives(lab["patient_identity"], lab["patient_identity_type"])
        if "patient" in lab:
            ident = propagate_identifier(ident, lab["patient"], lab["patient_identity_type"], crosswalk_by_uuid(crosswalk))
        out["patient_identity"] = ident
    if "login_user" in lab and "system_user" in lab:
        out["login_user"], out["system_user"] = mask_lab_logins(lab["login_user"], lab["system_user"],
                                                                settings.lab_password)
    if "person" in lab and "patient" in lab:
        out["person"] = propagate_names(lab["person"], lab["patient"], crosswalk)
    if "patient" in lab:
        out["patient"] = propagate_demographics(lab["patient"], crosswalk)
    if "patient_view" in lab:
        out["patient_view"] = apply_crosswalk_to_patients(lab["patient_view"], crosswalk, PATIENT_VIEW_COLUMNS)
    return out
