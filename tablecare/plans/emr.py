"""Pseudonymise the medical-record database (EMR) and build the identity crosswalk.

Every person keeps one substitute identity: one drawn name in all name
positions, shifted dates, a new identifier built from a drawn prefix and the
person id.  The output is pseudonymised, not anonymous: person UUIDs and
gender are unchanged, the name pool holds real names and new identifiers
embed the person id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.functions.keyed import draw_whole
from tablecare.operators import mask
from tablecare.operators.aggregate import build_pool
from tablecare.operators.link import build_crosswalk, lookup_scalar
from tablecare.operators.purge import truncate
from tablecare.plans.settings import EMR_ALLOW_LIST, MaskSettings

# EMR tables that masking empties because nothing downstream uses them.
EMR_UNUSED_TABLES = [
    "concept_proposal_tag_map", "concept_proposal", "hl7_in_archive", "hl7_in_error",
    "hl7_in_queue", "user_property", "notification_alert_recipient", "notification_alert",
    "failed_events",
]

# Attribute type names and the type ids used when no type table is given.
ATTRIBUTE_TYPE_IDS = {
    "primaryRelative": 1, "primaryContact": 2, "givenNameLocal": 3,
    "familyNameLocal": 4, "middleNameLocal": 5,
}
LOCAL_NAME_TYPES = ("givenNameLocal", "familyNameLocal", "middleNameLocal")
NAME_COLUMNS = ("given_name", "middle_name", "family_name")
# Settings whose key ends with these suffixes get these values.
CREDENTIAL_SETTINGS = {".username": "admin", ".password": "test"}


def mask_names(person_name: DataFrame, settings: MaskSettings, pool: DataFrame | None = None) -> DataFrame:
    """Write one drawn pool name to every name position of all of a person's rows."""
    pool = pool if pool is not None else build_pool(person_name, NAME_COLUMNS)
    return mask.substitute_names(person_name, NAME_COLUMNS, "person_id", pool, settings.secret,
                                 max_len=settings.name_max_len)


def mask_birthdates(person: DataFrame, settings: MaskSettings) -> DataFrame:
    """Shift birth dates back within their age band and redraw the 'estimated' flag."""
    out = mask.jitter_by_age(person, "birthdate", settings.secret, "birthdate", F.col("person_id"), settings.as_of)
    return mask.random_flag(out, "birthdate_estimated", settings.secret, "estimated", F.col("person_id"))


def mask_death_dates(person: DataFrame, settings: MaskSettings, lo: int = -91, hi: int = 0) -> DataFrame:
    """Shift death dates back 0 to 91 days keeping the time, never before the (masked) birth date."""
    d = draw_whole(settings.secret, "death", F.col("person_id"), lo, hi)
    shifted = mask.shift_days(F.col("death_date"), d, "timestamp")
    birth = F.col("birthdate").cast("timestamp_ntz")
    clamped = F.when(birth.isNotNull() & (shifted < birth), birth).otherwise(shifted)
    return person.withColumn("death_date", clamped)


def mask_persons(person: DataFrame, settings: MaskSettings) -> DataFrame:
    """Birth and death dates masked; every other person column unchanged."""
    return mask_death_dates(mask_birthdates(person, settings), settings)


def mask_users(users: DataFrame, settings: MaskSettings) -> DataFrame:
    """Label logins outside the allow-list and reset their credentials."""
    out = mask.reset_credentials(users, {"password": settings.password, "salt": settings.salt},
                                 clear=("secret_question", "secret_answer"),
                                 login=F.col("username"), keep=EMR_ALLOW_LIST)
    return mask.mask_except(out, "username", "username-", F.col("user_id"), keep=EMR_ALLOW_LIST)


def scrub_settings(props: DataFrame) -> DataFrame:
    """Overwrite stored usernames and passwords in the settings table."""
    return mask.scrub_properties(props, "property", "property_value", CREDENTIAL_SETTINGS)


def default_prefixes(identifiers: DataFrame, main_type: int = 3) -> DataFrame:
    """Distinct upper-cased first three characters of the main identifiers."""
    return (identifiers.filter(F.col("identifier_type") == main_type)
            .select(F.upper(F.substring("identifier", 1, 3)).alias("prefix"))
            .filter(F.col("prefix").isNotNull()).distinct())


def identifier_prefixes(identifiers: DataFrame, settings: MaskSettings):
    """The prefixes new identifiers are drawn from: the configured ones, else those in use."""
    return list(settings.prefixes) if settings.prefixes else default_prefixes(identifiers, settings.main_identifier_type)


def new_identifiers(identifiers: DataFrame, settings: MaskSettings, types: DataFrame | None = None,
                    prefixes=None) -> DataFrame:
    """One fresh preferred identifier per patient, replacing all old ones.

    ``prefixes`` defaults to :func:`identifier_prefixes` of ``identifiers``;
    pass those of the whole table when masking only some patients.
    """
    prefixes = prefixes if prefixes is not None else identifier_prefixes(identifiers, settings)
    id_type = settings.main_identifier_type
    if types is not None and settings.main_identifier_name is not None:
        id_type = lookup_scalar(types, F.col("name") == settings.main_identifier_name, "patient_identifier_type_id")
    return mask.regenerate_identifiers(identifiers, prefixes, settings.secret, id_type=id_type)


def mask_attributes(attrs: DataFrame, settings: MaskSettings, types: DataFrame | None = None) -> DataFrame:
    """Label relatives, draw new contact numbers, drop the local-script names."""
    if types is None:
        rel = F.col("person_attribute_type_id") == ATTRIBUTE_TYPE_IDS["primaryRelative"]
        contact = F.col("person_attribute_type_id") == ATTRIBUTE_TYPE_IDS["primaryContact"]
        local = F.col("person_attribute_type_id").isin([ATTRIBUTE_TYPE_IDS[n] for n in LOCAL_NAME_TYPES])
        out = attrs.filter(~F.coalesce(local, F.lit(False)))
    else:
        named = types.select("person_attribute_type_id", F.col("name").alias("_type_name"))
        out = attrs.join(named, "person_attribute_type_id", "left")
        rel = F.col("_type_name") == "primaryRelative"
        contact = F.col("_type_name") == "primaryContact"
        out = out.filter(~F.coalesce(F.col("_type_name").isin(list(LOCAL_NAME_TYPES)), F.lit(False)))
    out = mask.mask_with_key(out, {"value": "primaryRelative-"}, F.col("person_id"), where=rel)
    out = mask.random_digits(out, "value", settings.secret, "contact", F.col("person_attribute_id"), 10, where=contact)
    return out.select(*attrs.columns)


def emr_crosswalk(masked: dict, original: dict, lite: bool = False) -> DataFrame:
    """The crosswalk from the masked person, identifier and name tables and the original keys.

    Given masked tables read back from storage, this is a few joins over
    scans: the masking itself is not computed again.
    """
    return build_crosswalk(masked["person"], masked["patient_identifier"], masked["person_name"],
                           original["patient_identifier"], original["person"],
                           addresses=original.get("person_address") if lite else None)


def deidentify_emr(emr: dict, settings: MaskSettings, pool: DataFrame | None = None) -> tuple[dict, DataFrame]:
    """Mask an EMR copy; returns the masked tables and the crosswalk.

    ``pool`` is the name pool of ``person_name`` when the caller has it
    already (for example cached for one write).

    Reads (when present) person, person_name, person_address,
    patient_identifier, person_attribute, emr_users or users,
    global_property and the type tables.  Tables it does not know pass
    through; unused tables are emptied.
    """
    out = dict(emr)
    out["person_name"] = mask_names(emr["person_name"], settings, pool)
    out["person"] = mask_persons(emr["person"], settings)
    if "person_address" in emr:
        out["person_address"] = mask.mask_address(emr["person_address"], "person_id", settings.as_of)
    for users in ("emr_users", "users"):
        if users in emr:
            out[users] = mask_users(emr[users], settings)
    if "global_property" in emr:
        out["global_property"] = scrub_settings(emr["global_property"])
    out["patient_identifier"] = new_identifiers(emr["patient_identifier"], settings,
                                                emr.get("patient_identifier_type"))
    if "person_attribute" in emr:
        out["person_attribute"] = mask_attributes(emr["person_attribute"], settings,
                                                  emr.get("person_attribute_type"))
    out = truncate(out, EMR_UNUSED_TABLES)
    return out, emr_crosswalk(out, emr, settings.lite)
