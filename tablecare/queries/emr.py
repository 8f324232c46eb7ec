"""Jobs over the medical-record tables: the masks one by one, the whole EMR
run, the crosswalk, and checks of the identity data it depends on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.operators.aggregate import build_pool, duplicate_keys
from tablecare.operators.link import build_crosswalk
from tablecare.operators.mask import mask_address
from tablecare.plans import emr as emr_plan
from tablecare.queries.common import AS_OF, demo_settings, emr_tables, table
from tablecare.queries.masking_sql import (
    MASKED_PERSON_CTE,
    NAME_POOL_CTE,
    NEW_IDENTIFIERS_CTE,
    PLAIN_CROSSWALK_CTES,
    masked_crosswalk_ctes,
    masked_names_cte,
)
from tablecare.queries.common import sql_draw_whole
from tablecare.session import run_dir
from tablecare.sources.crosswalk_csv import CROSSWALK_COLUMNS, read_crosswalk, write_crosswalk

PERSON_COLUMNS = ["person_id", "uuid", "gender", "birthdate", "birthdate_estimated", "dead", "death_date",
                  "voided", "creator", "date_created", "date_changed"]
NAME_COLUMNS = ["person_name_id", "person_id", "preferred", "given_name", "middle_name", "family_name",
                "voided", "date_created", "uuid"]
ALLOW = "('admin', 'superman', 'superuser')"


def name_pool(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct real name part, numbered: the pool substitute names are drawn from."""
    return build_pool(table(spark, root, "person_name"))


NAME_POOL_SQL = f"WITH {NAME_POOL_CTE} SELECT rid, name FROM pool"


def substituted_names(spark: SparkSession, root: str) -> DataFrame:
    """Every person_name row with one drawn pool name in all three positions."""
    return emr_plan.mask_names(table(spark, root, "person_name"), demo_settings()).select(*NAME_COLUMNS)


SUBSTITUTED_NAMES_SQL = f"WITH {NAME_POOL_CTE}, {masked_names_cte()} SELECT * FROM masked_name"


def lite_names(spark: SparkSession, root: str) -> DataFrame:
    """Lite profile: the drawn names cut to their first 20 characters."""
    return emr_plan.mask_names(table(spark, root, "person_name"), demo_settings("lite")).select(*NAME_COLUMNS)


LITE_NAMES_SQL = f"WITH {NAME_POOL_CTE}, {masked_names_cte(20)} SELECT * FROM masked_name"


def jittered_birthdates(spark: SparkSession, root: str) -> DataFrame:
    """Birth dates moved back within their age band, and a fresh 'estimated' flag."""
    return emr_plan.mask_birthdates(table(spark, root, "person"), demo_settings()).select(
        "person_id", "birthdate", "birthdate_estimated")


JITTERED_BIRTHDATES_SQL = f"WITH {MASKED_PERSON_CTE} SELECT person_id, birthdate, birthdate_estimated FROM masked_person"


def jittered_death_dates(spark: SparkSession, root: str) -> DataFrame:
    """Death dates moved back up to 91 days, never before the masked birth date."""
    return emr_plan.mask_persons(table(spark, root, "person"), demo_settings()).select("person_id", "death_date")


JITTERED_DEATH_DATES_SQL = f"WITH {MASKED_PERSON_CTE} SELECT person_id, death_date FROM masked_person"


def fresh_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """One new preferred identifier per patient: drawn prefix + patient id, new UUID."""
    return emr_plan.new_identifiers(table(spark, root, "patient_identifier"), demo_settings())


FRESH_IDENTIFIERS_SQL = f"WITH {NEW_IDENTIFIERS_CTE} SELECT * FROM new_ids"


def masked_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Address lines labelled with the person id, coordinates cleared, masking time stamped."""
    return mask_address(table(spark, root, "person_address"), "person_id", AS_OF)


MASKED_ADDRESSES_SQL = """
SELECT person_address_id, person_id, preferred,
       'address1-' || CAST(person_id AS VARCHAR) AS address1,
       'address2-' || CAST(person_id AS VARCHAR) AS address2,
       city_village, county_district, state_province, postal_code,
       CAST(NULL AS VARCHAR) AS latitude, CAST(NULL AS VARCHAR) AS longitude, voided,
       TIMESTAMP '2027-01-01 00:00:00' AS date_created, TIMESTAMP '2027-01-01 00:00:00' AS date_voided
FROM person_address"""


def masked_logins(spark: SparkSession, root: str) -> DataFrame:
    """Usernames outside the allow-list replaced with a label built from the user id."""
    return emr_plan.mask_users(table(spark, root, "emr_users"), demo_settings()).select("user_id", "username")


MASKED_LOGINS_SQL = f"""
SELECT user_id,
       CASE WHEN username IS NULL OR lower(username) IN {ALLOW} THEN username
            ELSE 'username-' || CAST(user_id AS VARCHAR) END AS username
FROM emr_users"""


def reset_logins(spark: SparkSession, root: str) -> DataFrame:
    """Passwords and salts set to constants and secret questions cleared outside the allow-list."""
    s = demo_settings()
    from tablecare.operators.mask import reset_credentials
    out = reset_credentials(table(spark, root, "emr_users"), {"password": s.password, "salt": s.salt},
                            clear=("secret_question", "secret_answer"), login=F.col("username"),
                            keep=("admin", "superman", "superuser"))
    return out.select("user_id", "username", "password", "salt", "secret_question", "secret_answer")


RESET_LOGINS_SQL = f"""
SELECT user_id, username,
       CASE WHEN kept THEN password ELSE 'masked-password' END AS password,
       CASE WHEN kept THEN salt ELSE 'masked-salt' END AS salt,
       CASE WHEN kept THEN secret_question END AS secret_question,
       CASE WHEN kept THEN secret_answer END AS secret_answer
FROM (SELECT *, coalesce(lower(username) IN {ALLOW}, false) AS kept FROM emr_users)"""


def masked_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Relatives labelled, contact numbers redrawn, local-script names dropped."""
    return emr_plan.mask_attributes(table(spark, root, "person_attribute"), demo_settings())


MASKED_ATTRIBUTES_SQL = f"""
SELECT person_attribute_id, person_id, person_attribute_type_id,
       CASE WHEN person_attribute_type_id = 1 THEN 'primaryRelative-' || CAST(person_id AS VARCHAR)
            WHEN person_attribute_type_id = 2
                 THEN CAST({sql_draw_whole('contact', 'person_attribute_id', '1000000000', '9999999999')} AS VARCHAR)
            ELSE value END AS value,
       voided, date_created
FROM person_attribute
WHERE person_attribute_type_id NOT IN (3, 4, 5)"""


def masked_emr(spark: SparkSession, root: str, profile: str, further: dict | None = None) -> tuple[dict, DataFrame]:
    """Mask the EMR tables, and ``further`` ones of the copy, and write them all.

    Returns them as read back, with the crosswalk rebuilt from those, so the
    masking is computed once."""
    tables = emr_tables(spark, root) | (further or {})
    from pyspark import StorageLevel
    from tablecare.sources.tables import read_tables, write_tables
    pool = build_pool(tables["person_name"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        masked, _ = emr_plan.deidentify_emr(tables, demo_settings(profile), pool)
        target = run_dir(spark, f"emr-{profile}")
        write_tables(masked, target)
    finally:
        pool.unpersist()
    masked = read_tables(spark, target, list(masked))
    return masked, emr_plan.emr_crosswalk(masked, tables, profile == "lite")


def masked_persons(spark: SparkSession, root: str, further: dict | None = None) -> DataFrame:
    """Full EMR masking of a copy (all tables written); returns the masked person table."""
    masked, _ = masked_emr(spark, root, "full", further)
    return masked["person"].select(*PERSON_COLUMNS)


MASKED_PERSONS_SQL = f"WITH {MASKED_PERSON_CTE} SELECT * FROM masked_person"


def masked_lite_names(spark: SparkSession, root: str, further: dict | None = None) -> DataFrame:
    """Lite EMR masking of a copy (all tables written); returns the masked names."""
    masked, _ = masked_emr(spark, root, "lite", further)
    return masked["person_name"].select(*NAME_COLUMNS)


def masked_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """The crosswalk joining masked persons, new identifiers and masked names to the old keys."""
    tables = emr_tables(spark, root)
    s = demo_settings()
    person = emr_plan.mask_persons(tables["person"], s)
    names = emr_plan.mask_names(tables["person_name"], s)
    ids = emr_plan.new_identifiers(tables["patient_identifier"], s)
    return build_crosswalk(person, ids, names, tables["patient_identifier"], tables["person"])


MASKED_CROSSWALK_SQL = f"WITH {masked_crosswalk_ctes()} SELECT * FROM crosswalk"
LITE_CROSSWALK_SQL = f"WITH {masked_crosswalk_ctes(lite=True)} SELECT * FROM crosswalk"


def plain_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """The crosswalk over unmasked tables: real keys linked to themselves."""
    tables = emr_tables(spark, root)
    return build_crosswalk(tables["person"], tables["patient_identifier"], tables["person_name"],
                           tables["patient_identifier"], tables["person"])


PLAIN_CROSSWALK_SQL = f"WITH {PLAIN_CROSSWALK_CTES} SELECT * FROM crosswalk"


def duplicate_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Identifier values held by more than one row (voided included, exact comparison)."""
    return duplicate_keys(table(spark, root, "patient_identifier"), "identifier", count_distinct="patient_id")


DUPLICATE_IDENTIFIERS_SQL = """
SELECT identifier, count(*) AS n_rows, count(DISTINCT patient_id) AS n_patients
FROM patient_identifier WHERE identifier IS NOT NULL
GROUP BY identifier HAVING count(*) > 1"""


def patients_without_name(spark: SparkSession, root: str) -> DataFrame:
    """Patients with no preferred unvoided name, who cannot enter the crosswalk."""
    ids = table(spark, root, "patient_identifier").select("patient_id").distinct()
    names = (table(spark, root, "person_name").groupBy(F.col("person_id").alias("patient_id"))
             .agg(F.count(F.lit(1)).alias("n_names"),
                  F.max((F.col("preferred") == 1) & (F.col("voided") == 0)).alias("live")))
    joined = ids.join(names, "patient_id", "left")
    return (joined.filter(~F.coalesce(F.col("live"), F.lit(False)))
            .select("patient_id", F.coalesce(F.col("n_names"), F.lit(0)).cast("long").alias("n_names")))


PATIENTS_WITHOUT_NAME_SQL = """
SELECT p.patient_id, count(n.person_name_id) AS n_names
FROM (SELECT DISTINCT patient_id FROM patient_identifier) p
LEFT JOIN person_name n ON n.person_id = p.patient_id
GROUP BY p.patient_id
HAVING coalesce(sum(CASE WHEN n.preferred = 1 AND n.voided = 0 THEN 1 ELSE 0 END), 0) = 0"""


def crosswalk_file_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write the (unmasked) crosswalk as the CSV exchange file; return its lines as read back."""
    path = write_crosswalk(plain_crosswalk(spark, root), run_dir(spark, "crosswalk-csv"))
    return spark.read.text(path).withColumnRenamed("value", "line")


def _csv_field(c: str) -> str:
    v = f"strftime({c}, '%Y-%m-%d')" if c in ("birthdate", "death_date") else c
    return f"CASE WHEN {c} IS NULL THEN '\\N' ELSE '\"' || replace({v}, '\"', '\"\"') || '\"' END"


CROSSWALK_LINES_SQL = (f"WITH {PLAIN_CROSSWALK_CTES} SELECT "
                       + " || ',' || ".join(_csv_field(c) for c in CROSSWALK_COLUMNS)
                       + " AS line FROM crosswalk")


def crosswalk_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the crosswalk file and load it back through the checked reader."""
    path = write_crosswalk(plain_crosswalk(spark, root), run_dir(spark, "crosswalk-csv"))
    return read_crosswalk(spark, path)


def seeded_environment(spark: SparkSession, root: str) -> DataFrame:
    """Seed starter accounts, visit types, roles, a tagged location and grants; report rows added."""
    from tablecare.plans.seed import seed_environment
    emr = {"person": table(spark, root, "person"), "emr_users": table(spark, root, "emr_users")}
    seeded, report = seed_environment(spark, emr)
    from tablecare.sources.tables import write_tables
    write_tables(seeded, run_dir(spark, "seed"))
    return report
