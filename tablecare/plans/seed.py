"""Seed a fresh medical-record database with starter rows, skipping what exists.

Accounts (person, preferred name, provider and user sharing a new person
id), visit types, roles, a location linked to tags found by name, and
grants.  UUIDs are keyed by the natural key, so a second run adds nothing
and a rerun after a failure gives the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.functions.keyed import keyed_uuid
from tablecare.operators.load import append_rows, seed_rows
from tablecare.operators.numbering import assign_ids, next_id


@dataclass(frozen=True)
class SeedSpec:
    """What to create.  Every field is a list of plain tuples."""

    accounts: tuple = (("registration", "Front", "Desk", "F"), ("lab.clerk", "Lab", "Clerk", "M"))
    visit_types: tuple = (("OPD", "Out-patient visit"), ("IPD", "In-patient visit"), ("EMERGENCY", "Emergency visit"))
    roles: tuple = (("Registration", "Registers patients"), ("Clinician", "Records clinical data"),
                    ("Lab Technician", "Enters lab results"), ("Billing", "Raises invoices"))
    location: tuple = ("General Ward", "Main hospital ward")
    location_tags: tuple = ("Login Location", "Visit Location", "Operation Theater")
    user_roles: tuple = (("registration", "Registration"), ("lab.clerk", "Lab Technician"))
    role_privileges: tuple = (("Registration", "Add Patients"), ("Registration", "View Patients"),
                              ("Clinician", "View Patients"), ("Lab Technician", "View Results"))
    secret: str = "seed"
    as_of: str = "2027-01-01 00:00:00"


def _frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


SCHEMAS = {
    "person_name": "person_name_id long, person_id long, preferred int, given_name string, middle_name string, "
                   "family_name string, voided int, date_created timestamp_ntz, uuid string",
    "provider": "provider_id long, person_id long, identifier string, uuid string",
    "visit_type": "visit_type_id long, name string, description string, uuid string",
    "role": "role string, description string, uuid string",
    "location": "location_id long, name string, description string, uuid string",
    "location_tag": "location_tag_id long, name string, description string",
    "location_tag_map": "location_id long, location_tag_id long",
    "user_role": "user_id long, role string",
    "role_privilege": "role string, privilege string",
}


def seed_accounts(spark: SparkSession, tables: dict, accounts, users_key: str, secret: str, as_of: str) -> dict:
    """New person, preferred name, provider and user rows for logins not yet present.

    ``accounts`` holds ``(username, given_name, family_name, gender)``.  The
    rows of one account share a new person id; ids continue from each
    table's largest.  Returns the added rows per table.
    """
    person, users = tables["person"], tables[users_key]
    stamp = F.lit(as_of).cast("timestamp_ntz")
    added = {}
    wanted = _frame(spark, accounts, "username string, given_name string, family_name string, gender string")
    new = wanted.join(users.select("username").filter(F.col("username").isNotNull()), "username", "left_anti")
    new = assign_ids(new, [F.col("username")], F.lit(0), next_id(person, "person_id"), id_col="person_id")
    new = assign_ids(new, [F.col("username")], F.lit(0), next_id(users, "user_id"), id_col="user_id")
    new = new.persist()
    added["person"] = new.select(
        "person_id", keyed_uuid(secret, "person", F.col("username")).alias("uuid"), "gender",
        F.lit(None).cast("date").alias("birthdate"), F.lit(0).alias("birthdate_estimated"), F.lit(0).alias("dead"),
        F.lit(None).cast("timestamp_ntz").alias("death_date"), F.lit(0).alias("voided"),
        F.lit(1).cast("long").alias("creator"), stamp.alias("date_created"),
        F.lit(None).cast("timestamp_ntz").alias("date_changed"))
    added["person_name"] = assign_ids(
        new.select("person_id", F.lit(1).alias("preferred"), "given_name", F.lit(None).cast("string").alias("middle_name"),
                   "family_name", F.lit(0).alias("voided"), stamp.alias("date_created"),
                   keyed_uuid(secret, "name", F.col("username")).alias("uuid")),
        [F.col("person_id")], F.lit(0), next_id(tables["person_name"], "person_name_id"), id_col="person_name_id")
    added["provider"] = assign_ids(
        new.select("person_id", F.col("username").alias("identifier"),
                   keyed_uuid(secret, "provider", F.col("username")).alias("uuid")),
        [F.col("person_id")], F.lit(0), next_id(tables["provider"], "provider_id"), id_col="provider_id")
    added[users_key] = new.select("user_id", "person_id", F.col("username").alias("system_id"), "username",
                                  F.lit(0).alias("retired"), stamp.alias("date_created"))
    return added


def seed_locations(spark: SparkSession, tables: dict, location, tags, secret: str) -> dict:
    """A location ``(name, description)`` and its links to the named tags, each added if missing.

    Tags not yet present are created first, so every named tag is linked.
    Returns the added rows of location, location_tag and location_tag_map.
    """
    added = {}
    loc = _frame(spark, [location], "name string, description string")
    loc_new = seed_rows(tables["location"], loc, "name", secret, "location")
    added["location"] = assign_ids(loc_new, [F.col("name")], F.lit(0), next_id(tables["location"], "location_id"),
                                   id_col="location_id")
    tag_names = _frame(spark, [(t,) for t in tags], "name string")
    tag_new = tag_names.join(tables["location_tag"].select("name"), "name", "left_anti")
    added["location_tag"] = assign_ids(tag_new.withColumn("description", F.col("name")), [F.col("name")], F.lit(0),
                                       next_id(tables["location_tag"], "location_tag_id"), id_col="location_tag_id")
    all_tags = append_rows(tables["location_tag"], added["location_tag"])
    all_locs = append_rows(tables["location"], added["location"])
    wanted_tags = all_tags.join(tag_names, "name", "left_semi").select(
        "location_tag_id", F.lit(location[0]).alias("name"))
    links = all_locs.filter(F.col("name") == location[0]).select("location_id", "name").join(
        wanted_tags, "name").select("location_id", "location_tag_id")
    added["location_tag_map"] = links.join(tables["location_tag_map"], ["location_id", "location_tag_id"], "left_anti")
    return added


def grant(spark: SparkSession, tables: dict, user_roles, role_privileges, users: DataFrame) -> dict:
    """Roles for users found by login, and privileges for roles, each added once.

    ``users`` holds every ``(user_id, username)``, new accounts included;
    a login that matches no user grants nothing.
    """
    found = _frame(spark, user_roles, "username string, role string").join(users, "username")
    return {
        "user_role": found.select("user_id", "role").join(tables["user_role"], ["user_id", "role"], "left_anti"),
        "role_privilege": _frame(spark, role_privileges, "role string, privilege string").join(
            tables["role_privilege"], ["role", "privilege"], "left_anti"),
    }


def seed_environment(spark: SparkSession, emr: dict, spec: SeedSpec = SeedSpec()) -> tuple[dict, DataFrame]:
    """Return the seeded tables and ``(table_name, rows_before, rows_added)`` per table."""
    tables = {name: emr.get(name, _empty(spark, schema)) for name, schema in SCHEMAS.items()}
    tables.update({k: v for k, v in emr.items()})
    users_key = "emr_users" if "emr_users" in tables else "users"
    added = seed_accounts(spark, tables, spec.accounts, users_key, spec.secret, spec.as_of)

    vt = _frame(spark, spec.visit_types, "name string, description string")
    vt_new = seed_rows(tables["visit_type"], vt, "name", spec.secret, "visit_type")
    added["visit_type"] = assign_ids(vt_new.drop("visit_type_id") if "visit_type_id" in vt_new.columns else vt_new,
                                     [F.col("name")], F.lit(0), next_id(tables["visit_type"], "visit_type_id"),
                                     id_col="visit_type_id")
    added["role"] = seed_rows(tables["role"], _frame(spark, spec.roles, "role string, description string"),
                              "role", spec.secret, "role")
    added.update(seed_locations(spark, tables, spec.location, spec.location_tags, spec.secret))

    all_users = append_rows(tables[users_key].select("user_id", "username"),
                            added[users_key].select("user_id", "username"))
    added.update(grant(spark, tables, spec.user_roles, spec.role_privileges, all_users))

    seeded = dict(tables)
    for name, rows in added.items():
        seeded[name] = append_rows(tables[name], rows)
    report = None
    for name, rows in added.items():
        part = spark.range(1).select(
            F.lit(name).alias("table_name"),
            tables[name].select(F.count(F.lit(1))).scalar().alias("rows_before"),
            rows.select(F.count(F.lit(1))).scalar().alias("rows_added"))
        report = part if report is None else report.unionByName(part)
    return seeded, report
