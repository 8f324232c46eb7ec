"""Import registration and encounter files into the medical-record tables.

A registration row becomes person, name, identifier and address rows; the
age in years becomes an estimated birth date.  Encounters are loaded after
patients and rejected when their patient identifier is unknown.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.functions.keyed import keyed_uuid
from tablecare.operators.numbering import assign_ids, next_id

REGISTRATION_COLUMNS = ["Registration Number", "First Name", "Middle Name", "Last Name", "Gender", "Age",
                        "Address.District", "Address.State"]
IMPORTED_COLUMNS = ["identifier", "given_name", "middle_name", "family_name", "gender", "birthdate",
                    "birthdate_estimated", "county_district", "state_province"]
OLDEST = 150
ROWS_PER_BUCKET = 1 << 16


def _c(name: str):
    return F.col(f"`{name}`")


@dataclass
class PatientImport:
    """The accepted rows (one per registration number), the table rows to add, and the rejects."""

    patients: DataFrame
    person: DataFrame
    person_name: DataFrame
    patient_identifier: DataFrame
    person_address: DataFrame
    rejected: DataFrame


def import_patients(rows: DataFrame, as_of: str, existing_person: DataFrame | None = None,
                    existing: dict[str, DataFrame] | None = None, identifier_type: int = 3, secret: str = "import", order_col: str = "line_no") -> PatientImport:
    """Split registration rows into EMR rows.

    Rows with an empty registration number, and rows whose age is neither
    empty nor a whole number up to ``OLDEST``, are rejected with a ``reason``.  A
    number repeated in the file is imported once, from its first accepted row (``order_col``).  New
    person ids continue from the current maximum, gap-free in file order, and
    so do the keys of the tables given in ``existing``.
    """
    number = _c("Registration Number")
    written_age = F.trim(F.col("Age").cast("string"))
    years = F.when(written_age.rlike("^[0-9]{1,3}$"), written_age.cast("int"))
    reason = (F.when(number.isNull() | (number == ""), F.lit("empty registration number"))
              .when((written_age != "") & ~F.coalesce(years <= OLDEST, F.lit(False)), F.lit("age is not a number of years")))
    rejected = rows.withColumn("reason", reason).filter("reason IS NOT NULL")
    firsts = (rows.filter(reason.isNull()).withColumn("Age", years).groupBy(number.alias("identifier"))
              .agg(F.min(F.struct(F.col(order_col), *[_c(c) for c in REGISTRATION_COLUMNS[1:]])).alias("r"))
              .select("identifier", F.col(f"r.{order_col}").alias(order_col),
                      *[F.col("r").getField(c).alias(c) for c in REGISTRATION_COLUMNS[1:]]))
    as_of_date = F.lit(as_of).cast("date")
    age = F.col("Age")
    middle = F.col("Middle Name")
    patients = firsts.select(
        "identifier", order_col,
        F.col("First Name").alias("given_name"),
        F.when(middle == "", F.lit(None).cast("string")).otherwise(middle).alias("middle_name"),
        F.col("Last Name").alias("family_name"),
        F.col("Gender").alias("gender"),
        F.add_months(as_of_date, -12 * age).alias("birthdate"),
        F.when(age.isNull(), F.lit(0)).otherwise(F.lit(1)).alias("birthdate_estimated"),
        F.col("`Address.District`").alias("county_district"),
        F.col("`Address.State`").alias("state_province"))
    start = next_id(existing_person, "person_id") if existing_person is not None else F.lit(1)

    def own_id(name: str) -> Column:
        """The primary key of a new row of table ``name``, going on from its largest."""
        first = next_id(existing[name], f"{name}_id") if existing and name in existing else F.lit(1)
        return (F.col("person_id") - start + first).cast("long").alias(f"{name}_id")

    bucket = F.floor(F.col(order_col) / F.lit(ROWS_PER_BUCKET))
    numbered = assign_ids(patients, [F.col(order_col), F.col("identifier")], bucket, start, id_col="person_id")
    stamp = F.lit(as_of).cast("timestamp_ntz")
    person = numbered.select("person_id", keyed_uuid(secret, "person", F.col("identifier")).alias("uuid"), "gender",
                             "birthdate", "birthdate_estimated", F.lit(0).alias("dead"),
                             F.lit(None).cast("timestamp_ntz").alias("death_date"), F.lit(0).alias("voided"),
                             F.lit(1).cast("long").alias("creator"), stamp.alias("date_created"),
                             F.lit(None).cast("timestamp_ntz").alias("date_changed"))
    person_name = numbered.select(own_id("person_name"), "person_id", F.lit(1).alias("preferred"), "given_name", "middle_name",
                                  "family_name", F.lit(0).alias("voided"), stamp.alias("date_created"),
                                  keyed_uuid(secret, "name", F.col("identifier")).alias("uuid"))
    identifiers = numbered.select(own_id("patient_identifier"), F.col("person_id").alias("patient_id"), "identifier",
                                  F.lit(identifier_type).cast("long").alias("identifier_type"),
                                  F.lit(1).alias("preferred"), F.lit(1).cast("long").alias("location_id"),
                                  F.lit(1).cast("long").alias("creator"), stamp.alias("date_created"),
                                  F.lit(0).alias("voided"),
                                  keyed_uuid(secret, "identifier", F.col("identifier")).alias("uuid"))
    address = numbered.select(own_id("person_address"), "person_id", F.lit(1).alias("preferred"), F.lit(0).alias("voided"),
                              "county_district", "state_province", stamp.alias("date_created"))
    return PatientImport(patients.select(*IMPORTED_COLUMNS), person, person_name, identifiers, address, rejected)


def import_encounters(rows: DataFrame, known: DataFrame, location_id: int) -> DataFrame:
    """Encounter rows with their patient and location, and an outcome each.

    ``known`` maps ``identifier`` to ``patient_id``.  An identifier held by one
    patient is imported; by none, rejected as unknown; by several, rejected
    as ambiguous rather than guessed.
    """
    owners = (known.filter(F.col("identifier").isNotNull()).groupBy("identifier")
              .agg(F.min("patient_id").alias("patient_id"), F.count_distinct("patient_id").alias("_owners")))
    joined = rows.join(owners, "identifier", "left")
    outcome = (F.when(F.col("_owners").isNull(), F.lit("unknown patient"))
               .when(F.col("_owners") > 1, F.lit("ambiguous patient"))
               .otherwise(F.lit("imported")))
    ok = outcome == "imported"
    return (joined.withColumn("outcome", outcome)
            .withColumn("patient_id", F.when(ok, F.col("patient_id")))
            .withColumn("location_id", F.when(ok, F.lit(location_id).cast("long")))
            .drop("_owners"))
