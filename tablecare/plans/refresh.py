"""Keep the identities of an earlier run when masked copies are brought up to date.

A fresh masking run draws anew for people whose age band or whose pool of
names has changed since.  Here everyone in the earlier crosswalk keeps the
identity they have there, and only the others get one drawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.operators.link import crosswalk_by_uuid, update_from
from tablecare.plans.emr import NAME_COLUMNS, mask_birthdates, mask_death_dates
from tablecare.plans.settings import MaskSettings


def earlier_identities(person: DataFrame, earlier: DataFrame) -> DataFrame:
    """The identity of each person whose uuid the earlier crosswalk has, by ``person_id``."""
    return (person.select("person_id", F.col("uuid").alias("old_uuid"))
            .join(crosswalk_by_uuid(earlier), "old_uuid").drop("old_uuid"))


def refresh_persons(person: DataFrame, known: DataFrame, settings: MaskSettings) -> DataFrame:
    """Mask persons; known ones keep their earlier gender, birth and death date.

    The earlier identity has only the day of death, so the time is that of
    the newly masked death date where the day is the same, else midnight.
    Someone who died since then keeps showing no death date.
    """
    kept = known.select("person_id", F.lit(True).alias("_kept"), F.col("gender").alias("_gender"),
                        F.col("birthdate").alias("_birthdate"), F.col("death_date").alias("_death_day"))
    joined = mask_birthdates(person, settings).join(kept, "person_id", "left")
    hit = F.col("_kept").isNotNull()
    dated = mask_death_dates(joined.withColumns({
        c: F.when(hit, F.col(f"_{c}")).otherwise(F.col(c)) for c in ("gender", "birthdate")}), settings)
    moved = hit & ~F.col("death_date").cast("date").eqNullSafe(F.col("_death_day"))
    death = F.when(moved, F.col("_death_day").cast("timestamp_ntz")).otherwise(F.col("death_date"))
    return dated.withColumn("death_date", death).select(*person.columns)


def keep_identities(masked: dict, emr: dict, earlier: DataFrame, settings: MaskSettings) -> dict:
    """Put the earlier identities into a newly masked EMR copy; people without one keep their new draw."""
    known = earlier_identities(emr["person"], earlier)
    return masked | {
        "person": refresh_persons(emr["person"], known, settings),
        "person_name": update_from(masked["person_name"], known, "person_id", "person_id",
                                   {c: c for c in NAME_COLUMNS}),
        "patient_identifier": update_from(masked["patient_identifier"], known, "patient_id", "person_id",
                                          {"identifier": "identifier"}),
    }


def patients_since(crosswalk: DataFrame, earlier: DataFrame) -> DataFrame:
    """``(old_uuid, identifier)`` of the patients that the earlier crosswalk lacks."""
    return (crosswalk.join(earlier.select("old_uuid"), "old_uuid", "left_anti")
            .select("old_uuid", "identifier").distinct())
