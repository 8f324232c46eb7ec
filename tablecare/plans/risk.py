"""How well a masked copy hides patients whose gender and place of living are left as they were."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.operators.link import smallest_per_key
from tablecare.session import materialize

PLACE = ["city_village", "county_district", "state_province", "postal_code"]
SHOWN = ["gender", "birth_year", "state_province", "county_district", "city_village"]
# What is shown of a patient at each level, finest first; at level 3 and later the year is its decade's first.
LEVELS = [SHOWN, SHOWN[:4], SHOWN[:4], SHOWN[:3], SHOWN[:2], SHOWN[:1], []]
DECADES_FROM = 3


def _plain(value: str) -> Column:
    """Lower case without outer spaces; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(value)), F.lit(""))


def _placed_patients(person: DataFrame, identifiers: DataFrame, addresses: DataFrame, *columns: str) -> DataFrame:
    """Persons with an identifier of any kind, and the place of their preferred, unvoided address (smallest id)."""
    patients = person.join(identifiers.select(F.col("patient_id").alias("person_id")), "person_id", "left_semi")
    live = addresses.filter((F.col("preferred") == 1) & (F.col("voided") == 0))
    return patients.select("person_id", "gender", *columns).join(
        smallest_per_key(live, "person_id", "person_address_id", PLACE), "person_id", "left")


def small_groups(person: DataFrame, identifiers: DataFrame, addresses: DataFrame, k: int = 5) -> DataFrame:
    """Groups of fewer than ``k`` patients alike in gender and place, with their size.

    A patient is a person with an identifier of any kind.  The place is that of
    the preferred, unvoided address (the smallest id if several), or NULL in
    all parts; NULL counts as a value of its own.
    """
    return (_placed_patients(person, identifiers, addresses).groupBy(*[_plain(c).alias(c) for c in ["gender", *PLACE]])
            .agg(F.count(F.lit(1)).alias("patients")).filter(F.col("patients") < k))


def coarsened_patients(person: DataFrame, identifiers: DataFrame, addresses: DataFrame, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """Patients with as much of gender, birth year and place as at least ``k`` of them share, and a report.

    Level by level less is shown, and groups of ``k`` or more settle where they
    first appear; those that not even the last level brings together are withheld.
    The first result has one row per settled patient: person_id, level, what is
    shown (NULL otherwise) and ``patients``, the group's size.  The report
    counts patients by level, with a NULL level for those withheld.

    Levels are worked out on groups of patients alike in everything, so a place
    that a third of all patients live in is one row of them.
    """
    placed = _placed_patients(person, identifiers, addresses, "birthdate")
    patients = placed.select("person_id", _plain("gender").alias("gender"), F.year("birthdate").alias("birth_year"),
                             *[_plain(c).alias(c) for c in SHOWN[2:]])
    waiting = materialize(patients.groupBy(*SHOWN).agg(F.count(F.lit(1)).alias("alike")), "groups")
    settled = []
    for level, shown in enumerate(LEVELS, 1):
        year = F.floor(F.col("birth_year") / 10).cast("int") * 10 if level >= DECADES_FROM else F.col("birth_year")
        values = [(year if c == "birth_year" else F.col(c)) if c in shown else F.lit(None).cast(patients.schema[c].dataType) for c in SHOWN]
        seen = waiting.withColumns({f"shown_{c}": v for c, v in zip(SHOWN, values)})
        sizes = seen.groupBy(*[F.col(f"shown_{c}").alias(f"group_{c}") for c in SHOWN]).agg(F.sum("alike").alias("patients"))
        same = reduce(Column.__and__, [F.col(f"shown_{c}").eqNullSafe(F.col(f"group_{c}")) for c in SHOWN])
        grouped = materialize(seen.join(sizes, same).drop(*[f"group_{c}" for c in SHOWN]), "groups")
        settled.append(grouped.filter(F.col("patients") >= k).withColumn("level", F.lit(level)))
        waiting = grouped.filter(F.col("patients") < k).select(*SHOWN, "alike")
    groups = materialize(reduce(DataFrame.unionByName, settled), "groups")
    report = groups.select("level", "alike").unionByName(waiting.select(F.lit(None).cast("int").alias("level"), "alike"))
    alike = reduce(Column.__and__, [F.col(f"p.{c}").eqNullSafe(F.col(f"g.{c}")) for c in SHOWN])
    out = patients.alias("p").join(groups.alias("g"), alike).select(
        "p.person_id", "g.level", *[F.col(f"g.shown_{c}").alias(c) for c in SHOWN], "g.patients")
    return out, report.groupBy("level").agg(F.sum("alike").alias("patients"))
