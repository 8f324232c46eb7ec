"""One index of patients over the medical records, the laboratory and the billing database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.operators.components import connected_components
from tablecare.session import materialize

SOURCES = ["emr", "lab", "erp"]
HOSPITAL_NUMBER_TYPE = 1


def _plain(value: str) -> Column:
    return F.lower(F.trim(value))


def patient_records(person: DataFrame, identifiers: DataFrame, lab_patient: DataFrame, lab_identity: DataFrame,
                    partners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(source, id)`` of every record, and ``(source, id, kind, value)`` of what identifies it."""
    patients = identifiers.select(F.col("patient_id").alias("id")).distinct()
    referred = partners.filter("ref IS NOT NULL").select("id", "ref")
    records = [patients, lab_patient.select("id"), referred.select("id")]
    uuids = person.select(F.col("person_id").alias("id"), "uuid").join(patients, "id", "left_semi")
    numbers = lab_identity.filter(F.col("identity_type_id") == HOSPITAL_NUMBER_TYPE).join(
        lab_patient.select(F.col("id").alias("patient_id")), "patient_id", "left_semi")
    marks = [("emr", "number", identifiers, "patient_id", "identifier"), ("emr", "uuid", uuids, "id", "uuid"),
             ("lab", "number", numbers, "patient_id", "identity_data"), ("lab", "uuid", lab_patient, "id", "uuid"),
             ("erp", "number", referred, "id", "ref")]
    return (reduce(DataFrame.unionByName, [r.select(F.lit(s).alias("source"), F.col("id").cast("long").alias("id")) for s, r in zip(SOURCES, records)]).distinct(),
            reduce(DataFrame.unionByName, [df.select(F.lit(source).alias("source"), F.col(key).cast("long").alias("id"), F.lit(kind).alias("kind"), _plain(value).alias("value"))
                                           for source, kind, df, key, value in marks]).filter("value <> ''").distinct())


def index_patients(records: DataFrame, marks: DataFrame) -> DataFrame:
    """Group records that share a hospital number or a uuid, directly or through others.

    Returns source, id, the group's first record (``group_source``,
    ``group_id``: medical records before laboratory before billing, then the
    smallest id) and how many records of each source the group holds.
    More than one of a source hints at a patient registered twice or at two
    mixed up, none at one who is missing there.
    """
    place = F.array_position(F.array(*map(F.lit, SOURCES)), F.col("source"))
    # Numbers that rise in the order of records, so a group's smallest number is its first record.
    numbered = materialize(records.withColumn("place", place).repartitionByRange("place", "id").sortWithinPartitions("place", "id")
                           .select("source", "id", F.monotonically_increasing_id().alias("node")), "records")
    held = materialize(marks.join(numbered, ["source", "id"]).select("kind", "value", "node"), "marks")
    first = held.groupBy("kind", "value").agg(F.min("node").alias("dst"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    groups = connected_components(held.join(first, ["kind", "value"]).select(F.col("node").alias("src"), "dst"))
    members = materialize(numbered.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")), "records")
    sizes = members.groupBy("root").agg(*[F.count_if(F.col("source") == s).alias(f"n_{s}") for s in SOURCES])
    roots = numbered.select(F.col("node").alias("root"), F.col("source").alias("group_source"), F.col("id").alias("group_id"))
    return members.join(sizes.join(roots, "root"), "root").select("source", "id", "group_source", "group_id", *[f"n_{s}" for s in SOURCES])
