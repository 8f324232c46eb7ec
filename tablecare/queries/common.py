"""Shared parameters of the ready-made jobs and helpers that write their SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecare.plans.settings import MaskSettings
from tablecare.sources.tables import read_table, read_tables

# The secret the ready-made jobs key their draws with.  Real runs pass their
# own private secret; with this one anyone can repeat the draws.
DEMO_SECRET = "tablecare-demo-secret"
AS_OF = "2027-01-01 00:00:00"
TWO_POW_52 = "4503599627370496.0"

EMR_TABLES = ["person", "person_name", "person_address", "patient_identifier", "person_attribute", "emr_users"]


def demo_settings(profile: str = "full") -> MaskSettings:
    return MaskSettings(secret=DEMO_SECRET, as_of=AS_OF, profile=profile)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def emr_tables(spark: SparkSession, root: str) -> dict:
    return read_tables(spark, root, EMR_TABLES)


# SQL pieces: the same keyed draws as tablecare.functions.keyed, in DuckDB.

def sql_uniform(tag: str, key: str, secret: str = DEMO_SECRET) -> str:
    text = f"concat_ws('|', '{secret}', '{tag}', CAST({key} AS VARCHAR))"
    return f"(('0x' || substr(sha256({text}), 1, 13))::BIGINT / {TWO_POW_52})"


def sql_draw_whole(tag: str, key: str, lo: str, hi: str, secret: str = DEMO_SECRET) -> str:
    return f"(CAST({lo} AS BIGINT) + CAST(floor({sql_uniform(tag, key, secret)} * (({hi}) - ({lo}) + 1)) AS BIGINT))"


def sql_draw_index(tag: str, key: str, n: str, secret: str = DEMO_SECRET) -> str:
    return f"(CAST(floor({sql_uniform(tag, key, secret)} * ({n})) AS BIGINT) + 1)"


def sql_fair_flag(tag: str, key: str, secret: str = DEMO_SECRET) -> str:
    return f"(CASE WHEN {sql_uniform(tag, key, secret)} >= 0.5 THEN 1 ELSE 0 END)"


def sql_keyed_uuid(tag: str, key: str, secret: str = DEMO_SECRET) -> str:
    h = f"sha256(concat_ws('|', '{secret}', '{tag}', CAST({key} AS VARCHAR)))"
    variant = f"lower(hex((('0x' || substr({h}, 17, 1))::INTEGER & 3) | 8))"
    return (f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-4' || substr({h}, 14, 3) || '-' || "
            f"{variant} || substr({h}, 18, 3) || '-' || substr({h}, 21, 12))")
