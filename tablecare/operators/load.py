"""Loads and seeds: clean and classify incoming rows, add what is missing.

The source scripts insert one row at a time; here each load takes a table of
rows, so a lookup is one join and numbering one pass, however many rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.functions.keyed import keyed_uuid
from tablecare.functions.text import is_decimal_text, try_number

LIMIT_FIELDS = ["min_age", "max_age", "normal_low", "normal_high", "valid_low", "valid_high"]


def _empty(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def classify_rows(lines: DataFrame, known: DataFrame, key: str = "concept_uuid",
                  known_key: str = "external_id", numeric=LIMIT_FIELDS) -> DataFrame:
    """One ``outcome`` per line: empty key, unknown key, failed, inserted.

    A key is known when some reference row holds it exactly (case and spaces
    count).  A line fails when a non-empty numeric field is not a decimal
    number once trimmed.
    """
    keys = known.select(F.col(known_key).alias(key)).filter(F.col(key).isNotNull()).distinct()
    flagged = lines.join(keys.withColumn("_known", F.lit(True)), key, "left")
    bad = reduce(lambda a, b: a | b, [~_empty(F.col(c)) & ~is_decimal_text(F.col(c)) for c in numeric])
    outcome = (F.when(_empty(F.col(key)), F.lit("empty key"))
               .when(F.col("_known").isNull(), F.lit("unknown key"))
               .when(bad, F.lit("failed"))
               .otherwise(F.lit("inserted")))
    return flagged.withColumn("outcome", outcome).drop("_known")


def normalise_ranges(lines: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Result-limit values: one-letter gender, numbers with defaults, result type 4.

    Gender is the upper-cased first character as given (NULL when empty);
    an empty minimum age is 0; other empty limits take ``defaults`` (NULL).
    """
    defaults = defaults or {}
    gender = F.when(_empty(F.col("gender")), F.lit(None).cast("string")).otherwise(
        F.upper(F.substring(F.col("gender"), 1, 1)))
    out = {"gender": gender, "test_result_type_id": F.lit(4).cast("int")}
    out["min_age"] = F.when(_empty(F.col("min_age")), F.lit(0.0)).otherwise(try_number(F.col("min_age")))
    for src, dst in (("max_age", "max_age"), ("normal_low", "low_normal"), ("normal_high", "high_normal"),
                     ("valid_low", "low_valid"), ("valid_high", "high_valid")):
        default = F.lit(defaults.get(dst)).cast("double")
        out[dst] = F.when(_empty(F.col(src)), default).otherwise(try_number(F.col(src)))
    return lines.withColumns(out)


def ensure_attribute(keys: DataFrame, known: DataFrame, existing: DataFrame, attribute_types,
                     name: str = "saleable", value: str = "true", key: str = "concept_uuid") -> DataFrame:
    """New ``(key, attribute, value)`` rows for listed, known keys lacking the attribute.

    Empty and unknown keys are skipped; a key listed twice is added once; any
    existing value (even ``false``) stays.  Fails when the attribute type is
    missing, rather than silently adding nothing.
    """
    types = list(attribute_types) if not isinstance(attribute_types, DataFrame) else \
        [r[0] for r in attribute_types.select("name").filter(F.col("name") == name).limit(1).collect()]
    if name not in types:
        raise ValueError(f"attribute type {name!r} is missing")
    listed = keys.select(key).filter(~_empty(F.col(key))).distinct()
    listed = listed.join(known.select(F.col("external_id").alias(key)), key, "left_semi")
    have = existing.filter(F.col("attribute") == name).select(key)
    return (listed.join(have, key, "left_anti")
            .select(key, F.lit(name).alias("attribute"), F.lit(value).alias("value")))


def seed_rows(df: DataFrame, rows: DataFrame, natural_key, secret: str | None = None, tag: str = "seed",
              audit: dict | None = None) -> DataFrame:
    """Rows to append: those of ``rows`` whose natural key is not in ``df`` yet.

    A ``uuid`` (keyed by the natural key, so a rerun gives the same one) and
    audit columns are added where the table has them.
    """
    keys = [natural_key] if isinstance(natural_key, str) else list(natural_key)
    new = rows.join(df.select(*keys), keys, "left_anti")
    if "uuid" in df.columns and "uuid" not in new.columns:
        new = new.withColumn("uuid", keyed_uuid(secret or "seed", tag, F.concat_ws("|", *[F.col(k) for k in keys])))
    for c, v in (audit or {}).items():
        if c in df.columns and c not in new.columns:
            new = new.withColumn(c, F.lit(v).cast(df.schema[c].dataType))
    for f in df.schema.fields:
        if f.name in new.columns:
            new = new.withColumn(f.name, F.col(f.name).cast(f.dataType))
    return new.select(*[c for c in df.columns if c in new.columns])


def append_rows(df: DataFrame, new: DataFrame) -> DataFrame:
    """The table with new rows appended; columns the new rows lack are NULL."""
    return df.unionByName(new, allowMissingColumns=True)
