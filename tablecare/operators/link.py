"""Joins: update-by-join, the identity crosswalk and its propagation, lookups.

An update-by-join is a LEFT join plus a match flag, so a matched row takes
the new values even where they are NULL and unmatched rows are untouched.
The source side is made unique on the join key first, so rows never
multiply.  Rows whose key is NULL match nothing and stay as they are; where
many share a partition for that, adaptive execution splits it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def update_from(target: DataFrame, source: DataFrame, target_key: str, source_key: str,
                values: dict[str, str], matched_col: str | None = None) -> DataFrame:
    """Overwrite target columns with source columns where the keys match.

    ``values`` maps target column -> source column.  ``source`` must be unique
    on ``source_key``.  With ``matched_col`` the result also flags matches.
    """
    src = source.select(
        F.col(source_key).alias("_k"),
        F.lit(True).alias("_matched"),
        *[F.col(s).alias(f"_v_{t}") for t, s in values.items()])
    joined = target.join(src, target[target_key] == src["_k"], "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    new = {t: F.when(hit, F.col(f"_v_{t}").cast(target.schema[t].dataType)).otherwise(F.col(t))
           for t in values}
    if matched_col:
        new[matched_col] = hit
    return joined.withColumns(new).select(*target.columns, *([matched_col] if matched_col else []))


def mask_attribute(df: DataFrame, types: DataFrame, type_key: str, name_col: str, name: str,
                   values: dict, where=None, types_key: str | None = None) -> DataFrame:
    """Rewrite columns of the rows whose type, looked up by id in ``types``, is called ``name``.

    ``values`` maps a column to its new value (a Column); ``where`` narrows the
    rows further, and a NULL condition leaves the row alone.  The type ids of
    that name are made distinct first, so a repeated type row never repeats an
    attribute row; the id list is a small dimension, which Spark broadcasts.
    """
    ids = (types.filter(F.col(name_col) == name)
           .select(F.col(types_key or type_key).alias("_type_id"), F.lit(1).alias("_x")).distinct())
    flagged = update_from(df, ids, type_key, "_type_id", {}, matched_col="_of_type")
    cond = F.col("_of_type")
    if where is not None:
        cond = cond & F.coalesce(_c(where), F.lit(False))
    return flagged.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in values.items()}).drop("_of_type")


def smallest_per_key(df: DataFrame, key: str, order: str, cols) -> DataFrame:
    """One row per key: the values of the row with the smallest ``order``.

    An aggregation of ``min(struct(order, cols...))``, combined on the map side.
    """
    cols = list(cols)
    best = F.min(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in cols])).alias("_b")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_b.{c}").alias(c) for c in cols])


def preferred_names(names: DataFrame) -> DataFrame:
    """The preferred, unvoided name of each person (the smallest person_name_id if several)."""
    live = names.filter((F.col("preferred") == 1) & (F.col("voided") == 0))
    return smallest_per_key(live, "person_id", "person_name_id",
                            ["given_name", "middle_name", "family_name"])


def build_crosswalk(person: DataFrame, new_ids: DataFrame, names: DataFrame,
                    old_ids: DataFrame, old_person: DataFrame,
                    addresses: DataFrame | None = None) -> DataFrame:
    """The ten-column identity crosswalk: one row per person and distinct old identifier.

    ``person``, ``names`` and ``new_ids`` are the masked tables; ``old_ids``
    (patient_identifier) and ``old_person`` are taken before masking.  A
    person needs a preferred unvoided new identifier, a preferred unvoided
    name and at least one old identifier.  With ``addresses`` it also needs a
    preferred address (a semi join: the address adds no columns and never
    repeats a row).  All joins are on person id, so Spark shuffles each input
    once by that key.
    """
    fresh = smallest_per_key(
        new_ids.filter((F.col("preferred") == 1) & (F.col("voided") == 0)),
        "patient_id", "identifier", ["identifier"]).withColumnRenamed("patient_id", "person_id")
    name = preferred_names(names)
    old = (old_ids.filter(F.col("identifier").isNotNull())
           .select(F.col("patient_id").alias("person_id"), F.col("identifier").alias("old_identifier"))
           .distinct())
    before = old_person.select("person_id", F.col("uuid").alias("old_uuid"))
    masked = person.select("person_id", "uuid", "birthdate",
                           F.col("death_date").cast("date").alias("death_date"), "gender")
    xw = (masked.join(fresh, "person_id").join(name, "person_id")
          .join(old, "person_id").join(before, "person_id"))
    if addresses is not None:
        xw = xw.join(addresses.filter(F.col("preferred") == 1).select("person_id"), "person_id", "left_semi")
    return xw.select("uuid", "old_uuid", "old_identifier", "identifier", "given_name", "middle_name",
                     "family_name", "birthdate", "death_date", "gender")


def crosswalk_by_uuid(crosswalk: DataFrame) -> DataFrame:
    """One identity per old uuid (rows of one uuid agree but for old_identifier)."""
    cols = ["identifier", "given_name", "middle_name", "family_name", "birthdate", "death_date", "gender"]
    return smallest_per_key(crosswalk, "old_uuid", "old_identifier", cols)


def crosswalk_by_identifier(crosswalk: DataFrame) -> DataFrame:
    """One identity per old identifier; when several persons share it the smallest uuid wins."""
    cols = ["identifier", "given_name", "middle_name", "family_name", "birthdate"]
    return smallest_per_key(crosswalk, "old_identifier", "uuid", cols)


def full_name(given="given_name", middle="middle_name", family="family_name") -> Column:
    """given + ' ' + middle + ' ' + family, NULL parts as empty (two spaces when middle is missing)."""
    return F.concat_ws("", F.coalesce(_c(given), F.lit("")), F.lit(" "),
                       F.coalesce(_c(middle), F.lit("")), F.lit(" "),
                       F.coalesce(_c(family), F.lit("")))


def rekey_partners(partner: DataFrame, crosswalk: DataFrame, matched_col: str | None = None) -> DataFrame:
    """Clear every partner ref; partners whose original ref is an old identifier
    take the new identifier, the substitute full name, the birth date and an
    empty local name.  Matching is exact (case and spaces count)."""
    ident = crosswalk_by_identifier(crosswalk).select(
        "old_identifier", "identifier", F.col("birthdate").alias("xw_birthdate"),
        full_name().alias("xw_name"), F.lit("").alias("xw_local_name"))
    values = {"ref": "identifier", "name": "xw_name", "birthdate": "xw_birthdate",
              "local_name": "xw_local_name"}
    out = update_from(partner, ident, "ref", "old_identifier", values, matched_col=matched_col or "_rekeyed")
    hit = F.col(matched_col or "_rekeyed")
    out = out.withColumn("ref", F.when(hit, F.col("ref")).otherwise(F.lit(None).cast("string")))
    return out if matched_col else out.drop("_rekeyed")


def rename_user_partners(partner: DataFrame, prefix: str = "User ") -> DataFrame:
    """Partners of ERP users are named after their smallest user id."""
    has_users = F.coalesce(F.size(F.col("user_ids")) > 0, F.lit(False))
    label = F.concat(F.lit(prefix), F.array_min(F.col("user_ids")).cast("string"))
    return partner.withColumn("name", F.when(has_users, label).otherwise(F.col("name")))


def rename_linked_logins(logins: DataFrame, profiles: DataFrame, prefix: str = "user-",
                         keep=("admin",), login_col: str = "login_name") -> tuple[DataFrame, DataFrame]:
    """Rename logins outside ``keep`` to ``prefix + id`` and the profiles sharing
    their original name (the smallest login id wins).  Exact, case-sensitive."""
    eligible = F.col(login_col).isNotNull() & ~F.col(login_col).isin(list(keep))
    old_to_new = (logins.filter(eligible).groupBy(login_col).agg(F.min("id").alias("_login_id"))
                  .select(F.col(login_col).alias("_old"),
                          F.concat(F.lit(prefix), F.col("_login_id").cast("string")).alias("_new")))
    new_profiles = update_from(profiles, old_to_new, login_col, "_old", {login_col: "_new"})
    new_logins = logins.withColumn(
        login_col, F.when(eligible, F.concat(F.lit(prefix), F.col("id").cast("string"))).otherwise(F.col(login_col)))
    return new_logins, new_profiles


def rename_orphans(profiles: DataFrame, logins: DataFrame, prefix: str = "userwologin-",
                   login_col: str = "login_name") -> DataFrame:
    """Label profiles whose login name is held by no login (NULL logins ignored)."""
    names = logins.filter(F.col(login_col).isNotNull()).select(F.col(login_col).alias("_name")).distinct()
    flagged = update_from(profiles, names.withColumn("_dummy", F.lit(1)), login_col, "_name",
                          {}, matched_col="_has_login")
    orphan = F.col(login_col).isNotNull() & ~F.col("_has_login")
    return (flagged.withColumn(login_col, F.when(orphan, F.concat(F.lit(prefix), F.col("id").cast("string")))
                               .otherwise(F.col(login_col)))
            .drop("_has_login"))


def lookup_first(df: DataFrame, ref: DataFrame, on: str, ref_key: str, value: str, out: str) -> DataFrame:
    """Attach the smallest ``value`` whose ``ref_key`` equals ``on`` (NULL when none)."""
    smallest = ref.groupBy(ref_key).agg(F.min(value).alias(out))
    return df.join(smallest, df[on] == smallest[ref_key], "left").drop(ref_key)


def lookup_scalar(ref: DataFrame, where: Column, value: str) -> Column:
    """One value found by a condition, as a scalar subquery column (NULL when none).

    Raises when several rows match, as a scalar subquery in SQL would.
    """
    hits = ref.filter(where).select(value).limit(2).collect()
    if len(hits) > 1:
        raise ValueError(f"more than one row matches the lookup of {value}")
    return ref.filter(where).select(F.max(value)).scalar()
