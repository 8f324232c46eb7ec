"""Masks: each keeps every row and rewrites chosen columns in one projection.

A conditional mask is ``when(condition, new).otherwise(old)``; a NULL
condition leaves the row alone.  Random masks use the keyed draws of
:mod:`tablecare.functions.keyed`, so they repeat exactly for the same secret.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.functions.keyed import draw_index, draw_whole, fair_flag, keyed_uuid


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _label(prefix: str, key) -> Column:
    return F.concat(F.lit(prefix), _c(key).cast("string"))


def _apply(df: DataFrame, new: dict, where=None) -> DataFrame:
    if where is None:
        return df.withColumns(new)
    cond = _c(where)
    return df.withColumns({k: F.when(cond, v).otherwise(F.col(k)) for k, v in new.items()})


def mask_with_key(df: DataFrame, prefixes: dict[str, str], key, where=None) -> DataFrame:
    """Replace each column with its prefix followed by the row key, NULLs included."""
    return _apply(df, {c: _label(p, key) for c, p in prefixes.items()}, where)


def in_allow_list(col, keep, ignore_case: bool = True) -> Column:
    """True when the value is on the allow-list (NULL when the value is NULL)."""
    c = _c(col)
    if ignore_case:
        return F.lower(c).isin([k.lower() for k in keep])
    return c.isin(list(keep))


def mask_except(df: DataFrame, col: str, prefix: str, key, keep=(), ignore_case: bool = True) -> DataFrame:
    """Label logins outside the allow-list; NULL logins stay NULL."""
    c = F.col(col)
    keep_it = c.isNull() | F.coalesce(in_allow_list(c, keep, ignore_case), F.lit(False))
    return df.withColumn(col, F.when(keep_it, c).otherwise(_label(prefix, key)))


def reset_credentials(df: DataFrame, values: dict, clear=(), login=None, keep=(),
                      ignore_case: bool = True) -> DataFrame:
    """Set password fields to constants and clear secret fields.

    With ``login`` and ``keep`` the allow-listed accounts keep their values;
    everyone else, NULL logins included, is reset.
    """
    new = {c: F.lit(v) for c, v in values.items()}
    for c in clear:
        new[c] = F.lit(None).cast(df.schema[c].dataType)
    if login is None or not keep:
        return df.withColumns(new)
    reset = ~F.coalesce(in_allow_list(login, keep, ignore_case), F.lit(False))
    return _apply(df, new, reset)


def scrub_properties(df: DataFrame, key: str, value: str, by_suffix: dict[str, str]) -> DataFrame:
    """Overwrite settings whose key ends with one of the suffixes, ignoring case."""
    lowered = F.lower(F.col(key))
    new = F.col(value)
    for suffix, text in reversed(list(by_suffix.items())):
        new = F.when(lowered.endswith(suffix.lower()), F.lit(text)).otherwise(new)
    return df.withColumn(value, new)


def null_out(df: DataFrame, cols, where=None) -> DataFrame:
    """Clear columns (keeping their types)."""
    return _apply(df, {c: F.lit(None).cast(df.schema[c].dataType) for c in cols}, where)


def set_values(df: DataFrame, values: dict, where=None) -> DataFrame:
    """Write constants, optionally only where a condition holds."""
    return _apply(df, {c: F.lit(v).cast(df.schema[c].dataType) for c, v in values.items()}, where)


def mask_address(df: DataFrame, key: str, as_of, lines=("address1", "address2"),
                 coords=("latitude", "longitude"), stamps=("date_created", "date_voided")) -> DataFrame:
    """Label address lines with the key, clear coordinates and stamp the masking time."""
    new = {c: _label(f"{c}-", key) for c in lines}
    new.update({c: F.lit(None).cast(df.schema[c].dataType) for c in coords})
    new.update({c: F.lit(as_of).cast(df.schema[c].dataType) for c in stamps})
    return df.withColumns(new)


def copy_column(df: DataFrame, src: str, targets) -> DataFrame:
    """Copy one column's value into others."""
    return df.withColumns({t: F.col(src) for t in targets})


def mask_by_rules(df: DataFrame, col: str, rules) -> DataFrame:
    """Ordered ``(condition, value)`` rules evaluated on the original row; the last match wins."""
    new = F.col(col)
    for cond, value in rules:
        new = F.when(F.coalesce(_c(cond), F.lit(False)), value).otherwise(new)
    return df.withColumn(col, new)


def redact_field(df: DataFrame, col: str, field: str, text: str, where=None,
                 first_only: bool = False) -> DataFrame:
    """Replace the value of a ``"field": "..."`` pair inside JSON text.

    Matches the field name, a colon, one space and a quoted value without
    inner quotes (empty included).  Every occurrence is replaced unless
    ``first_only``; the result is the same when applied twice.
    """
    pattern = '"' + field + '": "[^"]*"'
    replacement = '"' + field + '": "' + text + '"'
    if first_only:
        new = F.regexp_replace(F.col(col), F.lit("(?s)^(.*?)" + pattern),
                               F.lit("$1" + replacement.replace("$", "\\$")))
    else:
        new = F.regexp_replace(F.col(col), F.lit(pattern), F.lit(replacement.replace("$", "\\$")))
    return _apply(df, {col: new}, where)


def random_digits(df: DataFrame, col: str, secret: str, tag: str, key, digits: int = 10,
                  where=None) -> DataFrame:
    """A uniformly drawn whole number with exactly ``digits`` digits, as text."""
    lo, hi = 10 ** (digits - 1), 10 ** digits - 1
    return _apply(df, {col: draw_whole(secret, tag, key, lo, hi).cast("string")}, where)


def random_flag(df: DataFrame, col: str, secret: str, tag: str, key) -> DataFrame:
    """A fair 0/1 on every row."""
    return df.withColumn(col, fair_flag(secret, tag, key).cast(df.schema[col].dataType))


def shift_days(value: Column, days: Column, kind: str) -> Column:
    """Add whole days to a date or timestamp, keeping the time of day."""
    if kind == "date":
        return F.date_add(value, days.cast("int"))
    return F.timestamp_add("DAY", days.cast("int"), value)


# Age bands for birth dates: (smallest age in days, largest shift back in days),
# checked in order.  Older than 5,475 days: 182; 1,825 to 5,475: 91; younger: 30.
BIRTHDATE_BANDS = ((5476, 182), (1825, 91), (None, 30))


def age_band_limit(age_days: Column, bands=BIRTHDATE_BANDS) -> Column:
    """The shift limit of the first band the age falls into."""
    expr = None
    for lower, limit in bands:
        if lower is None:
            expr = F.lit(limit) if expr is None else expr.otherwise(F.lit(limit))
        else:
            cond = age_days >= F.lit(lower)
            expr = F.when(cond, F.lit(limit)) if expr is None else expr.when(cond, F.lit(limit))
    return expr


def jitter_by_age(df: DataFrame, col: str, secret: str, tag: str, key, as_of,
                  bands=BIRTHDATE_BANDS) -> DataFrame:
    """Move a birth date back by 0 to the limit of its age band, in whole days."""
    age = F.datediff(F.lit(as_of).cast("date"), F.col(col))
    d = draw_whole(secret, tag, key, 0, age_band_limit(age, bands))
    return df.withColumn(col, F.date_sub(F.col(col), d.cast("int")))


def substitute_names(df: DataFrame, cols, key: str, pool: DataFrame, secret: str,
                     tag: str = "name", max_len: int | None = None, same: bool = True) -> DataFrame:
    """Replace names with entries drawn, with replacement, from a numbered pool.

    ``pool`` has ``rid`` (1..n, gap-free) and ``name``.  Each key draws one
    position (``same``) or one per column; the draw is joined to the pool on
    ``rid``, which spreads evenly because the draws are uniform.  ``max_len``
    cuts the drawn name to its first characters.
    """
    n = pool.select(F.count(F.lit(1))).scalar()
    cols = list(cols)
    tags = {c: tag if same else f"{tag}:{c}" for c in cols}
    out = df.withColumns({f"_rid_{c}": draw_index(secret, tags[c], F.col(key), n) for c in cols})
    distinct_tags = dict.fromkeys(tags.values())
    for t in distinct_tags:
        first = next(c for c in cols if tags[c] == t)
        drawn = pool.select(F.col("rid").alias(f"_rid_{first}"), F.col("name").alias(f"_name_{first}"))
        out = out.join(drawn, f"_rid_{first}", "left")
    new = {}
    for c in cols:
        first = next(x for x in cols if tags[x] == tags[c])
        value = F.col(f"_name_{first}")
        if max_len is not None:
            value = F.substring(value, 1, max_len)
        new[c] = value
    out = out.withColumns(new)
    return out.drop(*[f"_rid_{c}" for c in cols], *[f"_name_{c}" for c in cols if f"_name_{c}" in out.columns])


PREFIX_COPIES = 64


def regenerate_identifiers(patients: DataFrame, prefixes, secret: str, id_type=3,
                           location_id: int = 1, creator: int = 1,
                           date_created: str = "2008-01-01 00:00:00",
                           key: str = "patient_id", tag: str = "prefix") -> DataFrame:
    """One new preferred identifier per patient: a drawn prefix followed by the patient id.

    ``prefixes`` is a list of strings or a DataFrame with ``prefix`` (one
    distinct value per row).  ``id_type`` is an id or a scalar column.

    There may be a handful of prefixes for any number of patients, so each
    prefix row is repeated ``PREFIX_COPIES`` times and patients spread over the
    copies; which prefix a patient draws does not depend on that.
    """
    keys = patients.select(key).distinct()
    if isinstance(prefixes, DataFrame):
        from tablecare.operators.numbering import number_by_hash
        numbered = number_by_hash(prefixes.select("prefix"), F.col("prefix"), id_col="_pid")
        n = numbered.select(F.count(F.lit(1))).scalar()
        drawn = keys.withColumns({"_pid": draw_index(secret, tag, F.col(key), n),
                                  "_copy": F.pmod(F.xxhash64(key), F.lit(PREFIX_COPIES)).cast("int")})
        copies = numbered.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(PREFIX_COPIES - 1))))
        with_prefix = drawn.join(copies, ["_pid", "_copy"], "left").drop("_pid", "_copy")
    else:
        options = sorted(set(prefixes))
        arr = F.array(*[F.lit(p) for p in options])
        with_prefix = keys.withColumn("prefix", F.element_at(arr, draw_index(secret, tag, F.col(key), len(options)).cast("int")))
    type_col = id_type if isinstance(id_type, Column) else F.lit(id_type)
    return with_prefix.select(
        F.col(key).alias("patient_id"),
        F.concat(F.col("prefix"), F.col(key).cast("string")).alias("identifier"),
        type_col.cast("long").alias("identifier_type"),
        F.lit(location_id).cast("long").alias("location_id"),
        F.lit(1).cast("int").alias("preferred"),
        F.lit(creator).cast("long").alias("creator"),
        F.lit(date_created).cast("timestamp_ntz").alias("date_created"),
        F.lit(0).cast("int").alias("voided"),
        keyed_uuid(secret, "identifier-uuid", F.col(key)).alias("uuid"),
    )


def root_key_of(rows: DataFrame, chain: list[tuple[str, DataFrame, str]], root_key: str) -> DataFrame:
    """``rows`` with the key of the root row they belong to, found along a chain of references.

    Each link ``(column, parent, key)`` says that ``column`` holds the ``key`` of
    a row of ``parent``, where the next link's column or finally ``root_key``
    is found.  A repeated parent key counts once (with its smallest value);
    a row whose chain is broken gets NULL.
    """
    out = rows
    for at, (column, parent, key) in enumerate(chain):
        following = chain[at + 1][0] if at + 1 < len(chain) else root_key
        links = parent.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min(following).alias(f"_link_{at}"))
        out = out.join(links, F.col(column if at == 0 else f"_link_{at - 1}") == F.col("_key"), "left").drop("_key")
    return out.select(*rows.columns, F.col(f"_link_{len(chain) - 1}").alias(root_key))


def shift_related_dates(root: DataFrame, root_key: str, root_dates, children, secret: str,
                        lo: int = -91, hi: int = 0, tag: str = "visit") -> tuple:
    """Shift a root row's dates and its children's by one offset per root key.

    ``children`` is a list of ``(df, key_col, date_cols)``; each child row is
    shifted by the offset of the root key it carries, which is computed from
    that key alone, so no join is needed and gaps inside a visit survive.
    Returns the shifted root and children, each with ``offset_days``.
    """
    def shifted(df, key_col, dates):
        d = draw_whole(secret, tag, F.col(key_col), lo, hi).cast("int")
        out = df.withColumn("offset_days", d)
        return out.withColumns({c: shift_days(F.col(c), F.col("offset_days"),
                                              "date" if df.schema[c].dataType.typeName() == "date" else "timestamp")
                                for c in dates})
    return shifted(root, root_key, root_dates), [shifted(df, k, cols) for df, k, cols in children]
