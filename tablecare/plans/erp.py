"""Mask the billing and stock database (ERP) and re-key patient partners.

Full profile: partners whose ref is an old identifier take the substitute
identity, then partners of users are named after the user, small pictures
are cleared.  Lite profile also labels contacts, non-patient partners and
suppliers, clears every picture and renames the company; there the
crosswalk identity overrides the labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.operators import mask
from tablecare.operators.link import rekey_partners, rename_user_partners
from tablecare.operators.purge import truncate, truncate_cascade
from tablecare.plans.settings import ERP_ALLOW_LIST, MaskSettings

# ERP tables that masking empties; the mail tables take every table that
# references them along (cascade).
ERP_UNUSED_TABLES = ["res_partner_attributes", "failed_events"]
ERP_CASCADE_TABLES = ["mail_message", "mail_followers"]
CONTACT_COLUMNS = ("city", "zip", "email", "website", "phone")
SALE_ORDER_CATEGORY = "sale_order"
CUSTOMER_FIELD = "customerId"
# The text that replaces a customer id inside sale-order events.
CUSTOMER_PLACEHOLDER = "XXX123456"


def redact_sale_orders(events: DataFrame) -> DataFrame:
    """Hide the customer id in the JSON payload of sale-order events (exact category)."""
    return mask.redact_field(events, "object", CUSTOMER_FIELD, CUSTOMER_PLACEHOLDER,
                             where=F.col("category") == SALE_ORDER_CATEGORY)


def mask_partners_full(partner: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Full-profile partner masking."""
    out = rekey_partners(partner, crosswalk)
    out = rename_user_partners(out)
    return mask.null_out(out, ["image_medium", "image_small"])


def mask_partners_lite(partner: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Lite-profile partner masking: labels on the original values, then the crosswalk."""
    has_users = F.coalesce(F.size(F.col("user_ids")) > 0, F.lit(False))
    out = mask.mask_by_rules(partner, "name", [
        (has_users, F.concat(F.lit("User "), F.array_min("user_ids").cast("string"))),
        (F.col("ref").isNull(), F.concat(F.lit("Partner-"), F.col("id").cast("string"))),
        (F.col("supplier") == F.lit(True), F.concat(F.lit("Supplier-"), F.col("id").cast("string"))),
    ])
    present = [c for c in CONTACT_COLUMNS if c in partner.columns]
    out = mask.mask_with_key(out, {c: f"{c}-" for c in present}, F.col("id"))
    out = mask.null_out(out, [c for c in ("image", "image_medium", "image_small") if c in partner.columns])
    return rekey_partners(out, crosswalk)


def mask_erp_users(users: DataFrame, settings: MaskSettings) -> DataFrame:
    """Rename logins outside the allow-list after their id and reset every password."""
    keep = F.col("login").isin(list(ERP_ALLOW_LIST))
    out = users.withColumn("login", F.when(F.col("login").isNotNull() & ~keep,
                                           F.concat(F.lit("user-"), F.col("id").cast("string")))
                           .otherwise(F.col("login")))
    values = {c: v for c, v in (("password_crypt", settings.erp_password), ("password", "")) if c in users.columns}
    return mask.set_values(out, values)


def deidentify_erp(erp: dict, crosswalk: DataFrame, settings: MaskSettings, fks=(),
                   company_name: str = "Demo Hospital") -> dict:
    """Mask an ERP copy with the crosswalk of the same run; tables it lacks are skipped."""
    out = truncate(dict(erp), ERP_UNUSED_TABLES)
    out = truncate_cascade(out, ERP_CASCADE_TABLES, fks)
    if "res_partner_address" in erp:
        out["res_partner_address"] = mask.mask_with_key(
            erp["res_partner_address"], {c: f"{c}-" for c in ("address1", "address2", "address3")}, F.col("partner_id"))
    if "res_users" in erp:
        out["res_users"] = mask_erp_users(erp["res_users"], settings)
    if "event_records" in erp:
        out["event_records"] = redact_sale_orders(erp["event_records"])
    if "mail_alias" in erp:
        out["mail_alias"] = mask.mask_with_key(erp["mail_alias"], {"alias_name": "alias-"}, F.col("id"))
    partner = erp["res_partner"]
    out["res_partner"] = (mask_partners_lite(partner, crosswalk) if settings.lite
                          else mask_partners_full(partner, crosswalk))
    if settings.lite and "res_company" in erp:
        out["res_company"] = mask.set_values(mask.null_out(erp["res_company"], ["logo_web"]), {"name": company_name})
    return out


ACCOUNT_CELLS = {"res_users": ["login", "password", "password_crypt"], "res_partner_address": ["address1", "address2", "address3"],
                 "mail_alias": ["alias_name"]}


def mask_accounts(users: DataFrame, addresses: DataFrame, aliases: DataFrame, crypt_value: str) -> dict[str, DataFrame]:
    """Label logins, addresses and mail aliases by id and reset every password; other columns stay.

    The login ``admin``, spelt exactly so, and missing logins are kept.
    Masking the result again changes nothing.
    """
    def label(word: str, key: str) -> Column:
        return F.concat(F.lit(f"{word}-"), F.col(key).cast("string"))

    login = F.when(F.col("login").isNull() | (F.col("login") == "admin"), F.col("login")).otherwise(label("user", "id"))
    return {
        "res_users": users.withColumns({"login": login, "password": F.lit(""), "password_crypt": F.lit(crypt_value)}),
        "res_partner_address": addresses.withColumns({c: label(c, "partner_id") for c in ACCOUNT_CELLS["res_partner_address"]}),
        "mail_alias": aliases.withColumn("alias_name", label("alias", "id")),
    }


def account_cells(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, id, column_name, value)`` for each cell that account masking covers."""
    parts = []
    for name, columns in ACCOUNT_CELLS.items():
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
        parts.append(tables[name].select(F.lit(name).alias("table_name"), "id", cells.alias("cell")).select("table_name", "id", "cell.*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


SEARCHED_FIELDS = ["title", "uri", "object", "tags"]
IDENTIFIER_WORD = "[A-Za-z0-9-]+"


def _outline(word: Column) -> Column:
    """Length of a word and whether it starts and ends in a digit, as one of at most 400 numbers."""
    starts, ends = (F.substring(word, at, 1).between("0", "9").cast("int") for at in (1, -1))
    return F.least(F.length(word), F.lit(99)) * 4 + starts * 2 + ends


def identity_leaks(events: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Where events still show a real identifier as a whole word, ignoring ASCII case.

    ``events`` are redacted first and re-delivered copies count once.  Returns
    ``event_id, field, identifier, category, hits``.  Words that no identifier
    resembles are dropped before any are moved between tasks, as each event
    has many and the same ones occur in most.
    """
    real = (identifiers.filter(F.trim("identifier").rlike(f"^{IDENTIFIER_WORD}$"))
            .select(F.upper(F.trim("identifier")).alias("identifier")))
    outlines = real.select(_outline(F.col("identifier")).alias("outline")).distinct()
    fields = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in SEARCHED_FIELDS]))
    words = (redact_sale_orders(events).select(F.col("id").alias("event_id"), "category", fields.alias("f"))
             .select("event_id", "category", "f.field",
                     F.posexplode(F.regexp_extract_all("f.value", F.lit(IDENTIFIER_WORD), F.lit(0))).alias("place", "word"))
             .withColumn("outline", _outline(F.col("word"))).join(F.broadcast(outlines), "outline", "left_semi")
             .select("event_id", "category", "field", "place", F.upper("word").alias("identifier")))
    # Spreading the matches by event leaves Spark free to split the join where one identifier is very frequent.
    shown = words.join(real, "identifier", "left_semi").repartition("event_id").distinct()
    return (shown.groupBy("event_id", "field", "identifier", "category")
            .agg(F.count(F.lit(1)).alias("hits")).select("event_id", "field", "identifier", "category", "hits"))
