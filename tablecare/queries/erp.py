"""Jobs over the billing tables: partner masking, the crosswalk's reach, events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.operators.link import crosswalk_by_identifier, full_name
from tablecare.plans import anonymise as anon_plan
from tablecare.plans import erp as erp_plan
from tablecare.plans import purge as purge_plan
from tablecare.plans import sales as sales_plan
from tablecare.queries.common import demo_settings, emr_tables, table
from tablecare.queries.emr import masked_crosswalk, plain_crosswalk
from tablecare.queries.masking_sql import PLAIN_CROSSWALK_CTES, masked_crosswalk_ctes
from tablecare.session import run_dir
from tablecare.sources.tables import read_table, write_tables

PARTNER_COLUMNS = ["id", "name", "ref", "local_name", "birthdate", "customer", "supplier",
                   "image", "image_medium", "image_small"]
LITE_PARTNER_COLUMNS = ["id", "name", "ref", "local_name", "birthdate", "city", "zip", "email", "website",
                        "phone", "image", "image_medium", "image_small"]
EVENT_COLUMNS = ["id", "uuid", "title", "category", "timestamp", "uri", "object", "tags"]


def _lite_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    from tablecare.plans.emr import mask_names, mask_persons, new_identifiers
    from tablecare.operators.link import build_crosswalk
    t = emr_tables(spark, root)
    s = demo_settings("lite")
    return build_crosswalk(mask_persons(t["person"], s), new_identifiers(t["patient_identifier"], s),
                           mask_names(t["person_name"], s), t["patient_identifier"], t["person"],
                           addresses=t["person_address"])


def masked_erp(spark: SparkSession, root: str, profile: str, accounts: dict | None = None, references=()) -> dict:
    """Mask the billing copy, with further tables of it if given, and write it; returns all tables as read back.

    ``references`` are ``(child, parent)`` table pairs along which emptied tables take others with them.
    """
    xw = masked_crosswalk(spark, root) if profile == "full" else _lite_crosswalk(spark, root)
    erp = {"res_partner": table(spark, root, "res_partner"), "event_records": table(spark, root, "event_records")} | (accounts or {})
    masked = erp_plan.deidentify_erp(erp, xw, demo_settings(profile), references)
    target = run_dir(spark, f"erp-{profile}")
    write_tables(masked, target)
    return {name: read_table(spark, target, name) for name in masked}


def masked_partners(spark: SparkSession, root: str, accounts: dict | None = None, references=()) -> DataFrame:
    """Full ERP masking of a copy (tables written), with its users, addresses and aliases if given; returns the masked partners."""
    return masked_erp(spark, root, "full", accounts, references)["res_partner"].select(*PARTNER_COLUMNS)


def lite_masked_partners(spark: SparkSession, root: str, accounts: dict | None = None, references=()) -> DataFrame:
    """Lite ERP masking of a copy (tables written), likewise; returns the masked partners."""
    return masked_erp(spark, root, "lite", accounts, references)["res_partner"].select(*LITE_PARTNER_COLUMNS)


def _partner_sql(lite: bool, label_unmatched: bool = False) -> str:
    hit_name = ("CASE WHEN hit THEN x_name WHEN supplier THEN 'Supplier-' || CAST(id AS VARCHAR) "
                "WHEN ref IS NULL THEN 'Partner-' || CAST(id AS VARCHAR) "
                "WHEN len(user_ids) > 0 THEN 'User ' || CAST(list_min(user_ids) AS VARCHAR) ELSE name END"
                if lite else
                ("CASE " + ("WHEN ref IS NOT NULL AND NOT hit THEN 'Partner-' || CAST(id AS VARCHAR) "
                            if label_unmatched else "")
                 + "WHEN len(user_ids) > 0 THEN 'User ' || CAST(list_min(user_ids) AS VARCHAR) "
                 "WHEN hit THEN x_name ELSE name END"))
    cols = [f"{hit_name} AS name", "CASE WHEN hit THEN x_identifier END AS ref",
            "CASE WHEN hit THEN '' ELSE local_name END AS local_name",
            "CASE WHEN hit THEN x_birth ELSE birthdate END AS birthdate"]
    if lite:
        cols += [f"'{c}-' || CAST(id AS VARCHAR) AS {c}" for c in erp_plan.CONTACT_COLUMNS]
        cols += ["CAST(NULL AS BLOB) AS image", "CAST(NULL AS BLOB) AS image_medium", "CAST(NULL AS BLOB) AS image_small"]
    else:
        cols += ["customer", "supplier", "image", "CAST(NULL AS BLOB) AS image_medium",
                 "CAST(NULL AS BLOB) AS image_small"]
    return f"""
{masked_crosswalk_ctes(lite)},
xi AS (
    SELECT old_identifier, identifier, birthdate,
           coalesce(given_name, '') || ' ' || coalesce(middle_name, '') || ' ' || coalesce(family_name, '') AS x_name
    FROM crosswalk QUALIFY row_number() OVER (PARTITION BY old_identifier ORDER BY uuid) = 1
),
pj AS (
    SELECT p.*, xi.old_identifier IS NOT NULL AS hit, xi.identifier AS x_identifier, xi.birthdate AS x_birth, xi.x_name
    FROM res_partner p LEFT JOIN xi ON xi.old_identifier = p.ref
),
masked_partner AS (SELECT id, {', '.join(cols)} FROM pj)"""


MASKED_PARTNERS_SQL = f"WITH {_partner_sql(False)} SELECT * FROM masked_partner"
LITE_MASKED_PARTNERS_SQL = f"WITH {_partner_sql(True)} SELECT * FROM masked_partner"


def unmatched_partners(spark: SparkSession, root: str) -> DataFrame:
    """Partners whose ref matches no crosswalk identifier and would keep their real name."""
    return anon_plan.unmatched_partner_refs(table(spark, root, "res_partner"), plain_crosswalk(spark, root))


UNMATCHED_PARTNERS_SQL = f"""
WITH {PLAIN_CROSSWALK_CTES}
SELECT id, ref, name FROM res_partner WHERE ref IS NOT NULL AND ref NOT IN (SELECT old_identifier FROM crosswalk)"""


def pseudonymous_top_customers(spark: SparkSession, root: str) -> DataFrame:
    """Top ten customers by confirmed revenue, showing only masked names and new refs."""
    return anon_plan.pseudonymous_top_customers(emr_tables(spark, root), table(spark, root, "res_partner"),
                                                table(spark, root, "sale_report"), demo_settings())


PSEUDONYMOUS_TOP_CUSTOMERS_SQL = f"""
WITH {_partner_sql(False, label_unmatched=True)},
per AS (
    SELECT partner_id, count(DISTINCT order_id) AS orders, sum(price_subtotal) AS revenue
    FROM sale_report WHERE state NOT IN ('draft', 'sent', 'cancel') GROUP BY partner_id
),
top AS (SELECT row_number() OVER (ORDER BY revenue DESC, partner_id) AS rank, * FROM per ORDER BY rank LIMIT 10)
SELECT top.rank, top.partner_id, m.name, m.ref, top.orders, CAST(top.revenue AS DECIMAL(18,2)) AS revenue
FROM top LEFT JOIN masked_partner m ON m.id = top.partner_id"""


def identity_mismatches(masked_person: DataFrame, masked_ids: DataFrame, partner: DataFrame,
                        masked_partner: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Partners whose masked ref or name differs from the crosswalk identity, or whose
    EMR patient does not hold that identifier as its only preferred one."""
    xi = (crosswalk.groupBy("old_identifier")
          .agg(F.min(F.struct("uuid", "identifier", full_name().alias("expected_name"))).alias("x"))
          .select(F.col("old_identifier").alias("ref"), "x.uuid", F.col("x.identifier").alias("expected_ref"),
                  "x.expected_name"))
    expected = partner.select("id", "ref").join(xi, "ref").drop("ref")
    got = masked_partner.select("id", F.col("ref").alias("masked_ref"), F.col("name").alias("masked_name"))
    held = (masked_ids.filter(F.col("preferred") == 1).groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("n_preferred"), F.min("identifier").alias("held"))
            .join(masked_person.select(F.col("person_id").alias("patient_id"), "uuid"), "patient_id"))
    joined = expected.join(got, "id", "left").join(held.drop("patient_id"), "uuid", "left")
    bad = (~F.col("masked_ref").eqNullSafe(F.col("expected_ref"))
           | ~F.col("masked_name").eqNullSafe(F.col("expected_name"))
           | ~F.coalesce(F.col("n_preferred") == 1, F.lit(False))
           | ~F.col("held").eqNullSafe(F.col("expected_ref")))
    return joined.filter(bad).select("id", F.col("masked_ref").alias("ref"), "expected_ref")


def check_identity_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Run the full pseudonymisation, read the written copies back, and list identity mismatches."""
    emr = emr_tables(spark, root)
    partner = table(spark, root, "res_partner")
    erp = {"res_partner": partner, "event_records": table(spark, root, "event_records")}
    target = run_dir(spark, "anonymise-check")
    result = anon_plan.anonymise(emr, {}, erp, demo_settings(), target=target)
    emr_out, erp_out = f"{target}/emr", f"{target}/erp"
    return identity_mismatches(read_table(spark, emr_out, "person"), read_table(spark, emr_out, "patient_identifier"),
                               partner, read_table(spark, erp_out, "res_partner"), result.crosswalk)


NO_MISMATCHES_SQL = "SELECT CAST(NULL AS BIGINT) AS id, CAST(NULL AS VARCHAR) AS ref, CAST(NULL AS VARCHAR) AS expected_ref WHERE FALSE"


def redacted_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event with the customer id hidden inside sale-order payloads."""
    return erp_plan.redact_sale_orders(table(spark, root, "event_records")).select(*EVENT_COLUMNS)


REDACTED_EVENTS_SQL = """
SELECT id, uuid, title, category, timestamp, uri,
       CASE WHEN category = 'sale_order'
            THEN regexp_replace(object, '"customerId": "[^"]*"', '"customerId": "XXX123456"', 'g')
            ELSE object END AS object,
       tags
FROM event_records"""


def remaining_events(spark: SparkSession, root: str) -> DataFrame:
    """Events left after dropping patient and encounter (any case) and product events."""
    events = table(spark, root, "event_records")
    return purge_plan.purge_erp_events(purge_plan.purge_emr_events(events)).select(*EVENT_COLUMNS)


REMAINING_EVENTS_SQL = """
SELECT * FROM event_records
WHERE NOT coalesce(lower(category) IN ('patient', 'encounter'), false) AND NOT coalesce(category = 'product', false)"""


def identity_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Real patient identifiers that the redacted change feed still shows."""
    return erp_plan.identity_leaks(table(spark, root, "event_records"), table(spark, root, "patient_identifier"))


IDENTITY_LEAKS_SQL = f"""
WITH e AS (SELECT DISTINCT id, title, category, uri, object, tags FROM ({REDACTED_EVENTS_SQL})),
f AS (SELECT id, category, unnest(['title', 'uri', 'object', 'tags']) AS field, unnest([title, uri, object, tags]) AS value FROM e),
w AS (SELECT id, category, field, upper(unnest(regexp_extract_all(value, '[A-Za-z0-9-]+'))) AS identifier FROM f),
r AS (SELECT DISTINCT upper(trim(identifier)) AS identifier FROM patient_identifier WHERE regexp_full_match(trim(identifier), '[A-Za-z0-9-]+'))
SELECT id AS event_id, field, identifier, category, count(*) AS hits FROM w JOIN r USING (identifier) GROUP BY ALL"""
