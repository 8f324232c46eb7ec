"""DuckDB statements of what the EMR masking computes, as common table expressions.

They restate the masks in plain SQL (same keyed draws, same pool order) so
the Spark jobs can be compared row for row.
"""

from __future__ import annotations

from tablecare.queries.common import (
    sql_draw_index,
    sql_draw_whole,
    sql_fair_flag,
    sql_keyed_uuid,
)

AS_OF_DATE = "DATE '2027-01-01'"

NAME_POOL_CTE = """
pool_parts AS (
    SELECT trim(n, ' ') AS name
    FROM (SELECT unnest([given_name, middle_name, family_name]) AS n FROM person_name)
    WHERE n IS NOT NULL
),
pool_entries AS (
    SELECT lower(name) AS name_key, min(name) AS name FROM pool_parts GROUP BY lower(name)
),
pool AS (
    SELECT row_number() OVER (ORDER BY sha256(name_key), name_key) AS rid, name FROM pool_entries
),
pool_size AS (SELECT count(*) AS n FROM pool)"""


def masked_names_cte(max_len: int | None = None) -> str:
    name = "pool.name" if max_len is None else f"substring(pool.name, 1, {max_len})"
    return f"""
masked_name AS (
    SELECT p.person_name_id, p.person_id, p.preferred,
           {name} AS given_name, {name} AS middle_name, {name} AS family_name,
           p.voided, p.date_created, p.uuid
    FROM person_name p CROSS JOIN pool_size
    LEFT JOIN pool ON pool.rid = {sql_draw_index('name', 'p.person_id', 'pool_size.n')}
)"""


def masked_person_cte(as_of: str = AS_OF_DATE) -> str:
    """Masked persons, their age taken at the SQL date ``as_of``."""
    age = f"date_diff('day', birthdate, {as_of})"
    limit = f"(CASE WHEN {age} >= 5476 THEN 182 WHEN {age} >= 1825 THEN 91 ELSE 30 END)"
    return f"""
jittered AS (
    SELECT person_id, uuid, gender,
           CAST(birthdate - CAST({sql_draw_whole('birthdate', 'person_id', '0', limit)} AS INTEGER) AS DATE) AS birthdate,
           {sql_fair_flag('estimated', 'person_id')} AS birthdate_estimated,
           dead,
           death_date + to_days(CAST({sql_draw_whole('death', 'person_id', '-91', '0')} AS INTEGER)) AS shifted_death,
           voided, creator, date_created, date_changed
    FROM person
),
masked_person AS (
    SELECT person_id, uuid, gender, birthdate, birthdate_estimated, dead,
           CASE WHEN birthdate IS NOT NULL AND shifted_death < CAST(birthdate AS TIMESTAMP)
                THEN CAST(birthdate AS TIMESTAMP) ELSE shifted_death END AS death_date,
           voided, creator, date_created, date_changed
    FROM jittered
)"""


MASKED_PERSON_CTE = masked_person_cte()

NEW_IDENTIFIERS_CTE = f"""
id_prefixes AS (
    SELECT DISTINCT upper(substr(identifier, 1, 3)) AS prefix
    FROM patient_identifier
    WHERE identifier_type = 3 AND upper(substr(identifier, 1, 3)) IS NOT NULL
),
numbered_prefixes AS (
    SELECT prefix, row_number() OVER (ORDER BY sha256(prefix), prefix) AS pid FROM id_prefixes
),
prefix_count AS (SELECT count(*) AS n FROM numbered_prefixes),
patients AS (SELECT DISTINCT patient_id FROM patient_identifier),
new_ids AS (
    SELECT pt.patient_id,
           np.prefix || CAST(pt.patient_id AS VARCHAR) AS identifier,
           CAST(3 AS BIGINT) AS identifier_type, CAST(1 AS BIGINT) AS location_id,
           1 AS preferred, CAST(1 AS BIGINT) AS creator,
           TIMESTAMP '2008-01-01 00:00:00' AS date_created, 0 AS voided,
           {sql_keyed_uuid('identifier-uuid', 'pt.patient_id')} AS uuid
    FROM patients pt CROSS JOIN prefix_count
    LEFT JOIN numbered_prefixes np ON np.pid = {sql_draw_index('prefix', 'pt.patient_id', 'prefix_count.n')}
)"""


def crosswalk_cte(person: str, names: str, new_ids: str, lite: bool = False) -> str:
    """The crosswalk over the given person, name and new-identifier relations."""
    address = ("\n      AND xp.person_id IN (SELECT person_id FROM person_address WHERE preferred = 1)"
               if lite else "")
    return f"""
xw_fresh AS (
    SELECT patient_id AS person_id, min(identifier) AS identifier
    FROM {new_ids} WHERE preferred = 1 AND voided = 0 GROUP BY patient_id
),
xw_name AS (
    SELECT person_id, given_name, middle_name, family_name
    FROM {names} WHERE preferred = 1 AND voided = 0
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY person_name_id) = 1
),
xw_old AS (
    SELECT DISTINCT patient_id AS person_id, identifier AS old_identifier
    FROM patient_identifier WHERE identifier IS NOT NULL
),
crosswalk AS (
    SELECT xp.uuid, op.uuid AS old_uuid, o.old_identifier, f.identifier,
           n.given_name, n.middle_name, n.family_name,
           xp.birthdate, CAST(xp.death_date AS DATE) AS death_date, xp.gender
    FROM {person} xp
    JOIN xw_fresh f ON f.person_id = xp.person_id
    JOIN xw_name n ON n.person_id = xp.person_id
    JOIN xw_old o ON o.person_id = xp.person_id
    JOIN person op ON op.person_id = xp.person_id
    WHERE TRUE{address}
)"""


def masked_crosswalk_ctes(lite: bool = False, as_of: str = AS_OF_DATE) -> str:
    """Every CTE needed for ``crosswalk`` after full or lite masking."""
    return ",".join([NAME_POOL_CTE, masked_names_cte(20 if lite else None), masked_person_cte(as_of),
                     NEW_IDENTIFIERS_CTE, crosswalk_cte("masked_person", "masked_name", "new_ids", lite)])


# Without masking: real keys linked to themselves (the preferred unvoided identifier is the "new" one).
PLAIN_CROSSWALK_CTES = crosswalk_cte("person", "person_name", "patient_identifier")
