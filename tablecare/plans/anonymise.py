"""Pseudonymise all three databases with one substitute identity per patient.

The EMR run produces the crosswalk; the LAB and ERP copies are masked from
that same crosswalk, which is cached for the run only and never written to
lasting storage.  With a target folder the masked EMR tables are written
first and the crosswalk is rebuilt from them as read back, so the masking
runs once and later steps start from stored tables, not from its lineage.  Every output table is written whole (overwrite), and all
draws are keyed, so a rerun after a stop part-way gives exactly the tables
of an uninterrupted run whatever the stopped run left behind.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.operators.link import update_from
from tablecare.operators.aggregate import build_pool
from tablecare.plans import sales as sales_plan
from tablecare.plans.emr import (
    deidentify_emr,
    emr_crosswalk,
    identifier_prefixes,
    mask_names,
    mask_persons,
    new_identifiers,
)
from tablecare.plans.erp import mask_partners_full
from tablecare.plans.erp import deidentify_erp
from tablecare.plans.lab import deidentify_lab
from tablecare.plans.refresh import keep_identities, patients_since
from tablecare.plans.settings import MaskSettings
from tablecare.session import materialize
from tablecare.sources.tables import read_tables, reads_from, write_tables


@dataclass
class AnonymiseResult:
    """What a run returns: the crosswalk (recomputable from the masked tables),
    the masked tables (as written, when a target was given), the partners and
    LAB patients the crosswalk missed, and, where an earlier crosswalk was
    given, the patients new since then."""

    crosswalk: DataFrame
    emr: dict
    lab: dict
    erp: dict
    unmatched_partners: DataFrame
    unmatched_lab_patients: DataFrame | None
    new_patients: DataFrame | None = None


def unmatched_partner_refs(partner: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Partners with a ref that equals no crosswalk old identifier (exact match)."""
    known = crosswalk.select(F.col("old_identifier").alias("ref")).distinct()
    return partner.filter(F.col("ref").isNotNull()).join(known, "ref", "left_anti").select("id", "ref", "name")


def label_unmatched_partners(masked: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Replace the kept real names of unmatched patient partners with a label."""
    labels = unmatched.select("id", F.concat(F.lit("Partner-"), F.col("id").cast("string")).alias("_label"))
    return update_from(masked, labels, "id", "id", {"name": "_label"})


LAB_NAMES = ("first_name", "middle_name", "last_name")


def unmatched_lab_patients(lab: dict, crosswalk: DataFrame) -> DataFrame | None:
    """``(id, uuid)`` of the LAB patients whose uuid the crosswalk lacks, from the patient table or else the flat view."""
    patients = lab.get("patient", lab.get("patient_view"))
    if patients is None:
        return None
    known = crosswalk.select(F.col("old_uuid").alias("uuid"))
    return patients.select("id", "uuid").join(known, "uuid", "left_anti").select("id", "uuid")


def label_unmatched_lab_names(masked: dict, lab: dict, crosswalk: DataFrame) -> dict:
    """Label the names that LAB patients unknown to the medical records would keep, in ``person`` and the flat view.

    A person whom several patients refer to is labelled if none of them is known.
    """
    out = dict(masked)

    def labels(key: str) -> dict:
        return {c: F.concat(F.lit(f"{c}-"), F.col(key).cast("string")) for c in LAB_NAMES}

    if "patient" in lab and "person" in lab:
        patients, known = lab["patient"].select("person_id", "uuid"), crosswalk.select(F.col("old_uuid").alias("uuid"))
        missed = (patients.join(known, "uuid", "left_anti").select("person_id").distinct()
                  .join(patients.join(known, "uuid", "left_semi").select("person_id"), "person_id", "left_anti"))
        named = missed.select("person_id", *[v.alias(c) for c, v in labels("person_id").items()])
        out["person"] = update_from(masked["person"], named, "id", "person_id", {c: c for c in LAB_NAMES})
    if "patient_view" in masked:
        out["patient_view"] = masked["patient_view"].withColumns(
            {c: F.when(F.col("matched"), F.col(c)).otherwise(v) for c, v in labels("id").items()})
    return out


def _stored(tables: dict, folder: str) -> dict:
    """Write each table whole under ``folder`` and return the tables as read back."""
    write_tables(tables, folder)
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    return read_tables(spark, folder, list(tables))


def anonymise(emr: dict, lab: dict, erp: dict, settings: MaskSettings, target: str | None = None,
              erp_fks=(), earlier: DataFrame | None = None) -> AnonymiseResult:
    """Run EMR, then LAB and ERP from one crosswalk; write everything under ``target``.

    ``target`` receives ``emr/``, ``lab/`` and ``erp/`` folders of parquet
    tables, each table overwritten whole.  Inputs are never read from the
    target.  Returns the crosswalk and the unmatched partners and patients.

    With the crosswalk of an ``earlier`` run, the patients in it keep their
    identity in all three copies, and the new ones are reported.
    """
    def masked_emr_copy(pool: DataFrame | None = None) -> dict:
        masked, _ = deidentify_emr(emr, settings, pool)
        return masked if earlier is None else keep_identities(masked, emr, earlier, settings)

    if target is not None:
        for group in (emr, lab, erp):
            for name, df in group.items():
                if reads_from(df, target):
                    raise ValueError(f"input table {name} is read from the output folder {target}")
    if target is not None:
        # The pool is read twice (its size and the draws); cache it for the EMR write only.
        pool = build_pool(emr["person_name"]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            masked_emr = _stored(masked_emr_copy(pool), os.path.join(target, "emr"))
        finally:
            pool.unpersist()
    else:
        masked_emr = masked_emr_copy()
    crosswalk = emr_crosswalk(masked_emr, emr, settings.lite)
    cached = crosswalk.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        masked_lab = deidentify_lab(lab, cached, settings)
        masked_erp = deidentify_erp(erp, cached, settings, fks=erp_fks)
        unmatched = unmatched_partner_refs(erp["res_partner"], cached)
        masked_erp["res_partner"] = label_unmatched_partners(masked_erp["res_partner"], unmatched)
        masked_lab = label_unmatched_lab_names(masked_lab, lab, cached)
        if target is not None:
            masked_lab = _stored(masked_lab, os.path.join(target, "lab"))
            masked_erp = _stored(masked_erp, os.path.join(target, "erp"))
    finally:
        cached.unpersist()
    return AnonymiseResult(crosswalk, masked_emr, masked_lab, masked_erp, unmatched, unmatched_lab_patients(lab, crosswalk),
                           None if earlier is None else patients_since(crosswalk, earlier))


def pseudonymous_top_customers(emr: dict, partner: DataFrame, sales: DataFrame, settings: MaskSettings,
                               n: int = 10) -> DataFrame:
    """The ``n`` customers with the most confirmed revenue, shown only by their substitute identity.

    Ranking comes first.  Then only the ranked partners, and the persons
    holding one of their refs as an old identifier, are masked.  The name
    pool and the identifier prefixes are still built from the whole tables,
    so every substitute identity is exactly the one a full run gives.  The
    ranking is at most ``n`` rows, so it is brought to the driver once and
    its partner ids become a literal filter that reaches the partner scan;
    their refs (at most ``n``, partner ids being unique) are broadcast.
    The persons that hold them are joined by Spark's own size-checked
    choice, since a repeated identifier may have many holders, and are
    stored once because three branches read them.
    """
    ranking = sales_plan.rank_customers(sales, n)
    top = sales.sparkSession.createDataFrame(ranking.collect(), ranking.schema)
    ranked = partner.filter(F.col("id").isin([r["partner_id"] for r in top.collect()]))
    refs = ranked.select(F.col("ref").alias("identifier")).filter(F.col("identifier").isNotNull()).distinct()
    ids = emr["patient_identifier"]
    holders = materialize(ids.join(F.broadcast(refs), "identifier", "left_semi")
                          .select(F.col("patient_id").alias("person_id")).distinct(), "ref-holders")
    person = emr["person"].join(holders, "person_id", "left_semi")
    names = emr["person_name"].join(holders, "person_id", "left_semi")
    held_ids = ids.join(holders.withColumnRenamed("person_id", "patient_id"), "patient_id", "left_semi")
    masked = {
        "person": mask_persons(person, settings),
        "person_name": mask_names(names, settings, pool=build_pool(emr["person_name"])),
        "patient_identifier": new_identifiers(held_ids, settings, emr.get("patient_identifier_type"),
                                              prefixes=identifier_prefixes(ids, settings)),
    }
    crosswalk = emr_crosswalk(masked, {"person": person, "patient_identifier": held_ids})
    shown = label_unmatched_partners(mask_partners_full(ranked, crosswalk), unmatched_partner_refs(ranked, crosswalk))
    return sales_plan.top_customers(sales, shown, n, top=top)
