"""Job that erases individual patients and their related records across all three databases."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardveil import catalog
from wardveil.errors import require_settings
from wardveil.operators import Tables, union_all
from wardveil.operators.joins import (
    drop_matching,
    flag_matching,
    keep_matching,
    split_matching,
)
from wardveil.plans.purging.purge import staff_ids, user_partner_ids
from wardveil.session import run_concurrently
from wardveil.sources.scratch import Scratch
from wardveil.sources.store import Store

# Audit table with the ``table_name`` and ``row_id`` of every erased record.
ERASED = "erased_records"

_TABLES = (
    *(name for names in catalog.TABLES_BY_DATABASE.values() for name in names),
    "user_account",
)


def _people_to_erase(tables: Mapping[str, DataFrame], condition: Column) -> DataFrame:
    is_erasable = F.col("is_patient") & (F.col("person_id") != catalog.SYSTEM_PERSON_ID)
    people = (
        tables["person"].filter(is_erasable & condition).select("person_id", "uuid")
    )
    return drop_matching(people, "person_id", union_all(staff_ids(tables)), "person_id")


def _partners_to_erase(
    tables: Mapping[str, DataFrame], person_ids: DataFrame
) -> DataFrame:
    """Return the IDs of partners whose card number belongs only to erased patients."""
    cards = flag_matching(
        tables["patient_identifier"],
        "patient_id",
        person_ids,
        "erased",
        "patient_identifier_id",
    )
    erased_cards = (
        cards.groupBy("identifier")
        .agg(F.bool_and("erased").alias("erased"))
        .filter("erased")
    )
    partners = tables["res_partner"].select("partner_id", "partner_ref")
    partners = partners.filter(F.col("partner_id") != catalog.COMPANY_PARTNER_ID)
    matched_partners = keep_matching(
        partners, "partner_ref", erased_cards.select("identifier"), "partner_id"
    )
    user_partners = user_partner_ids(tables).distinct()
    return matched_partners.select("partner_id").join(
        user_partners, "partner_id", "left_anti"
    )


def erase_patients(
    tables: Mapping[str, DataFrame], condition: Column, scratch: Scratch
) -> Tables:
    """Return the tables without patients matching ``condition``, plus an audit of erased records.

    Staff, providers, users' partners, the company and the system person are never erased.
    """
    people = scratch.keep(_people_to_erase(tables, condition))
    person_ids = people.select("person_id")
    partner_ids = scratch.keep(_partners_to_erase(tables, person_ids))
    lab_patients = tables["lab_person"].filter(~F.col("is_provider"))
    lab_matches = keep_matching(
        lab_patients, "uuid", people.select("uuid"), "lab_person_id"
    )
    delete_keys = {
        "person": ("person_id", person_ids),
        "person_name": ("person_id", person_ids),
        "patient_identifier": ("patient_id", person_ids),
        "encounter": ("patient_id", person_ids),
        "lab_person": (
            "lab_person_id",
            scratch.keep(lab_matches.select("lab_person_id")),
        ),
        "res_partner": ("partner_id", partner_ids),
        "erp_document": ("partner_id", partner_ids),
        "erp_line": ("partner_id", partner_ids),
    }

    def split_table(name: str) -> tuple[DataFrame, DataFrame]:
        return split_matching(
            tables[name], *delete_keys[name], catalog.ROW_IDS[name], scratch
        )

    remaining, audit_dfs = dict(tables), []
    for name, (erased, retained) in run_concurrently(
        people.sparkSession, delete_keys, split_table
    ).items():
        remaining[name] = retained
        erased_ids = erased.select(F.lit(name), catalog.ROW_IDS[name])
        audit_dfs.append(erased_ids.toDF("table_name", "row_id"))
    return {**remaining, ERASED: union_all(audit_dfs)}


def erase_voided_patients(spark: SparkSession, source: str, target: str) -> Tables:
    """Erase voided patients, then atomically publish and return the affected tables.

    Other tables in the target are preserved, so it can be a branch of the source, or the source
    itself unless that is a plain export. Events and load journals are among the preserved tables:
    references to erased patients are not removed from them.
    """
    require_settings(source=source, target=target)
    store = Store(spark, source)
    target_store = Store(spark, target)
    target_store.expect_no_plain_files(_TABLES)
    with Scratch(spark) as scratch, target_store.draft() as draft:
        remaining = erase_patients(store.tables(_TABLES), F.col("voided") == 1, scratch)
        return draft.write(remaining, partition_by=store.partitioning(_TABLES))
