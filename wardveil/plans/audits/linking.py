"""Record linkage and reconciliation across the clinical, lab and ERP databases."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardveil.catalog import LAB_CARD_TYPE, NAME_COLUMNS
from wardveil.functions import ColumnOrName
from wardveil.functions.conditions import any_of, first_label
from wardveil.functions.text import folded, full_name
from wardveil.operators import union_all
from wardveil.operators.graph import connected_components, build_star_edges
from wardveil.operators.joins import attach_lookup_struct, lookup_join
from wardveil.plans.masking import crosswalk, lab
from wardveil.sources.scratch import Scratch

TABLES = (*crosswalk.SOURCE_TABLES, "lab_person", "res_partner")

# Values that clerks enter when the card number is unknown. They are never used to link records.
PLACEHOLDERS = ("", "0000000")

_RECORD_KEY = ("db_name", "record_id")


def _select_records(
    df: DataFrame, database: str, row_id: str, *columns: ColumnOrName
) -> DataFrame:
    return df.select(
        F.lit(database).alias("db_name"), F.col(row_id).alias("record_id"), *columns
    )


def _nodes(tables: Mapping[str, DataFrame]) -> DataFrame:
    lab_cards = F.filter(
        "identities", lambda i: lab.IDENTITIES.has_type(i, LAB_CARD_TYPE)
    )
    lab_columns = ("uuid", lab_cards.identity_data.alias("cards"))
    record_dfs = (
        _select_records(tables["person"], "clinical", "person_id", "uuid"),
        _select_records(tables["lab_person"], "lab", "lab_person_id", *lab_columns),
        _select_records(
            tables["res_partner"],
            "erp",
            "partner_id",
            F.array("partner_ref").alias("cards"),
        ),
    )
    combined_df = union_all(record_dfs, allow_missing=True)
    return combined_df.withColumn("node", F.monotonically_increasing_id())


def _collect_link_keys(nodes_df: DataFrame, patient_identifier: DataFrame) -> DataFrame:
    """Return the UUIDs and card numbers that can link each node to other nodes."""
    people_df = nodes_df.filter(F.col("db_name") == "clinical")
    people_df = people_df.select(F.col("record_id").alias("person_id"), "node")
    identifiers_df = crosswalk.with_held_identifiers(people_df, patient_identifier)
    key_dfs = (
        nodes_df.select("node", F.lit(False), "uuid"),
        nodes_df.select("node", F.lit(True), F.explode("cards")),
        identifiers_df.select("node", F.lit(True), "old_identifier"),
    )
    link_keys_df = union_all(df.toDF("node", "is_card", "value") for df in key_dfs)
    return link_keys_df.withColumn("value", folded("value")).filter(
        ~F.col("value").isin(*PLACEHOLDERS)
    )


def link_identities(tables: Mapping[str, DataFrame], scratch: Scratch) -> DataFrame:
    """Return each record with the lowest record key and the size of its identity group.

    A group is a connected component of records linked by shared UUIDs or card numbers.
    """
    nodes_df = scratch.keep(_nodes(tables))
    link_keys_df = scratch.keep(
        _collect_link_keys(nodes_df, tables["patient_identifier"])
    )
    components_df = connected_components(
        build_star_edges(link_keys_df, "node", ["is_card", "value"]), scratch
    )
    members_df = nodes_df.select(*_RECORD_KEY, "node").join(
        components_df, "node", "left"
    )
    members_df = members_df.withColumn("component", F.coalesce("component", "node"))
    groups_df = members_df.groupBy("component").agg(
        F.min(F.struct(*_RECORD_KEY)).alias("first"), F.count("*").alias("group_size")
    )
    return lookup_join(members_df, groups_df, "component", "node", "inner").select(
        *_RECORD_KEY,
        F.col("first.db_name").alias("group_db"),
        F.col("first.record_id").alias("group_id"),
        "group_size",
    )


def _get_patient_exclusion_reasons(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each patient's first reason for exclusion from the crosswalk, or null if eligible."""
    identifiers_df = tables["patient_identifier"].select(
        F.col("patient_id").alias("person_id")
    )
    names_df = tables["person_name"].filter(crosswalk.is_current()).select("person_id")
    reasons = {
        "no_identifier": F.col("carded").isNull(),
        "no_name": F.col("named").isNull(),
        "no_address": ~F.col("housed"),
    }
    return (
        tables["person"]
        .filter("is_patient")
        .select("person_id", "uuid", crosswalk.has_address("any").alias("housed"))
        .join(
            identifiers_df.distinct().withColumn("carded", F.lit(True)),
            "person_id",
            "left",
        )
        .join(names_df.distinct().withColumn("named", F.lit(True)), "person_id", "left")
        .select("person_id", "uuid", first_label(reasons).alias("gap"))
    )


def _filter_unlinked(
    records_df: DataFrame, candidates_df: DataFrame, key: str
) -> DataFrame:
    """Return records with no eligible match on ``key``, with the lowest-ID candidate's reason."""
    sort_key = F.struct(F.col("gap").isNotNull(), "person_id", "gap")
    best_match_df = candidates_df.groupBy(key).agg(F.min(sort_key).alias("best"))
    reasons = {"no_key": F.col(key).isNull(), "no_patient": F.col("best").isNull()}
    reason = first_label(reasons, F.col("best.gap"))
    unlinked_df = lookup_join(records_df, best_match_df, key, "record_id").filter(
        reason.isNotNull()
    )
    return unlinked_df.select(*_RECORD_KEY, "best.person_id", reason.alias("reason"))


def find_unlinked_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return lab patients and partners that masking cannot link to a patient, with the reason."""
    patients_df = _get_patient_exclusion_reasons(tables)
    identifiers_df = crosswalk.with_held_identifiers(
        patients_df, tables["patient_identifier"]
    )
    lab_patients_df = tables["lab_person"].filter(F.col("lab_patient_id").isNotNull())
    card_number = F.col("partner_ref").alias("old_identifier")
    lab_df = _select_records(lab_patients_df, "lab", "lab_person_id", "uuid")
    erp_df = _select_records(tables["res_partner"], "erp", "partner_id", card_number)
    return _filter_unlinked(lab_df, patients_df, "uuid").union(
        _filter_unlinked(erp_df, identifiers_df, "old_identifier")
    )


def _normalize_name(name: ColumnOrName) -> Column:
    return F.regexp_replace(folded(name), " {2,}", " ").alias("name")


def _compare_copies(copies_df: DataFrame, people_df: DataFrame, key: str) -> DataFrame:
    """Join copies to people on ``key`` and return mismatches, ignoring columns the copies lack."""
    joined_df = attach_lookup_struct(
        copies_df, people_df, {key: key}, "person", "record_id"
    )
    flags = {}
    for field in ("name", "birthdate", "gender"):
        differs = ~F.equal_null(field, f"person.{field}")
        flags[f"{field}_differs"] = (
            differs if field in copies_df.columns else F.lit(False)
        )
    mismatched_df = joined_df.filter(
        F.col("person").isNotNull() & any_of(flags.values())
    ).withColumns(flags)
    return mismatched_df.select(*_RECORD_KEY, "person.person_id", *flags)


def find_mismatched_copies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return lab and ERP records that differ from the clinical name, birthdate or gender."""
    name = _normalize_name(full_name(*NAME_COLUMNS))
    people_df = (
        tables["person"]
        .join(crosswalk.current_names(tables["person_name"]), "person_id", "left")
        .select("person_id", "uuid", name, "birthdate", "gender")
    )
    identifiers_df = crosswalk.with_held_identifiers(
        people_df, tables["patient_identifier"]
    )
    lab_columns = (
        "uuid",
        _normalize_name(full_name("first_name", "middle_name", "last_name")),
        F.col("birth_date").alias("birthdate"),
        "gender",
    )
    erp_columns = (
        F.col("partner_ref").alias("old_identifier"),
        _normalize_name("partner_name"),
        "birthdate",
    )
    lab_df = _select_records(tables["lab_person"], "lab", "lab_person_id", *lab_columns)
    erp_df = _select_records(tables["res_partner"], "erp", "partner_id", *erp_columns)
    card_lookup_df = crosswalk.lowest_holders(identifiers_df, ["name", "birthdate"])
    return union_all(
        [
            _compare_copies(lab_df, people_df, "uuid"),
            _compare_copies(erp_df, card_lookup_df, "old_identifier"),
        ]
    )
