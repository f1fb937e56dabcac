"""Job that extracts a small, referentially consistent demo snapshot. No data is masked."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardveil import catalog
from wardveil.errors import DataValidationError, require_settings
from wardveil.functions.lists import array_length
from wardveil.functions.measures import total
from wardveil.operators import Tables, union_all
from wardveil.operators.checks import ForeignKey, check_foreign_keys
from wardveil.operators.joins import keep_matching, lookup_join
from wardveil.operators.numbering import allocate_ids
from wardveil.sources.scratch import Scratch
from wardveil.sources.store import Store

# Foreign keys linking each table to a sampled person. Parents must precede their children.
PATIENT_FOREIGN_KEYS = (
    ForeignKey("person_name", "person_id", "person", "person_id"),
    ForeignKey("patient_identifier", "patient_id", "person", "person_id"),
    ForeignKey("encounter", "patient_id", "person", "person_id"),
    ForeignKey("lab_person", "uuid", "person", "uuid"),
    ForeignKey("res_partner", "partner_ref", "patient_identifier", "identifier"),
)


def sample_patients(person_df: DataFrame, one_in: int, scratch: Scratch) -> DataFrame:
    """Return the IDs and UUIDs of one in every ``one_in`` patients, rounding the sample size up.

    UUIDs are random, so taking the smallest gives an unbiased, reproducible sample without a seed.
    """
    if one_in < 1:
        raise ValueError(f"cannot pick one in {one_in}")
    patients_df = person_df.filter("is_patient").select("person_id", "uuid")
    ranked_df = allocate_ids(patients_df, "place", ["uuid", "person_id"], scratch)
    return ranked_df.filter(
        F.col("place") <= (ranked_df.count() + one_in - 1) // one_in
    ).drop("place")


def subset_tables(tables: Mapping[str, DataFrame], sample_df: DataFrame) -> Tables:
    """Filter the tables to the sampled people and their related records."""
    subset = {"person": sample_df}
    for fk in PATIENT_FOREIGN_KEYS:
        parent_keys_df = subset[fk.parent].select(fk.parent_column)
        id_column = catalog.ROW_IDS[fk.child]
        subset[fk.child] = keep_matching(
            tables[fk.child], fk.column, parent_keys_df, id_column
        )
    person_df = keep_matching(
        tables["person"], "person_id", sample_df.select("person_id"), "person_id"
    )
    return {**subset, "person": person_df}


def extract_demo_subset(
    spark: SparkSession, source: str, target: str, one_in: int = 10
) -> Tables:
    """Publish sampled patients and their records from all three databases; return the tables."""
    require_settings(source=source, target=target)
    store = Store(spark, source)
    tables = store.tables(["person", *(fk.child for fk in PATIENT_FOREIGN_KEYS)])
    with Scratch(spark) as scratch, Store(spark, target).draft(
        start_empty=True
    ) as draft:
        sample_df = sample_patients(tables["person"], one_in, scratch)
        written_tables = draft.write(
            subset_tables(tables, sample_df), (), store.partitioning(tables)
        )
        results = check_foreign_keys(written_tables, PATIENT_FOREIGN_KEYS).collect()
        violations = [row.child for row in results if row.orphan_rows]
        if violations:
            raise DataValidationError(
                f"records of nobody who was picked, in {', '.join(violations)}"
            )
    return written_tables


def count_records_per_person(subset: Mapping[str, DataFrame]) -> DataFrame:
    """Count the records of each type per person in a subset.

    Partners are aggregated by card number before the join to cardholders, which avoids a
    many-to-many join when multiple people and partners share a number.
    """
    one = F.lit(1).cast("bigint")
    person_id = F.col("patient_id").alias("person_id")
    person_df = subset["person"].select("person_id", "uuid")
    lab_counts_df = (
        subset["lab_person"].groupBy("uuid").agg(F.count("*").alias("lab_count"))
    )
    identifiers_df = subset["patient_identifier"].select(
        person_id, F.col("identifier").alias("partner_ref")
    )
    partner_counts_df = (
        subset["res_partner"]
        .groupBy("partner_ref")
        .agg(F.count("*").alias("partner_count"))
    )
    count_dfs = (
        subset["person_name"].select("person_id", one.alias("name_count")),
        identifiers_df.select("person_id", one.alias("identifier_count")),
        subset["encounter"].select(
            person_id,
            one.alias("encounter_count"),
            array_length("obs").alias("obs_count"),
        ),
        lookup_join(person_df, lab_counts_df, "uuid", "person_id").drop("uuid"),
        lookup_join(
            identifiers_df.distinct(), partner_counts_df, "partner_ref", "person_id"
        ).drop("partner_ref"),
    )
    combined_df = union_all(count_dfs, allow_missing=True)
    totals = (total(name).alias(name) for name in combined_df.columns[1:])
    return combined_df.groupBy("person_id").agg(*totals)
