"""Uniqueness checks for the keys that masking, linking and loading rely on."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardveil import catalog
from wardveil.operators import union_all
from wardveil.operators.checks import check_unique
from wardveil.plans.masking.crosswalk import is_current

TABLES = (
    "patient_identifier",
    "person_name",
    "lab_person",
    "res_partner",
    "user_account",
    "event_records",
)


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each ``key_value`` that fails a uniqueness check, with its row count."""
    identifiers_df = tables["patient_identifier"]
    checks = {
        "identifier_per_patient": identifiers_df.select("patient_id"),
        "live_identifier": identifiers_df.filter(F.col("voided") == 0).select(
            F.lower("identifier")
        ),
        "preferred_name": tables["person_name"]
        .filter(is_current())
        .select("person_id"),
        "lab_uuid": tables["lab_person"].select("uuid"),
        "partner_ref": tables["res_partner"].select("partner_ref"),
        "lab_login": catalog.filter_accounts(
            tables["user_account"], "lab_login"
        ).select("login_name"),
        "event_id": tables["event_records"].select("event_id"),
    }
    return union_all(
        check_unique(keys_df.toDF("key"), ["key"]).select(
            F.lit(name).alias("check_name"),
            F.col("key").cast("string").alias("key_value"),
            "row_count",
        )
        for name, keys_df in checks.items()
    )
