"""Streaming ingestion of encounter files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardveil.plans.loading import encounters
from wardveil.plans.loading.journal import INSERTED
from wardveil.plans.loading.uploads import POSITION_COLUMNS, data_lines
from wardveil.sources.scratch import Scratch
from wardveil.sources.store import Draft, Store
from wardveil.streaming.runner import commit_micro_batches

ARRIVED_TABLE = "arrived_encounter"
QUARANTINE_TABLE = "arrived_encounter_quarantine"


def load_encounters(
    uploads: DataFrame,
    patient_identifier: DataFrame,
    target: str,
    default_location: str = encounters.DEFAULT_LOCATION,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid encounters for registered patients and quarantine invalid lines.

    Card numbers are resolved against a snapshot taken when the stream starts. Encounters are keyed
    by file and line, since sequential IDs would depend on arrival order.
    """
    card_lookup_df = Scratch(uploads.sparkSession).keep(
        encounters.get_patient_ids_by_card(patient_identifier)
    )
    is_valid = F.col("status") == INSERTED

    def load_batch(batch_df: DataFrame, draft: Draft) -> None:
        with Scratch(uploads.sparkSession) as scratch:
            validated_df = scratch.keep(
                encounters.judge_encounters(batch_df, card_lookup_df, default_location)
            )
            outcome_cols = (*POSITION_COLUMNS, "status")
            tables = {
                ARRIVED_TABLE: validated_df.filter(is_valid).select(
                    *outcome_cols, "patient_id", *encounters.DETAIL_COLUMNS
                ),
                QUARANTINE_TABLE: validated_df.filter(~is_valid).select(
                    *outcome_cols, "line_text"
                ),
            }
            draft.write(tables, append=tables)

    return commit_micro_batches(
        data_lines(uploads, "encounter"), target, load_batch, interval
    )


def load_outcomes(store: Store) -> DataFrame:
    """Return the status of every processed line, with the resulting encounter, if any."""
    rejected_df = store.read(QUARANTINE_TABLE).drop("line_text")
    return store.read(ARRIVED_TABLE).unionByName(rejected_df, allowMissingColumns=True)
