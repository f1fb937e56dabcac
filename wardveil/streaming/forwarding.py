"""Stream sanitized data to a test environment so that it never stores sensitive values."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardveil.functions.conditions import holds
from wardveil.functions.draws import KeyedRandom
from wardveil.functions.lists import array_length
from wardveil.plans.masking.clinical import mask_people
from wardveil.plans.masking.erp import redact_events
from wardveil.plans.purging.purge import drop_events
from wardveil.streaming.repeats import deduplicate_stream
from wardveil.streaming.runner import append_stream


def forward_events(
    events: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated events to ``event_records``, removing patient events and card numbers."""
    sanitized_df = redact_events(drop_events(drop_events(events, "clinical"), "lab"))
    return append_stream(
        deduplicate_stream(sanitized_df, ["event_id"]),
        target,
        "event_records",
        interval,
    )


def write_masked_people(
    people: DataFrame,
    target: str,
    secret: str,
    today: date,
    interval: str | None = None,
) -> StreamingQuery:
    """Append records to ``person``, masked exactly as in a batch job with the same secret."""
    return append_stream(
        mask_people(people, KeyedRandom(secret), today), target, "person", interval
    )


def flatten_person_details(person_df: DataFrame) -> DataFrame:
    """Return one flat row per person for spot-checking the personal data in a copy."""
    has_coordinates = F.exists(
        "addresses", lambda a: a.latitude.isNotNull() | a.longitude.isNotNull()
    )
    return person_df.select(
        "person_id",
        "uuid",
        "gender",
        "birthdate",
        "death_date",
        F.get("addresses.address1", 0).alias("first_address1"),
        holds(has_coordinates).alias("has_coordinates"),
        array_length("attributes").alias("attribute_count"),
    )
