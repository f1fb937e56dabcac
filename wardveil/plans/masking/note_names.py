"""Job that redacts patients' and their relatives' names from clinical notes.

Masking replaces a patient's name but does not touch the notes, which may still contain the
original name in plain text.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardveil.catalog import NAME_COLUMNS
from wardveil.errors import require_settings
from wardveil.functions.conditions import is_one_of
from wardveil.operators import Tables
from wardveil.operators.details import unnest
from wardveil.operators.joins import split_matching
from wardveil.plans.masking.clinical import LOCAL_NAME_TYPES, RELATIVE_TYPE
from wardveil.sources.scratch import Scratch
from wardveil.sources.store import Store

REDACTED = "***"

# Audit table with the number of ``redactions`` per changed note. It contains no names.
REDACTIONS = "note_redactions"

_WORD_CHARACTERS = r"\p{L}\p{M}\p{Nd}"


def _explode_words(text: Column) -> Column:
    return F.explode(
        F.regexp_extract_all(text, F.lit(f"[{_WORD_CHARACTERS}]+"), 0)
    ).alias("word")


def _extract_name_words(person: DataFrame, person_name: DataFrame) -> DataFrame:
    """Return the lowercase words of each person's current and former names, excluding initials."""
    name_types = (RELATIVE_TYPE, *LOCAL_NAME_TYPES)
    name_attrs = F.filter(
        "attributes", lambda attr: is_one_of(attr.type_name, name_types, True)
    )
    words = person_name.select(
        "person_id", _explode_words(F.concat_ws(" ", *NAME_COLUMNS))
    ).union(
        person.select(
            "person_id", _explode_words(F.array_join(name_attrs.attr_value, " "))
        )
    )
    return words.filter(F.length("word") > 1).select(
        "person_id", F.lower("word").alias("word")
    )


def redact_names(tables: Mapping[str, DataFrame], scratch: Scratch) -> Tables:
    """Redact each patient's names from their notes and return the encounters and redaction counts.

    Words are matched individually to avoid collecting all of a person's names into one large row.
    """
    encounter = tables["encounter"]
    names = scratch.keep(
        _extract_name_words(tables["person"], tables["person_name"]).distinct()
    )
    note_words = (
        unnest(encounter, "obs", "obs_pos")
        .select(
            "encounter_id",
            "obs_pos",
            "patient_id",
            _explode_words(F.col("obs.value_text")),
        )
        .withColumn("word", F.lower("word"))
    )
    matches, _ = split_matching(
        note_words, ["patient_id", "word"], names, "encounter_id", scratch
    )
    matches = scratch.keep(matches)
    matched_names = matches.groupBy("encounter_id").agg(
        F.collect_set("word").alias("_names")
    )

    def redact_obs(obs: Column) -> Column:
        def redact_token(token: Column) -> Column:
            return F.when(
                F.array_contains("_names", F.lower(token)), REDACTED
            ).otherwise(token)

        token_pattern = F.lit(f"[{_WORD_CHARACTERS}]+|[^{_WORD_CHARACTERS}]+")
        tokens = F.transform(
            F.regexp_extract_all(obs.value_text, token_pattern, 0), redact_token
        )
        return obs.withField("value_text", F.array_join(tokens, ""))

    obs = F.when(F.isnull("_names"), F.col("obs")).otherwise(
        F.transform("obs", redact_obs)
    )
    redacted = encounter.join(matched_names, "encounter_id", "left").withColumn(
        "obs", obs
    )
    redaction_count = F.count("*").cast("int").alias("redactions")
    counts = matches.groupBy("encounter_id", "obs_pos").agg(redaction_count)
    return {"encounter": redacted.select(*encounter.columns), REDACTIONS: counts}


def redact_notes(spark: SparkSession, source: str, target: str) -> Tables:
    """Publish the redacted encounters to the target, leaving its other tables unchanged."""
    require_settings(source=source, target=target)
    store = Store(spark, source)
    target_store = Store(spark, target)
    target_store.expect_no_plain_files(["encounter"])
    tables = store.tables(["encounter", "person", "person_name"])
    with Scratch(spark) as scratch, target_store.draft() as draft:
        return draft.write(
            redact_names(tables, scratch), partition_by=store.partitioning(tables)
        )
