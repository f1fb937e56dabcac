"""Validation of recorded numeric results against the lab's result limits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardveil.functions.conditions import first_label, holds
from wardveil.functions.lists import find_first
from wardveil.operators.details import unnest
from wardveil.operators.joins import lookup_join
from wardveil.plans.loading.ranges import RANGE_KEY, get_test_ids_by_concept
from wardveil.plans.loading.uploads import AGE_BOUNDS, VALUE_BOUNDS

DAYS_PER_YEAR = 365

_RESULT_KEY = ("encounter_id", "obs_pos")


def _limits_by_concept(master_data: DataFrame, limits: DataFrame) -> DataFrame:
    """Return each concept's test with an array of its limits per age and gender band, sorted by ID.

    Only the lowest limit ID in a band can ever apply, so limits are deduplicated by band and
    repeated uploads don't grow the arrays.
    """
    limit = F.struct("limit_id", "gender", *AGE_BOUNDS, *VALUE_BOUNDS)
    bands_df = limits.groupBy(*RANGE_KEY).agg(
        F.min_by(limit, "limit_id").alias("limit")
    )
    test_limits_df = bands_df.groupBy("test_id").agg(
        F.sort_array(F.collect_list("limit")).alias("limits")
    )
    return get_test_ids_by_concept(master_data).join(test_limits_df, "test_id", "left")


def _limit_applies(limit: Column) -> Column:
    age = F.col("age")
    gender_matches = limit.gender.isNull() | holds(limit.gender == F.col("gender"))
    return (
        gender_matches
        & age.isNotNull()
        & ~holds((age < limit.min_age) | (age >= limit.max_age))
    )


def flag_results(
    encounter: DataFrame, person: DataFrame, master_data: DataFrame, limits: DataFrame
) -> DataFrame:
    """Classify each non-voided numeric observation as no_range, invalid, low, high or normal.

    The applicable limit is selected from the test's array within each row, which avoids a join
    fan-out over candidate limits followed by a re-aggregation.
    """
    fields = ("concept_uuid", "obs_datetime", "value_numeric", "date_voided")
    pruned_obs = F.arrays_zip(
        *(F.col(f"obs.{name}").alias(name) for name in fields)
    ).alias("obs")
    results_df = (
        unnest(
            encounter.select("encounter_id", "patient_id", pruned_obs), "obs", "obs_pos"
        )
        .select(*_RESULT_KEY, "patient_id", "obs.*")
        .filter(F.col("value_numeric").isNotNull() & F.col("date_voided").isNull())
    )
    patients_df = person.select(
        F.col("person_id").alias("patient_id"), "gender", "birthdate"
    )
    age = F.datediff(F.col("obs_datetime").cast("date"), "birthdate") / DAYS_PER_YEAR
    enriched_df = lookup_join(
        results_df, patients_df, "patient_id", _RESULT_KEY, hot_in=encounter
    )
    enriched_df = enriched_df.withColumn("age", age)
    tests_df = _limits_by_concept(master_data, limits)
    joined_df = lookup_join(
        enriched_df, tests_df, "concept_uuid", _RESULT_KEY, hot_in=results_df
    )

    value = F.col("value_numeric")
    limit = F.col("limit")
    flags = {
        "no_range": limit.isNull(),
        "invalid": F.isnan(value)
        | (value < limit.low_valid)
        | (value > limit.high_valid),
        "low": value < limit.low_normal,
        "high": value > limit.high_normal,
    }
    return joined_df.withColumn("limit", find_first("limits", _limit_applies)).select(
        *_RESULT_KEY,
        "test_id",
        "limit.limit_id",
        first_label(flags, "normal").alias("flag"),
    )
