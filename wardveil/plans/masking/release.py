"""Job that releases k-anonymous patient demographics.

Birth year and location are generalized level by level. At each level, groups that meet the minimum
size are released and the rest move to the next level. The loop runs on counts per distinct
combination of quasi-identifiers rather than on patient rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardveil.errors import DataValidationError, require_settings
from wardveil.functions.lists import find_first
from wardveil.functions.text import empty_to_null, folded
from wardveil.operators import union_all
from wardveil.operators.joins import lookup_join
from wardveil.sources.scratch import Scratch
from wardveil.sources.store import Store, scan_table

RELEASE = "patient_release"
MIN_GROUP_SIZE = 5

_GROUP_COLUMNS = ("release_level", "gender", "birth_from", "region")


def _generalization_levels() -> list[Column]:
    """Return one struct per level that generalizes the quasi-identifiers in ``cell``."""
    cell = F.col("cell")
    decade = cell.year - F.pmod(cell.year, F.lit(10))
    hierarchy = (
        (cell.year, cell.district),
        (decade, cell.district),
        (decade, cell.province),
        (decade, F.lit(None).cast("string")),
    )
    return [
        F.struct(
            F.lit(level).alias("release_level"),
            cell.gender.alias("gender"),
            birth_from.alias("birth_from"),
            region.alias("region"),
        )
        for level, (birth_from, region) in enumerate(hierarchy)
    ]


def generalize(person: DataFrame, smallest_group: int, scratch: Scratch) -> DataFrame:
    """Return each patient's group and its size. Suppressed patients get the last level plus one."""
    home = find_first("addresses", lambda address: address.preferred == 1)
    locations = (
        empty_to_null(folded(home[name])).alias(name)
        for name in ("district", "province")
    )
    cell = F.struct("gender", F.year("birthdate").alias("year"), *locations).alias(
        "cell"
    )
    patients = person.filter("is_patient").select("person_id", cell)

    pending = scratch.keep(patients.groupBy("cell").count())
    released = []
    for level in _generalization_levels():
        cells = pending.withColumn("shown", level)
        group_sizes = cells.groupBy("shown").agg(F.sum("count").alias("group_size"))
        with_sizes = scratch.keep(lookup_join(cells, group_sizes, "shown", "cell"))
        released.append(with_sizes.filter(F.col("group_size") >= smallest_group))
        pending = with_sizes.filter(F.col("group_size") < smallest_group).select(
            "cell", "count"
        )
    assignments = lookup_join(patients, union_all(released), "cell", "person_id")
    generalized = assignments.select("person_id", "shown.*", "group_size")
    return generalized.fillna(len(released), "release_level")


def release_patients(
    spark: SparkSession, source: str, target: str, smallest_group: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Publish one row per released patient, without IDs, and return the group assignments.

    Group sizes are validated on the written data. Nothing is published if any group is too small.
    """
    require_settings(source=source, target=target)
    with Scratch(spark) as scratch, Store(spark, target).draft(
        start_empty=True
    ) as draft:
        assignments = generalize(
            scan_table(spark, source, "person"), smallest_group, scratch
        )
        assignments = Scratch(spark).keep(assignments)
        # Sort so that the output does not leak the original patient order.
        release_df = (
            assignments.dropna(subset="group_size")
            .drop("person_id")
            .sortWithinPartitions(*_GROUP_COLUMNS)
        )
        group_sizes = (
            draft.write({RELEASE: release_df})[RELEASE].groupBy(*_GROUP_COLUMNS).count()
        )
        if undersized_count := group_sizes.filter(
            F.col("count") < smallest_group
        ).count():
            raise DataValidationError(
                f"{undersized_count} groups have fewer than {smallest_group} patients"
            )
    return assignments
