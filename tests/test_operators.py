"""Tests for the generic operators, checked against brute-force results on small datasets."""

import math
import random
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST,
    SECRET,
    TODAY,
    find_connected_components,
    get_executed_plan,
    create_df,
    settings,
    collect_tuples,
)
from wardveil.errors import DataValidationError
from wardveil.functions.draws import KeyedRandom
from wardveil.operators import checks, graph, joins, masks, ranking
from wardveil.operators.filters import JoinStep, filter_by_relation
from wardveil.operators.numbering import allocate_ids
from wardveil.operators.ranking import sample_k

RNG = KeyedRandom(SECRET)
NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
FILE_PER_TASK = {"spark.sql.files.minPartitionNum": "64"}


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, spark):
    with settings(spark, NO_BROADCAST if request.param == "salted" else {}):
        yield


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_join, how):
    keys = [7] * 300 + [None] * 200 + [-1] * 100 + list(range(400))
    df = create_df(spark, "id bigint, key int", enumerate(keys))
    lookup_df = create_df(
        spark, "key bigint, value int", [(k, k) for k in [*range(1, 400, 2), None]]
    )
    joined_df = joins.lookup_join(df, lookup_df, "key", "id", how)
    assert joined_df.columns[:2] == ["id", "key"]
    assert collect_tuples(joined_df) == collect_tuples(
        df.join(lookup_df, "key", how), *joined_df.columns
    )


def test_lookup_join_spreads_skewed_key_across_partitions(spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    df = spark.range(24_000).withColumn("key", key)
    lookup_df = df.groupBy("key").agg(F.min("id").alias("lowest"))
    with settings(spark, NO_BROADCAST | NO_COALESCE):
        joined_df = joins.lookup_join(df, lookup_df, "key", "id")
        partition_sizes = (
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("lowest")).collect()
        )
    assert max(size for _, size in partition_sizes) < 24_000 / 5


def test_salt_counts_scale_with_key_frequency(spark):
    key = F.expr(
        "case when id < 100000 then -100 when id < 115000 then -1 - id % 50 else id end"
    )
    df = spark.range(300_000).withColumn("key", key)
    with settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        salt_count = joins.estimate_salt_counts(df, ["key"])
    salt_ranges_df = (
        df.groupBy("key")
        .count()
        .groupBy("count")
        .agg(F.min(salt_count), F.max(salt_count))
    )
    (_, _, rare_max), (_, medium_min, medium_max), (_, hot_min, _) = collect_tuples(
        salt_ranges_df
    )
    assert (
        rare_max == 1
        and 16 <= medium_min <= medium_max <= 32
        and 100_000 / hot_min < 300_000 / 4000
    )


def test_split_matching_returns_both_sides_and_shuffles_only_candidates(
    spark, scratch, either_join
):
    df = create_df(spark, "id int, key int", enumerate([*range(500), *[7] * 50, None]))
    keys_df = create_df(spark, "other bigint", [(7,), (7,), (499,), (None,), (2**40,)])
    matched_df, unmatched_df = joins.split_matching(df, "key", keys_df, "id", scratch)
    assert collect_tuples(matched_df) == collect_tuples(df.filter("key in (7, 499)"))
    assert collect_tuples(unmatched_df) == collect_tuples(
        df.filter("key not in (7, 499) or key is null")
    )
    assert "SortMergeJoin" not in get_executed_plan(unmatched_df)


def test_lookup_join_prefilters_large_lookup_before_aggregation(spark):
    df = create_df(spark, "id int, key bigint", [(1, 5), (2, 5), (3, -1), (4, None)])
    lookup_df = (
        spark.range(5_000_000).groupBy((F.col("id") % 2_000_000).alias("key")).count()
    )
    joined_df = joins.lookup_join(df, lookup_df, "key", "id")
    assert collect_tuples(joined_df) == [
        (1, 5, 3),
        (2, 5, 3),
        (3, -1, None),
        (4, None, None),
    ]
    plan = get_executed_plan(joined_df)
    assert plan.index("partial_count") < plan.index("LeftSemi")


def test_attach_lookup_struct_distinguishes_null_value_from_no_match(
    spark, either_join
):
    df = create_df(spark, "id int, value string", [(1, "a"), (2, "b")])
    lookup_df = create_df(spark, "key int, value string", [(1, None)])
    joined_df = joins.attach_lookup_struct(df, lookup_df, {"id": "key"}, "match", "id")
    assert collect_tuples(joined_df) == [(1, "a", (1, None)), (2, "b", None)]


def test_flag_first_flags_only_eligible_rows(spark, either_join):
    df = create_df(
        spark, "n int, key string", [(1, "a"), (2, "a"), (3, "a"), (4, "b"), (5, None)]
    )
    flagged_df = joins.flag_first(df, "key", "n", "first", F.col("n") > 1)
    assert collect_tuples(flagged_df.filter("first"), "n") == [(2,), (4,)]
    flagged_df = joins.flag_first(
        df, "key", "n", "first", taken=df.filter("n > 3").select("key")
    )
    assert collect_tuples(flagged_df.filter("first"), "n") == [(1,)]


def test_upsert_matches_null_keys(spark):
    existing_df = create_df(
        spark, "key int, value string", [(1, "kept"), (None, "old")]
    )
    updates_df = create_df(
        spark, "key int, value string", [(2, "added"), (None, "new")]
    )
    assert collect_tuples(joins.upsert(existing_df, updates_df, "key")) == [
        (1, "kept"),
        (2, "added"),
        (None, "new"),
    ]


def test_allocate_ids_follows_sort_order_across_range_partitions(spark, scratch):
    lines = [
        (file, n, n % 3 > 0 if n % 7 else None) for file in "bac" for n in range(400)
    ]
    df = create_df(spark, "file string, n int, good boolean", lines).repartition(5)
    with settings(spark, NO_COALESCE):
        is_eligible = F.col("good") & (F.col("file") != "b")
        numbered_df = allocate_ids(df, "id", ["file", "n"], scratch, 2**40, is_eligible)
    eligible_keys = sorted(
        (file, n) for file, n, is_valid in lines if is_valid and file != "b"
    )
    expected_ids = {
        key: 2**40 + offset for offset, key in enumerate(eligible_keys, start=1)
    }
    assert len(numbered_df.inputFiles()) > 4
    assert collect_tuples(numbered_df) == sorted(
        (*line, expected_ids.get(line[:2])) for line in lines
    )


def test_sample_k_has_no_duplicates_and_ignores_row_order(spark):
    sample = collect_tuples(sample_k(spark.range(1000), "id", 50, RNG))
    assert [rank for rank, _ in sample] == list(range(1, 51))
    assert len({row_id for _, row_id in sample}) == 50
    assert sample == collect_tuples(
        sample_k(spark.range(1000).repartition(7), "id", 50, RNG)
    )
    assert sample != collect_tuples(
        sample_k(spark.range(1000), "id", 50, KeyedRandom("another"))
    )
    assert sample_k(spark.range(3), "id", 50, RNG).count() == 3


@pytest.mark.parametrize("layout", [{}, NO_BROADCAST | NO_COALESCE | FILE_PER_TASK])
def test_connected_components_match_union_find(spark, scratch, layout):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 2000), 150)
    sorted_chain = range(5000, 5100)
    edges = [
        *pairwise(chain),
        *pairwise(sorted_chain),
        *((2**50, leaf) for leaf in range(3000, 3300)),
        *((rng.randrange(400), rng.randrange(400)) for _ in range(180)),
    ]
    with settings(spark, layout):
        components_df = graph.connected_components(
            create_df(spark, "a bigint, b bigint", edges * 2), scratch
        )
    actual = components_df.groupBy("component").agg(F.collect_list("node")).collect()
    expected = [
        component
        for component in find_connected_components(edges)
        if len(component) > 1
    ]
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(map(sorted, expected))


def test_build_star_edges_emits_one_edge_per_node_with_shared_key(spark):
    shared_key_rows = [(node, "same") for node in range(100)]
    nodes_df = create_df(
        spark, "node bigint, key string", [*shared_key_rows, (7, "own")]
    )
    assert collect_tuples(graph.build_star_edges(nodes_df, "node", ["key"])) == [
        (0, n) for n in range(100)
    ]


def test_jitter_birthdate_respects_max_shift_per_age_band(spark):
    max_shifts = {-5: 30, 1824: 30, 1825: 91, 5475: 91, 5476: 182}
    birthdates = [
        (age, TODAY - timedelta(age)) for age in max_shifts for _ in range(2000)
    ]
    df = create_df(
        spark,
        "id int, age int, born date",
        ((n, *row) for n, row in enumerate(birthdates)),
    )
    shift = F.datediff(F.lit(TODAY), "born") - F.col("age")
    by_age = masks.jitter_birthdate(df, "born", "id", TODAY, RNG).groupBy("age")
    assert collect_tuples(by_age.agg(F.min(shift), F.max(shift))) == [
        (a, 0, n) for a, n in max_shifts.items()
    ]


def test_null_login_stays_null_but_password_is_reset(spark):
    # The credentials are synthetic test data.
    users = [(1, "ADMIN", "p1"), (2, "ana", "p2"), (3, None, "p3")]
    df = create_df(spark, "id int, login string, password string", users)
    df = masks.reset_credentials(
        df, {"password": "x"}, "login", ["admin"], ignore_case=True
    )
    df = masks.pseudonymize_except(df, "login", "u-", "id", ["admin"], ignore_case=True)
    assert collect_tuples(df) == [(1, "ADMIN", "p1"), (2, "u-2", "x"), (3, None, "x")]


def test_top_records_per_group_supports_large_limits(spark):
    df = spark.range(5000).withColumn("kind", F.when(F.col("id") % 2 == 0, "even"))
    top_df = ranking.get_top_records_per_group(df, "kind", [F.desc("id")], 1200)
    assert (
        top_df.dtypes
        == ranking.get_top_records_per_group(df, "kind", [F.desc("id")], 10).dtypes
    )
    max_ids = (("even", 4998), (None, 4999))
    assert collect_tuples(top_df) == [
        (kind, n + 1, max_id - 2 * n) for kind, max_id in max_ids for n in range(1200)
    ]


def test_expect_unique_rejects_duplicate_key_without_leaking_value(spark):
    checks.expect_unique(
        create_df(spark, "key string", [(None,), (None,), ("a",)]), ["key"], "keys"
    )
    with pytest.raises(DataValidationError) as exc_info:
        checks.expect_unique(
            create_df(spark, "key string", [("private",)] * 2), ["key"], "keys"
        )
    assert "private" not in str(exc_info.value)


def test_filter_by_one_to_many_relation_does_not_duplicate_rows(spark, either_join):
    orders_df = create_df(spark, "order_id int", [(1,), (2,), (3,)])
    lines_df = create_df(
        spark, "id int, of int, kind string", [(1, 1, "x"), (2, 1, "x"), (3, 2, "y")]
    )
    join_path = [JoinStep("order_id", lines_df, "of", "id")]
    assert collect_tuples(
        filter_by_relation(orders_df, "order_id", join_path, F.col("kind") == "x")
    ) == [(1,)]


def test_share_of_total_includes_groups_outside_top_n(spark):
    df = create_df(
        spark, "key bigint, amount int", [(key, 5) for key in [*range(11), None]]
    )
    groups_df = ranking.aggregate_by_dimensions(
        df, {"k": "key"}, {"amount": F.sum("amount")}
    )
    top_df = ranking.get_top_groups(groups_df, "amount", 10)
    top_df = ranking.add_share_of_total(top_df, groups_df, "amount", "share")
    assert collect_tuples(top_df, "rank_no", "group_id") == [
        (key + 1, key) for key in range(10)
    ]
    assert all(math.isclose(row.share, 1 / 11) for row in top_df.collect())


def test_add_top_labels_keeps_unmatched_rows(spark):
    top_df = create_df(spark, "rank_no int, id int", [(1, 5), (2, None), (3, 6)])
    labels_df = create_df(spark, "id int, label string", [(5, "five"), (7, "seven")])
    labelled_df = ranking.add_top_labels(top_df, labels_df, ["id"], "label")
    assert collect_tuples(labelled_df) == [
        (1, 5, "five"),
        (2, None, None),
        (3, 6, None),
    ]
