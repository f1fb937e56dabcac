"""Tests for removing boilerplate lines that appear on many sites."""

from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_matches_reference_sql,
    create_corpus_df,
    sort_rows,
    edge_case_rows,
    collect_sorted_rows,
)
from tests.support import NO_BROADCAST, create_df, settings
from wardveil.llm import queries
from wardveil.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from wardveil.llm.corpus import Workspace


def brute_force(rows: list[tuple], min_sites: int) -> list[tuple]:
    sites_by_line = defaultdict(set)
    for _, text, _, site in rows:
        for line in (text or "").split("\n"):
            if site is not None and line.strip(" \t\v\f\r"):
                sites_by_line[line.strip(" \t\v\f\r")].add(site)
    result = []
    for doc_id, text, *_ in rows:
        lines = [] if text is None else text.split("\n")
        content_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(" \t\v\f\r")]) < min_sites
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(content_lines),
                len(lines),
                len(lines) - len(content_lines),
            )
        )
    return sort_rows(result)


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [
        (n, f"Home\n\nstory {n}\n Home\r\nours\nours", "en", "big") for n in range(200)
    ]
    rows += [(201, "Home\n\ntwo sites", "en", "b"), (202, "two sites\nHome", "en", "c")]
    rows += [
        (203, "Home", "en", None),
        (204, "two sites", "en", None),
        *edge_case_rows(),
    ]
    with settings(spark, NO_BROADCAST):
        result = remove_boilerplate(create_corpus_df(spark, rows), min_sites=3)
        actual = collect_sorted_rows(result, "doc_id", "text", "n_lines", "n_removed")
    assert actual == brute_force(rows, 3)
    assert (0, "\nstory 0\nours\nours", 6, 2) in actual
    assert (203, "", 1, 1) in actual and (204, "two sites", 1, 0) in actual
    assert_extra_columns_preserved(result)


def test_lines_near_the_threshold_are_counted_exactly(spark):
    site_counts = [10, *range(390, 410), 2000]
    line_sites = create_df(
        spark, "line int", [(n_sites,) for n_sites in site_counts]
    ).withColumn(
        "site",
        F.explode(F.sequence(F.col("line") * 10_000 + 1, F.col("line") * 10_001)),
    )
    with Workspace(spark) as workspace:
        actual = dict(
            find_boilerplate_lines(
                line_sites.union(line_sites), 400, 8, workspace
            ).collect()
        )
    assert actual == {**dict.fromkeys(range(400, 410), True), 2000: False}


def test_site_accepts_column_expression(spark):
    urls = ["http://a.example/1", "http://a.example/2", "http://b.example/1"]
    rows = [
        (0, "x\ny", "en", urls[0]),
        (1, "x\ny", "en", urls[1]),
        (2, "y", "en", urls[2]),
    ]
    result = remove_boilerplate(
        create_corpus_df(spark, rows), F.parse_url("source", F.lit("HOST")), 2
    )
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (0, "x"),
        (1, "x"),
        (2, ""),
    ]


def test_empty_input(spark):
    assert remove_boilerplate(create_corpus_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium):
    result = queries.documents_without_boilerplate(spark, medium)
    assert_matches_reference_sql(result, "documents_without_boilerplate", medium)
