"""Test near-duplicate clustering against brute-force pairwise weighted Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations
from math import log

import numpy as np
import pytest

from tests.llm.support import (
    assert_extra_columns_preserved,
    create_corpus_df,
    sort_rows,
    make_doc_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
    words_of,
)
from tests.support import NO_BROADCAST, find_connected_components, read_rows, settings
from wardveil.llm import near_duplicates, queries
from wardveil.llm.arrays import splitmix64
from wardveil.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from wardveil.llm.tfidf import TfidfWeighting
from wardveil.llm.weighted_sampling import WeightedSampler


def count_shingles(text: str) -> Counter:
    words = words_of(text.encode().lower().decode())
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force(
    rows: list[tuple], smoothing: float = 0.001, floor: float = 0.5
) -> list[tuple]:
    counts = {text: count_shingles(text) for text in {row[1] or "" for row in rows}}
    doc_freqs = Counter(shingle for shingles in counts.values() for shingle in shingles)

    def smoothed_idf(doc_freq: int) -> float:
        return log(
            (len(counts) * (1 + smoothing) + 1) / (doc_freq + smoothing * len(counts))
        )

    idf = {
        shingle: floor + (1 - floor) * smoothed_idf(freq) / smoothed_idf(1)
        for shingle, freq in doc_freqs.items()
    }
    vectors = {
        text: {shingle: tf * idf[shingle] for shingle, tf in shingles.items()}
        for text, shingles in counts.items()
    }
    totals = {text: sum(vector.values()) for text, vector in vectors.items()}

    def is_similar(left: str, right: str) -> bool:
        shared = vectors[left].keys() & vectors[right].keys()
        overlap = sum(min(vectors[left][s], vectors[right][s]) for s in shared)
        return overlap > 0 and overlap >= 0.8 * (totals[left] + totals[right] - overlap)

    edges = [pair for pair in combinations(vectors, 2) if is_similar(*pair)]
    result = []
    for cluster in find_connected_components(
        edges + [(text, text) for text in vectors]
    ):
        ids = [row[0] for row in rows if (row[1] or "") in cluster]
        min_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        result += [(doc_id, min_id, len(ids)) for doc_id in ids]
    return sort_rows(result)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("scale", [0.01, 1, 30])
def test_sample_collision_rate_approximates_weighted_jaccard(scale):
    rng = np.random.default_rng(1)
    sampler = WeightedSampler(bands=4000, rows=1)
    elements = splitmix64(np.arange(1, 701, dtype=np.uint64))
    weights_a, weights_b = (
        scale * (rng.random(700, np.float32) + 0.05) for _ in range(2)
    )
    overlap = np.minimum(weights_a, weights_b)[100:].sum()
    similarity = overlap / (weights_a.sum() + weights_b[100:].sum() - overlap)
    collisions = sampler.samples(elements, weights_a) == sampler.samples(
        elements[100:], weights_b[100:]
    )
    assert collisions.mean() == pytest.approx(similarity, abs=0.025)


def test_clusters_duplicates_transitive_matches_and_edge_cases(spark):
    rng = random.Random(1)
    chain = [generate_text("chain", 300)]
    for _ in range(6):
        chain.append(apply_random_edits(chain[-1], 4, rng))
    texts = [
        *chain,
        chain[0].upper(),
        apply_random_edits(chain[0], 40, rng),
        "a b",
        "A  b",
        "b a",
    ]
    texts += [
        apply_random_edits(generate_text("long", 60_000), 300, rng),
        "spam " * 100,
        "spam " * 90,
        "spam " * 50,
    ]
    rows = make_doc_rows(texts) + edge_case_rows()
    actual = collect_sorted_rows(
        find_near_duplicate_clusters(create_corpus_df(spark, rows))
    )
    assert actual == brute_force(rows)
    assert {
        (6, 0, 8),
        (8, 8, 1),
        (10, 9, 2),
        (1004, 12, 2),
        (14, 13, 2),
        (15, 15, 1),
    } < set(actual)
    assert {(1002, 1001, 3), (None, None, 1), (1005, 1005, 2), (1006, 1006, 1)} < set(
        actual
    )


@pytest.mark.parametrize("idf", [{}, {"smoothing": 0, "floor": 0}])
def test_tiling_large_sparse_cluster_preserves_matches(spark, monkeypatch, idf):
    monkeypatch.setattr(near_duplicates, "_TILE_LOAD", 4000)
    rng = random.Random(2)
    texts = [generate_text("family", 150)]
    for _ in range(150):
        texts.append(apply_random_edits(rng.choice(texts[:12]), rng.randint(1, 4), rng))
    rows = make_doc_rows(
        texts[1:] + [generate_text(n, 20) for n in range(200)] + texts[5:6] * 100
    )
    config = SimilarityConfig(weighting=TfidfWeighting(**idf))
    with settings(spark, NO_BROADCAST):
        actual = collect_sorted_rows(
            find_near_duplicate_clusters(create_corpus_df(spark, rows), config)
        )
    assert actual == brute_force(rows, **idf)


def test_detects_duplicate_despite_lower_idf_of_shared_shingles(spark):
    words = generate_text("pair", 1004).split()
    texts = [
        " ".join(words),
        " ".join(words[:808]),
        *(f"other {n}" for n in range(10_000)),
    ]
    clusters_df = find_near_duplicate_clusters(
        create_corpus_df(spark, make_doc_rows(texts))
    )
    assert collect_sorted_rows(clusters_df.filter("class_size > 1")) == [
        (0, 0, 2),
        (1, 0, 2),
    ]


def test_keeps_one_row_per_cluster(spark):
    text = generate_text("kept", 200)
    rows = [
        (9, text, "en", "a"),
        (3, f"{text} more", "en", "b"),
        (None, text, "en", "c"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_corpus_df(spark, rows + edge_case_rows())
    )
    expected_ids = [3, None, None, 1001, 1003, 1004, 1005, 1006, 1006, -7]
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in expected_ids
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_and_invalid_config(spark):
    assert find_near_duplicate_clusters(create_corpus_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)


def test_query_matches_brute_force(spark, small):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small, "documents")]
    assert collect_sorted_rows(queries.near_duplicates(spark, small)) == brute_force(
        rows
    )
