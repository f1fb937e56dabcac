"""Test known secret patterns against reference regexes and randomness scoring against injected keys.

All keys and passwords in this file are synthetic test data.
"""

import random
import re
from string import ascii_letters, digits

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    create_corpus_df,
    digest,
    sort_rows,
    make_doc_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
)
from tests.support import create_df, read_rows
from wardveil.llm import queries
from wardveil.llm.arrays import lengths_to_offsets
from wardveil.llm.randomness import RandomnessScorer, run_randomness_tests
from wardveil.llm.secret_scan import compute_fdr_thresholds, find_secrets

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def expected_spans(text: str | None, group: int = 2) -> list[tuple]:
    matches = {
        ("assign", 6): [
            m.span(group)
            for m in re.finditer(ASSIGNMENT_PATTERN, text or "", re.ASCII | re.I)
        ],
        ("access", 20): [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text or "")],
        ("hex", 24): [m.span() for m in re.finditer("[0-9a-f]+", text or "")],
    }
    spans = [
        (kind, start, end)
        for (kind, min_length), candidates in matches.items()
        for start, end in candidates
        if end - start >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def assess_randomness(*strings: str) -> dict:
    data = np.frombuffer("".join(strings).encode(), np.uint8)
    return RandomnessScorer().assess(data, lengths_to_offsets(list(map(len, strings))))


def test_known_patterns_and_edge_cases(spark):
    rng = random.Random(9)
    fragments = [
        "Token",
        "API_KEY",
        "apikey",
        "paſſwd",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "\t",
        "😀",
        "x",
    ]
    fragments += ["AKIA", "MADEUP00", "0123456789ab", "token=a"]
    rows = (
        make_doc_rows("".join(rng.choices(fragments, k=40)) for _ in range(400))
        + edge_case_rows()
    )
    actual = [
        (row.doc_id, [tuple(span) for span in row.spans if span.kind != "random"])
        for row in find_secrets(create_corpus_df(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (row[0], expected_spans(row[1])) for row in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_randomness_tests_are_calibrated_and_detect_target_patterns():
    symbols = np.random.default_rng(1).integers(0, 16, 4000 * 128)
    rejection_rates = (
        run_randomness_tests(symbols, np.arange(4001) * 128, 16) < 0.05
    ).mean(axis=1)
    assert rejection_rates == pytest.approx([0.05] * 3, abs=0.02)
    low_cardinality = symbols[:128] // 8 * 15
    alternating = symbols[:128] % 8
    sequential = np.arange(128) % 16
    alternating[::2] += 8
    p_values = run_randomness_tests(
        np.hstack([low_cardinality, alternating, sequential]), np.arange(4) * 128, 16
    )
    assert (np.diag(p_values) < 1e-6).all() and (p_values[0, 1:] > 0.01).all()


def test_infers_narrowest_encoding():
    strings = ["0918", "09af", "09AF", "AZ27", "az09", "AZ09", "aZ09", "aZ+/", "aZ-_"]
    expected = "decimal hex hex base32 base36 base36_upper base62 base64 base64".split()
    assert (
        assess_randomness(*(5 * string for string in strings))["encoding"].tolist()
        == expected
    )


def test_fdr_thresholds_follow_benjamini_hochberg_per_stratum(spark):
    p_values = {8: [0.001, 0.024, 0.029, 0.3, 0.9], 9: [0.02, 0.5, 0.6, 0.7, 0.8]}
    rows = [
        ("hex", length_class, p, n)
        for length_class, values in p_values.items()
        for n, p in enumerate(values)
    ]
    rows += [("hex", 9, 0.02, 0)] * 50
    candidates_df = create_df(
        spark, "encoding string, length_class int, p_value double, hash int", rows
    )
    assert collect_sorted_rows(compute_fdr_thresholds(candidates_df, 0.05)) == [
        ("hex", 8, 0.029)
    ]


def test_detects_injected_keys_and_ignores_long_words(spark):
    rng = random.Random(10)
    alphabets = [
        ascii_letters + digits,
        ascii_letters + digits + "+/",
        digits + "ABCDEF",
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(32, 64)))
        for _ in range(200)
    ]
    words = [re.sub(r"\W", "", generate_text(n, 7)) for n in range(1000)]
    words += [
        "abcdefghijklmnopqrstuvwxyz",
        "/usr/share/applications/settings",
        "-" * 80,
    ]
    words += [
        "AbstractSingletonProxyFactoryBean",
        "the-quick-start-guide-to-testing",
        "0" * 30,
    ]
    rows = make_doc_rows(f"é😀 {string} end" for string in keys + words)
    detections = {
        row.doc_id: tuple(span)[1:]
        for row in find_secrets(create_corpus_df(spark, rows)).collect()
        for span in row.spans
        if span.kind == "random"
    }
    true_positives = sum(
        detections.get(n) == (3, 3 + len(key)) for n, key in enumerate(keys)
    )
    assert true_positives >= 0.9 * len(keys) and len(
        detections
    ) - true_positives <= 0.05 * len(detections)
    assert max(detections) < len(rows) - 6


def test_p_values_decrease_with_length_and_are_quantized():
    rng, medians = random.Random(11), []
    for length in (32, 64, 128, 256, 512, 1024):
        keys = [
            "".join(rng.choices(ascii_letters + digits, k=length)) for _ in range(1000)
        ]
        p_values = assess_randomness(*keys)["p_value"]
        medians.append(np.median(p_values))
        assert 8 * np.log2(p_values) == pytest.approx(np.round(8 * np.log2(p_values)))
    assert (np.diff(np.log10(medians)) < -2).all()


def test_detects_rare_keys_among_many_paths_in_same_stratum(spark):
    rng = random.Random(12)
    words = re.findall(r"\w+", generate_text("paths", 5000))
    keys = [
        "".join(rng.choices(ascii_letters + digits + "+/", k=63)) + "+"
        for _ in range(5)
    ]
    paths = ["/".join(rng.choices(words, k=17))[:64] for _ in range(100_000)]
    strata = assess_randomness(*keys, *paths[:1000])
    assert set(zip(strata["encoding"], strata["length_class"])) == {("base64", 12)}
    rows = make_doc_rows(keys + [" ".join(paths[n::100]) for n in range(100)])
    spans_df = find_secrets(create_corpus_df(spark, rows)).select(
        "doc_id", F.inline("spans")
    )
    assert collect_sorted_rows(spans_df) == [
        (n, "random", 0, 64) for n in range(len(keys))
    ]


def test_empty_input(spark):
    assert find_secrets(create_corpus_df(spark, [])).collect() == []


def test_query_reports_full_assignment_but_checks_value_length(spark, tmp_path):
    texts = [
        f'😀 Token = "{"0" * 24}"',
        "password: short",
        f"apikey=AKIA{'A' * 16}",
        None,
    ]
    create_corpus_df(spark, make_doc_rows(texts), clashing=False).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    token_spans = "assign:2:35,hex:11:35"
    api_key_spans = "assign:0:27,access:7:27"
    assert collect_sorted_rows(queries.secret_spans(spark, str(tmp_path))) == [
        (0, 1, 0, 1, digest(token_spans), token_spans),
        (1, 0, 0, 0, digest(""), ""),
        (2, 1, 1, 0, digest(api_key_spans), api_key_spans),
        (3, 0, 0, 0, digest(""), ""),
    ]


def test_query_matches_python_reference(spark, medium):
    expected = []
    for doc in read_rows(medium, "documents"):
        spans = expected_spans(doc["text"], group=0)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append((doc["doc_id"], *counts, digest(serialized), serialized))
    assert collect_sorted_rows(queries.secret_spans(spark, medium)) == sort_rows(
        expected
    )
