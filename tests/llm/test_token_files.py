"""Exact round-trip tests for Elias-Fano coding, the token encoder and token files."""

import mmap
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    make_doc_rows,
    edge_case_rows,
    generate_text,
)
from tests.support import read_rows, settings
from wardveil.errors import MissingInputError
from wardveil.llm import queries
from wardveil.llm.elias_fano import EliasFano, encode_sorted
from wardveil.llm.token_files import Shard, read_token_files, write_token_files
from wardveil.llm.tokenizer import Encoder


def read_tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


@examples(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1)) | st.lists(st.integers(0, 40), max_size=700))
def test_elias_fano_round_trips_sorted_integers(numbers):
    numbers.sort()
    encoded = encode_sorted(np.array(numbers, np.uint64))
    sequence = EliasFano(encoded + b"other bytes")
    assert sequence.n_bytes == len(encoded)
    assert sequence.select(np.arange(len(sequence))[::-1]).tolist() == numbers[::-1]


def test_encoded_offsets_use_near_optimal_space():
    offsets = np.cumsum(np.random.default_rng(1).integers(1, 2000, 50_000))
    sequence = EliasFano(encode_sorted(offsets))
    assert 8 * sequence.n_bytes / len(offsets) < 2.2 + np.log2(
        offsets[-1] / len(offsets)
    )
    assert (sequence.select(np.arange(len(offsets))) == offsets).all()
    with pytest.raises(IndexError):
        sequence.select([len(offsets)])
    with pytest.raises(ValueError):
        encode_sorted(np.array([2, 1]))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(7)
    encoder = Encoder(read_tokenizer_file(name))
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "the",
        "'s",
        "'",
        "12",
        ".",
        "é",
        "日本",
        "😀",
        "\x00",
        "<",
    ]
    fragments += [
        *map(chr, (0x1F, 0x85, 0xA0, 0x1680, 0x2003, 0x3000)),
        "<|endoftext|>",
        ",",
        "Z",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(200)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
    assert encoder.encode(pa.array(["", ""]))[1].tolist() == [0, 0, 0]


def test_edge_cases_round_trip_in_order_across_shards(spark, target, ids_of):
    extreme_id_rows = [(2**63 - 1, "last", "en", "a"), (-(2**63), "first", "en", "a")]
    rows = (
        make_doc_rows(generate_text(n, n) for n in range(150))
        + edge_case_rows()
        + extreme_id_rows
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(create_corpus_df(spark, rows), target, shard_text_bytes=3000)
    stored_rows = read_token_files(spark, target).orderBy("start").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sort_rows(actual) == sort_rows((row[0], ids_of(row[1])) for row in rows)
    non_null_ids = sorted(row[0] for row in rows if row[0] is not None)
    assert [row.doc_id for row in stored_rows] == non_null_ids + [None] * 3
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([len(ids) for _, ids in actual])[:-1],
    ]

    files = sorted(Path(target, "shards").glob("part-*"))
    with files[1].open("rb") as file:
        shard = Shard(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
    assert len(files) > 10 and shard.ids.dtype == np.uint16
    assert (
        shard.doc_ids()[len(shard) - 1].as_py(),
        shard[len(shard) - 1].tolist(),
    ) in actual


def test_large_duplicate_group_is_split_across_write_tasks(spark, target, ids_of):
    docs_df = spark.range(0, 4000, 1, 16).selectExpr(
        "cast(null as bigint) doc_id", "'again' text"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(docs_df, target)
    shards = [
        Shard(file.read_bytes()) for file in Path(target, "shards").glob("part-*")
    ]
    assert max(map(len, shards)) <= 1000
    tokens_per_doc = len(ids_of("again"))
    starts = sorted(row.start for row in read_token_files(spark, target).collect())
    assert starts == list(range(0, 4000 * tokens_per_doc, tokens_per_doc))


def test_minimal_shard_is_not_mistaken_for_end_marker(spark, target):
    write_token_files(create_corpus_df(spark, [(None, None, None, None)]), target)
    shards = [
        Shard(file.read_bytes())
        for file in sorted(Path(target, "shards").glob("part-*"))
    ]
    assert [(len(shard), shard.start_in_range) for shard in shards] == [(1, 0), (0, 1)]
    assert read_token_files(spark, target).collect() == [(None, 0, 1, bytes(4))]


def test_empty_input_and_missing_files(spark, target):
    with pytest.raises(MissingInputError):
        read_token_files(spark, target)
    write_token_files(create_corpus_df(spark, []), target)
    assert read_token_files(spark, target).collect() == []


def test_query_matches_reference_tokenizer(spark, small, ids_of):
    expected, start = [], 0
    for doc in sorted(read_rows(small, "documents"), key=lambda doc: doc["doc_id"]):
        ids = np.array(ids_of(doc["text"]), "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_file_round_trip(spark, small).collect()))
        == expected
    )
