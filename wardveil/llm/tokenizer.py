"""Batch text encoding and token decoding using a ``tokenizers`` vocabulary file."""

import json
import os
import pickle
import re
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardveil.errors import require_settings
from wardveil.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    to_binary_array,
    to_list_array,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_ASCII_LETTERS = np.array([bytes([code]).isalpha() for code in range(256)])

_MAX_CACHE_BYTES = 32 << 20
_PIECES_PER_CALL = 64


def _splits_at_spaces(config: dict) -> bool:
    """Check for plain byte-level BPE, where a space before a word always starts a new token."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(re.fullmatch(r"[!-+/-~]+", token["content"]) for token in added_tokens)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Most words in a corpus are repeated. When the vocabulary allows it, texts are split into pieces
    at boundaries no token can span, and each distinct piece is encoded once and cached.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        config = json.loads(tokenizer_json)
        self.n_ids = max(vocabulary.values()) + 1
        self._by_piece = _splits_at_spaces(config)
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = np.arange(256) > ord(" ")
        added_lead_bytes = [
            token["content"].encode()[0] for token in config.get("added_tokens", [])
        ]
        self._opens_word[_UNICODE_SPACE_LEAD_BYTES + added_lead_bytes] = False
        self._forget()

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._piece_ids = pa.array([], pa.list_(pa.int32()))

    def _ids(self, inputs: Iterable[str | list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Run the underlying tokenizer on each text or list of pieces; return ids and offsets."""
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        encodings = (
            encode([item], is_pretokenized=isinstance(item, list))[0] for item in inputs
        )
        ids = [np.array(encoding.ids, np.int32) for encoding in encodings]
        return np.concatenate([np.empty(0, np.int32), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Flag spaces that precede a word in the same text, with one extra entry for the end."""
        is_start = np.zeros(len(data) + 1, bool)
        is_start[:-2] = (data[:-1] == ord(" ")) & self._opens_word[data[1:]]
        is_start[offsets - 1] = False
        return is_start

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find splits before words, between a letter and "," or ".", and after single newlines."""
        is_split = self._word_starts(data, offsets)
        punctuation = (
            np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        )
        is_split[punctuation[_ASCII_LETTERS[data[punctuation - 1]]]] = True
        newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
        follows_text = (data[newlines - 1] > ord(" ")) & (data[newlines - 1] < 128)
        is_split[newlines[follows_text & self._opens_word[data[newlines + 1]]] + 1] = (
            True
        )
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _learn(self, pieces: pa.Array, concatenate: bool) -> np.ndarray:
        """Encode new pieces in batches, cache their token ids, and return their cache indices."""
        data, offsets = from_binary_array(pieces, np.uint8)
        batch_offsets = np.append(
            np.arange(0, len(pieces), _PIECES_PER_CALL), len(pieces)
        )
        if concatenate:
            inputs = to_binary_array(data, offsets[batch_offsets]).view(pa.string())
        else:
            inputs = to_list_array(pieces.view(pa.string()), batch_offsets)
        ids, _ = self._ids(inputs.to_pylist())
        piece_ids = to_list_array(
            ids, lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        )
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._piece_ids = pa.concat_arrays([self._piece_ids, piece_ids])
        return np.arange(len(self._pieces) - len(pieces), len(self._pieces))

    def _ids_of_distinct(self, pieces: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._piece_ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        hits = pc.index_in(self._pieces, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        data, offsets = from_binary_array(pieces, np.uint8)
        # Pieces that start with a space and a word are safe to concatenate: no token can span them.
        can_concatenate = self._word_starts(data, offsets)[offsets[:-1]]
        for concatenate in (True, False):
            is_miss = (cache_indices < 0) & (can_concatenate == concatenate)
            cache_indices[is_miss] = self._learn(pieces.filter(is_miss), concatenate)
        return self._piece_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Texts must not be null."""
        if not self._by_piece:
            return self._ids(texts.to_pylist())
        data, offsets = from_binary_array(texts, np.uint8)
        splits = self._cuts(data, offsets)
        pieces = to_binary_array(data, splits).dictionary_encode()
        ids = self._ids_of_distinct(pieces.dictionary).take(pieces.indices)
        id_offsets = ids.offsets.to_numpy()[splits.searchsorted(offsets)]
        return ids.flatten().to_numpy(), id_offsets.astype(np.int64)


class Decoder:
    """Decoder that exactly matches ``Tokenizer.decode(ids, skip_special_tokens=False)``.

    Byte-level tokens decode to the same bytes in any context, so they use a lookup table.
    """

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        if (json.loads(tokenizer_json).get("decoder") or {}).get("type") == "ByteLevel":
            self._tokenizer, self._table = None, self._bytes_of_tokens(
                tokenizer.get_vocab()
            )
        else:
            self._tokenizer, self._table = tokenizer, None

    @staticmethod
    def _bytes_of_tokens(vocabulary: dict[str, int]) -> pa.Array:
        """Map ids to bytes. Printable bytes represent themselves; others use code points 256+."""
        printable = [code for code in range(33, 256) if chr(code).isprintable()]
        remapped = enumerate(sorted(set(range(256)) - set(printable)), 256)
        char_to_byte = {
            chr(codepoint): code
            for codepoint, code in (*zip(printable, printable), *remapped)
        }
        table = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            codes = list(map(char_to_byte.get, token))
            table[token_id] = token.encode() if None in codes else bytes(codes)
        return pa.array(table, pa.large_binary())

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text."""
        if self._table is None:
            return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return (
            from_binary_array(self._table.take(ids), np.uint8)[0]
            .tobytes()
            .decode(errors="replace")
        )


class _SelfContainedPickle:
    """Wrapper that unpickles as the wrapped object, even where this package is not installed."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _read_tokenizer_json(path: str | None) -> str:
    if path is None:
        require_settings(TOKENIZER_DIR=os.environ.get("TOKENIZER_DIR"))
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    with open(path, encoding="utf-8") as file:
        return file.read()


def broadcast_encoder(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast an ``Encoder`` for ``path``, defaulting to the vocabulary in ``$TOKENIZER_DIR``.

    Each worker process deserializes a broadcast once, so its tasks share the encoder's cache.
    """
    return spark.sparkContext.broadcast(
        _SelfContainedPickle(Encoder(_read_tokenizer_json(path)))
    )


def broadcast_decoder(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``Decoder`` for ``path``, with the same default as ``broadcast_encoder``."""
    return spark.sparkContext.broadcast(
        _SelfContainedPickle(Decoder(_read_tokenizer_json(path)))
    )
