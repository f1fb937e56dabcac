"""Vectorized word splitting and hashing for batches of texts."""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardveil.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    ranges,
    splitmix64,
    to_binary_array,
    to_list_array,
    window_hashes,
)

# Word character classes, as a regular expression and as lookup tables indexed by UTF-8 byte.
NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]+"
NON_SPACE = bytes(not bytes([code]).isspace() for code in range(256))
LETTERS = bytes(code > 127 or bytes([code]).isalpha() for code in range(256))
LETTERS_AND_DIGITS = bytes(code > 127 or bytes([code]).isalnum() for code in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class Words:
    """Splits texts into words, the maximal runs of ``alphabet`` bytes. Null texts have no words.

    Words are indexed across the batch, and ``bounds`` holds each text's word offsets. ``starts``
    and ``ends`` are the words' byte offsets in ``data``; ``text_bounds`` holds each text's byte
    offsets, including one appended space. If ``fold`` is set, ASCII letters are lowercased.
    """

    def __init__(
        self, texts: pa.Array, alphabet: bytes = NON_SPACE, fold: bool = False
    ):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        data, self.text_bounds = from_binary_array(padded, np.uint8)
        raw = data.tobytes() + b" " * 8
        self.data = np.frombuffer(raw.lower() if fold else raw, np.uint8)
        self._inside = np.frombuffer(raw.translate(alphabet), bool)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return all words as a flat string array."""
        word_bytes = to_binary_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )
        return word_bytes.view(pa.string())

    def joined(self, start_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join each span of consecutive words with single spaces."""
        selected = self.strings().take(ranges(start_indices, counts))
        return pc.binary_join(to_list_array(selected, lengths_to_offsets(counts)), " ")

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        prefixes = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = splitmix64(splitmix64(prefixes) + lengths.view(np.uint64))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for word_idx in pending:
            digest = blake2b(
                self.data[self.starts[word_idx] : self.ends[word_idx]], digest_size=8
            )
            hashes[word_idx] = int.from_bytes(digest.digest())
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word window in a text, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return window hashes and per-text offsets. A shorter text with words is one shingle."""
        hashes = self.hashes()
        widths = np.minimum(self.counts, width)
        counts = np.where(widths > 0, self.counts - widths + 1, 0)
        offsets = lengths_to_offsets(counts)
        padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
        shingles = window_hashes(padded, width)[ranges(self.bounds[:-1], counts)]
        for size in np.unique(widths[(widths > 0) & (widths < width)]):
            short_texts = np.flatnonzero(widths == size)
            short_hashes = hashes[ranges(self.bounds[short_texts], widths[short_texts])]
            shingles[offsets[short_texts]] = window_hashes(short_hashes, size)[::size]
        return shingles, offsets
