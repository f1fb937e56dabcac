"""Elias-Fano encoding of sorted integers, with random access.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. A value's low bits are stored
verbatim. Its high bits are encoded by setting position ``high + index`` in a bit vector, so
decoding them is a *select* query: finding the set bit of a given rank. See Vigna, "Quasi-succinct
indices" (WSDM 2013).

Layout (little-endian, least significant bit first): a header of three uint32 (value count, low bits
per value, bit vector size in bytes); the position of every 256th set bit as uint32; the bit vector;
the low bits.
"""

import struct

import numpy as np

_HEADER = "<3I"
_ONES_PER_SAMPLE = 256


def encode_sorted(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned 64-bit integers."""
    values = np.asarray(values, np.uint64)
    if (values[1:] < values[:-1]).any():
        raise ValueError("the numbers must not decrease")
    count = len(values)
    max_value = int(values.max(initial=0))
    width = max((max_value // max(count, 1)).bit_length() - 1, 0)
    ones = (values >> width).astype(np.int64) + np.arange(count)
    bit_vector = np.zeros((max_value >> width) + count, bool)
    bit_vector[ones] = True
    high = np.packbits(bit_vector, bitorder="little")
    low_bits = (values[:, None] >> np.arange(width, dtype=np.uint64) & 1).astype(bool)
    parts = (
        ones[::_ONES_PER_SAMPLE].astype("<u4"),
        high,
        np.packbits(low_bits, bitorder="little"),
    )
    return struct.pack(_HEADER, count, width, len(high)) + b"".join(map(bytes, parts))


class EliasFano:
    """A view of the encoded sequence stored in the first ``n_bytes`` of a buffer."""

    def __init__(self, buffer: bytes | memoryview):
        self._count, self._width, high_bytes = struct.unpack_from(_HEADER, buffer)
        sample_bytes = 4 * -(-self._count // _ONES_PER_SAMPLE)
        low_bytes = -(-self._count * self._width // 8)
        ends = np.cumsum(
            [struct.calcsize(_HEADER), sample_bytes, high_bytes, low_bytes]
        )
        self.n_bytes = int(ends[-1])
        data = np.frombuffer(buffer, np.uint8, self.n_bytes)
        _, samples, self._high, self._low = np.split(data, ends[:-1])
        self._samples = samples.view("<u4")

    def __len__(self) -> int:
        return self._count

    def _ones_from(self, sample: int) -> np.ndarray:
        """Return the set bit positions from one sample to the next, reading only those bytes."""
        start, *next_start = self._samples[sample : sample + 2].tolist()
        block = self._high[start // 8 : next_start[0] // 8 + 1 if next_start else None]
        return (
            np.flatnonzero(np.unpackbits(block, bitorder="little")[start % 8 :]) + start
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self._count)).any():
            raise IndexError(f"there are {self._count} numbers")
        samples, ranks = np.divmod(indices, _ONES_PER_SAMPLE)
        ones = np.empty_like(indices)
        for sample in np.unique(samples):
            ones[samples == sample] = self._ones_from(sample)[ranks[samples == sample]]
        bit_offsets = indices[:, None] * self._width + np.arange(self._width)
        bits = (self._low[bit_offsets // 8] >> bit_offsets % 8 & 1).astype(np.uint64)
        low = (bits << np.arange(self._width, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return (ones - indices).astype(np.uint64) << self._width | low
