"""Randomness tests for short strings, calibrated against text of the same length.

A generated key is uniform over its encoding's alphabet and has no serial dependence. Words, paths
and counters fail at least one of the three tests here. Passing is weak evidence for a short
string, so its p-value is the fraction of *decoys* (synthetic text-like strings of the same
encoding and length) that score at least as random. For the tests, see Knuth, "The Art of Computer
Programming", volume 2, section 3.3.2.

Detecting one key among millions of words requires a far smaller p-value than plain sampling can
resolve. Importance sampling solves this: decoys are also drawn from increasingly uniform
distributions, where random-looking strings are common, and reweighted by their likelihood under
the text distribution. P-values then decay exponentially with length.
"""

from dataclasses import dataclass
from functools import cache
from math import erfc
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from wardveil.llm.arrays import lengths_to_offsets, segment_ids, ranges, splitmix64

NUM_DECOYS = 2000

# Each proposal distribution raises the text symbol probabilities to one of these powers (1 is
# text, 0 is uniform) and contributes ``NUM_DECOYS`` samples.
_POWERS = np.linspace(1, 0, 6)

# P-values are rounded up to a logarithmic grid to keep their histogram small.
_STEPS_PER_HALVING = 8

# Longer strings are compared with decoys of this class, and their log p-value is scaled by length.
# This is conservative, since the log p-value falls faster than linearly up to this class.
_LAST_LENGTH_CLASS = 16

# Fraction of a decoy's symbols drawn uniformly, to model the digits and capitals in identifiers.
_DECOY_NOISE = 0.25

# The letters of English from most to least frequent.
_COMMON_LETTERS = "etaoinsrhldcumfpgwybvkxjqz"


@dataclass(frozen=True)
class Encoding:
    """An alphabet, its variants, and its most frequent symbols in ordinary text.

    In a decoy, each ``common`` symbol is ``decay`` times as frequent as the previous one.
    """

    name: str
    spellings: tuple[str, ...]
    common: str = _COMMON_LETTERS
    decay: float = 0.87

    @property
    def size(self) -> int:
        return len(self.spellings[0])

    def symbols(self, data: np.ndarray) -> np.ndarray:
        """Map each byte to its index in this alphabet, or -1 if it is not in the alphabet."""
        lookup = np.full(256, -1)
        for alphabet in self.spellings:
            lookup[list(alphabet.encode())] = np.arange(self.size)
        return lookup[data]


_BASE62 = ascii_uppercase + ascii_lowercase + digits

# Order matters: a string is assigned the first encoding that contains all its characters.
ENCODINGS = (
    Encoding("decimal", (digits,), digits, 0.6),
    Encoding("hex", (digits + "abcdef", digits + "ABCDEF"), digits + "abcdef", 0.7),
    Encoding("base32", (ascii_uppercase + "234567",), _COMMON_LETTERS.upper()),
    Encoding("base36", (digits + ascii_lowercase,)),
    Encoding("base36_upper", (digits + ascii_uppercase,), _COMMON_LETTERS.upper()),
    Encoding("base62", (_BASE62,)),
    Encoding("base64", (_BASE62 + "+/", _BASE62 + "-_")),
)


def run_randomness_tests(
    symbols: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return each string's p-values for the chi-squared, runs and serial-correlation tests.

    The null hypothesis is that the symbols are independent and uniform over ``range(size)``.
    """
    string_ids = segment_ids(offsets)
    lengths = np.diff(offsets)
    counts = np.bincount(
        string_ids * size + symbols, minlength=len(lengths) * size
    ).reshape(-1, size)
    chi_squared = (counts**2).sum(axis=1) * size / lengths - lengths
    # Wilson-Hilferty transform: the cube root of a chi-squared variable is approximately normal.
    variance = 2 / (9 * (size - 1))
    uniformity = (np.cbrt(chi_squared / (size - 1)) - 1 + variance) / np.sqrt(variance)

    def lag1_z_score(values: np.ndarray) -> np.ndarray:
        products = values[:-1] * values[1:] * (string_ids[:-1] == string_ids[1:])
        return np.bincount(string_ids[:-1], products, len(lengths)) / np.sqrt(
            lengths - 1
        )

    standardized = (symbols - (size - 1) / 2) / np.sqrt((size**2 - 1) / 12)
    # Each sign change ends a run, so products of adjacent signs count the runs about the median.
    runs = lag1_z_score(np.sign(standardized))
    correlation = lag1_z_score(standardized)
    z_scores = np.stack([uniformity, np.abs(runs), np.abs(correlation)])
    return np.vectorize(erfc, [float])(z_scores / np.sqrt(2)) * [[0.5], [1], [1]]


def _fisher_statistic(
    symbols: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Combine the tests' p-values with Fisher's method. Lower values mean more random."""
    return -2 * np.log(
        np.maximum(run_randomness_tests(symbols, offsets, size), 1e-300)
    ).sum(axis=0)


@cache
def _decoy_tail(encoding: Encoding, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoys' sorted Fisher statistics and their log CDF under the text distribution."""
    common_weights = encoding.decay ** np.arange(len(encoding.common))
    text_probs = np.full(encoding.size, _DECOY_NOISE / encoding.size)
    text_probs[encoding.symbols(list(encoding.common.encode()))] += (
        (1 - _DECOY_NOISE) * common_weights / common_weights.sum()
    )
    proposals = text_probs ** _POWERS[:, None]
    proposals /= proposals.sum(axis=1, keepdims=True)
    counters = np.arange(1, NUM_DECOYS * length + 1, dtype=np.uint64)
    scores, log_weights = [], []
    for index, probs in enumerate(proposals):
        draws = splitmix64(counters + np.uint64(index * len(counters))) / 2.0**64
        symbols = np.cumsum(probs)[:-1].searchsorted(draws)
        scores.append(
            _fisher_statistic(
                symbols, np.arange(NUM_DECOYS + 1) * length, encoding.size
            )
        )
        decoys = symbols.reshape(NUM_DECOYS, length)
        log_ratios = [row[decoys].sum(axis=1) for row in np.log(proposals / text_probs)]
        log_weights.append(-np.logaddexp.reduce(log_ratios))
    scores = np.concatenate(scores)
    log_weights = np.concatenate(log_weights)
    order = scores.argsort(kind="stable")
    log_tail = np.logaddexp.accumulate(log_weights[order])
    return scores[order], log_tail - log_tail[-1]


def _quantize_p_values(log_p_values: np.ndarray) -> np.ndarray:
    steps = np.ceil(log_p_values / np.log(2) * _STEPS_PER_HALVING)
    return np.maximum(np.exp2(steps / _STEPS_PER_HALVING), np.finfo(float).tiny)


class RandomnessScorer:
    """Computes p-values for strings. Decoys are generated lazily and deterministically."""

    def assess(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Return the ``encoding``, ``length_class`` and ``p_value`` of base64-like strings.

        Class ``c`` covers lengths from ``2 ** (c / 2)`` up to the start of the next class.
        """
        lengths = np.diff(offsets)
        matches = [
            np.minimum.reduceat(enc.symbols(data), offsets[:-1]) >= 0
            for enc in ENCODINGS
        ]
        encoding_ids = np.argmax(matches, axis=0)
        classes = np.minimum(2 * np.log2(lengths), _LAST_LENGTH_CLASS).astype(np.int64)
        log_p = np.empty(len(lengths))
        # Shorter decoys make p-values conservative, so each half-class bucket gets its own decoys.
        buckets = np.minimum(4 * np.log2(lengths), 2 * _LAST_LENGTH_CLASS).astype(
            np.int64
        )
        for encoding_id, bucket in set(zip(encoding_ids.tolist(), buckets.tolist())):
            encoding = ENCODINGS[encoding_id]
            mask = (encoding_ids == encoding_id) & (buckets == bucket)
            decoy_scores, log_tail = _decoy_tail(encoding, int(2 ** (bucket / 4)))
            symbols = encoding.symbols(data[ranges(offsets[:-1][mask], lengths[mask])])
            scores = _fisher_statistic(
                symbols, lengths_to_offsets(lengths[mask]), encoding.size
            )
            log_p[mask] = log_tail[decoy_scores[:-1].searchsorted(scores, "right")]
        log_p *= np.maximum(lengths / 2 ** (_LAST_LENGTH_CLASS / 2), 1)
        names = np.array([enc.name for enc in ENCODINGS])
        return {
            "encoding": names[encoding_ids],
            "length_class": classes,
            "p_value": _quantize_p_values(log_p),
        }
