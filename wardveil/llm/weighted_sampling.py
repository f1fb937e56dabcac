"""Improved consistent weighted sampling (ICWS) with LSH banding.

See Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching" (ICDM 2010). Two
weighted sets produce the same sample with probability equal to their weighted Jaccard similarity.
"""

import numpy as np

from wardveil.llm.arrays import splitmix64, window_hashes

# Elements processed per chunk, sized so that the arrays fit in the CPU cache.
_SLICE_SIZE = 256


class WeightedSampler:
    """Draws ``bands * rows`` independent samples from sets of well-mixed 64-bit hashes."""

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows = bands, rows
        seeds = splitmix64(np.arange(1, 5 * bands * rows + 1, dtype=np.uint64))
        self._multipliers = (seeds.astype(np.uint32) | 1).reshape(5, -1, 1)

    def _uniforms(self, elements: np.ndarray) -> np.ndarray:
        """Return five deterministic uniform values in (0, 1) for each (sample, element) pair."""
        low = elements.astype(np.uint32)
        high = (elements >> 32).astype(np.uint32)
        bits = self._multipliers * np.stack([low, high, low, high, low ^ high])[:, None]
        bits >>= 8
        bits |= 1
        uniforms = bits.view(np.int32).astype(np.float32)
        uniforms *= np.float32(2.0**-24)
        return uniforms

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per sample, combining the selected element and its quantized weight."""
        sample_idx = np.arange(self.bands * self.rows)
        min_log_a = np.full(len(sample_idx), np.inf)
        samples = np.zeros(len(sample_idx), np.uint64)
        for start in range(0, len(elements), _SLICE_SIZE):
            chunk = slice(start, start + _SLICE_SIZE)
            u1, u2, u3, u4, beta = self._uniforms(elements[chunk])
            r, c = -np.log(u1 * u2), -np.log(u3 * u4)
            t = np.floor(np.log(weights[chunk]) / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)
            min_idx = log_a.argmin(axis=1)
            candidates = elements[chunk][min_idx] + t[sample_idx, min_idx].astype(
                np.int64
            ).view(np.uint64)
            samples = np.where(
                log_a[sample_idx, min_idx] < min_log_a, candidates, samples
            )
            min_log_a = np.minimum(min_log_a, log_a[sample_idx, min_idx])
        return splitmix64(samples)

    def buckets(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one bucket key per band. Two sets share a key if all samples in the band match."""
        keys = window_hashes(self.samples(elements, weights), self.rows)[:: self.rows]
        return (keys + np.arange(self.bands, dtype=np.uint64)).view(np.int64)
