"""Improved consistent weighted sampling (Ioffe, 2010), with LSH banding.

Two vectors produce the same sample with probability equal to their weighted Jaccard similarity. Each feature's
random values are derived by hashing its id, so no feature lookup table is needed.
"""

import numpy as np

from jobscope.llm.arrays import splitmix64_hash

_FEATURE_BATCH_SIZE = 128


class WeightedMinHasher:
    """Hashes a weighted vector into `bands` LSH band keys of `rows` samples each."""

    def __init__(self, bands: int, rows: int):
        self._bands = bands
        self._samples = np.arange(bands * rows)
        self._factors = (
            splitmix64_hash(np.arange(10 * bands * rows))
            .astype(np.uint32)
            .reshape(2, 5, 1, -1)
            | 1
        )

    def _uniforms(self, features: np.ndarray) -> np.ndarray:
        """Return uniform values in the open interval (0, 1), with shape (5, features, samples)."""
        low = features.astype(np.uint32)[:, None]
        high = (features >> 32).astype(np.uint32)[:, None]
        bits = low * self._factors[0]
        bits += high * self._factors[1]
        bits ^= bits >> 16
        bits *= np.uint32(0x7FEB352D)
        bits >>= 9
        # Set the exponent and lowest mantissa bit so the bits encode a float32 strictly between 1 and 2.
        bits |= np.uint32(0x3F800001)
        return np.subtract(bits.view(np.float32), 1, out=bits.view(np.float32))

    def samples(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: one hash per sampled (feature, quantised weight level) pair.

        Weights must be positive.
        """
        min_ranks = np.full(len(self._samples), np.inf, np.float32)
        selected = np.zeros(len(min_ranks), np.uint64)
        levels = np.zeros(len(min_ranks), np.int64)
        for start in range(0, len(features), _FEATURE_BATCH_SIZE):
            batch = slice(start, start + _FEATURE_BATCH_SIZE)
            uniforms = self._uniforms(features[batch])
            # `step` and `scale` are Gamma(2, 1) distributed.
            step, scale = -np.log(uniforms[:2] * uniforms[2:4])
            level = np.floor(np.log(weights[batch, None]) / step + uniforms[4])
            rank = np.log(scale) - step * (level - uniforms[4] + 1)
            best = rank.argmin(axis=0)
            improved = np.flatnonzero(rank[best, self._samples] < min_ranks)
            best = best[improved]
            min_ranks[improved], selected[improved], levels[improved] = (
                rank[best, improved],
                features[batch][best],
                level[best, improved],
            )
        return splitmix64_hash(
            selected ^ splitmix64_hash(levels * len(min_ranks) + self._samples)
        )

    def band_keys(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return (
            self.samples(features, weights)
            .reshape(self._bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )
