"""Hashes of all substrings of a text in constant time each."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256).astype(np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of all substrings of a text, from sums of its bytes times powers of a base."""

    _powers = {b: np.ones(1, np.uint64) for b in (_BASE, _INVERSE)}

    def __init__(self, text: np.ndarray):
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTES[text] * self._power(_BASE, len(text)), out=self.sums[1:])
        self.back = self._power(_INVERSE, len(text) + 1)

    @classmethod
    def _power(cls, base: np.uint64, n: int) -> np.ndarray:
        if len(cls._powers[base]) < n:
            steps = np.full(max(n, 1 << 17), base, np.uint64)
            steps[0] = 1
            cls._powers[base] = np.cumprod(steps)
        return cls._powers[base][:n]

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))
