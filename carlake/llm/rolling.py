"""Hashes of all stretches of a byte string, computed with numpy."""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20240501)
_BASE = 0x9E3779B97F4A7C15
#: A random number for each byte value.
_BYTES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_INVERSE = pow(_BASE, -1, 1 << 64)
_tables = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of one of the two bases, modulo 2**64."""
    while len(_tables[base]) < n:
        table = _tables[base]
        _tables[base] = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
    return _tables[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each number's bits over all 64."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Stretches:
    """Hashes of ``data[start:end]`` for many starts and ends at once."""

    def __init__(self, data: bytes | np.ndarray):
        values = _BYTES[np.frombuffer(data, dtype=np.uint8)]
        self.size = len(values)
        # Byte i weighs base**i; a stretch's share of the sum is brought down to
        # start at weight 1, so that equal stretches agree wherever they stand.
        self._down = powers(_INVERSE, self.size + 1)
        weighed = np.cumsum(values * powers(_BASE, self.size), dtype=np.uint64)
        self._sum = np.concatenate([np.zeros(1, np.uint64), weighed])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sum[end] - self._sum[start]) * self._down[start] + (end - start).astype(np.uint64))
