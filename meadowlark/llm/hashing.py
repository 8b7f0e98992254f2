"""Polynomial hashes of every stretch of a byte array, from one pass over it.

``prefix_hashes`` keeps the sum of ``byte * BASE ** place`` up to each place, modulo 2**64. The difference of
two sums is the hash of the stretch between them, times a power of the base that its place sets.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_ODD = np.uint64(0xD6E8FEB86659FD93)
_tables: dict[int, np.ndarray] = {}


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """``base ** i`` for ``i`` below ``n``; a worker keeps the longest table."""
    table = _tables.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 12), base, np.uint64)
        table[0] = 1
        _tables[base] = table = np.cumprod(table)
    return table[:n]


def inverse_powers(n: int) -> np.ndarray:
    return powers(n, pow(_BASE, -1, 1 << 64))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data)), out=sums[1:])
    return sums


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` with every bit spread over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * _ODD
    return values ^ (values >> np.uint64(29))


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from ``starts`` to ``ends``, equal for equal bytes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * inverse_powers(len(sums))[starts])


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` bytes from each place on."""
    return mixed((sums[width:] - sums[:-width]) * inverse_powers(len(sums) - width))
