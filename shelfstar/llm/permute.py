"""A keyed permutation of the numbers below n, computed for any number on its own.

An alternating Feistel network over pairs (left, right) with left below a and
right below b, where a * b is the least such product from n on.  Results that
are not below n are sent through again (cycle walking) until they are.
"""

from __future__ import annotations

import math

import numpy as np

ROUNDS = 8


def _mixed(values: np.ndarray, seed: int, turn: int) -> np.ndarray:
    """SplitMix64 of the value, the seed and the round's number, below 2^63."""
    z = values.astype(np.uint64) + np.uint64((seed * 0xD1342543DE82EF95 + (turn + 1) * 0x9E3779B97F4A7C15) % (1 << 64))
    z = (z ^ z >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ z >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return ((z ^ z >> np.uint64(31)) >> np.uint64(1)).astype(np.int64)


def _walk(numbers: np.ndarray, n: int, seed: int, turns: range, sign: int) -> np.ndarray:
    out = np.array(numbers, np.int64)
    a = max(1, math.isqrt(max(n - 1, 0)) + 1)
    b = -(-n // a)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] // b, out[todo] % b
        for turn in turns:
            if turn % 2:
                right = (right + sign * (_mixed(left, seed, turn) % b)) % b
            else:
                left = (left + sign * (_mixed(right, seed, turn) % a)) % a
        out[todo] = left * b + right
        todo = todo[out[todo] >= n]
    return out


def permuted(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Where each of ``numbers`` (all below ``n``) goes."""
    return _walk(numbers, n, seed, range(ROUNDS), 1)


def restored(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The inverse of ``permuted``."""
    return _walk(numbers, n, seed, range(ROUNDS - 1, -1, -1), -1)
