"""Word hashes of many texts at once, by array operations over their joined bytes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64


def byte_table(inside: bytes, high: bool = True) -> np.ndarray:
    """For each byte whether it belongs to a word: those of ``inside``, and all bytes of non-ASCII characters."""
    table = np.zeros(256, bool)
    table[list(inside)] = True
    table[128:] = high
    return table


ALPHANUMERIC = byte_table(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
UNSPACED = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


CHUNK = 1 << 17  # bytes hashed at a time, so that the sums stay in the processor's cache


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    factors = np.full((2, size), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
    factors[:, 0] = 1
    return tuple(np.multiply.accumulate(factors, axis=1))


def mixed(values: np.ndarray) -> np.ndarray:
    """SplitMix64's last steps: every bit of the result depends on every bit of the value."""
    z = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ z >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return z ^ z >> np.uint64(31)


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, a line break after each, and where each text starts (and the end)."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    return data, np.cumsum([0, *(len(t) + 1 for t in texts)])


def word_spans(data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that ``table`` counts as parts of words."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = table[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes give equal hashes wherever they stand.

    Spans follow each other without overlap.
    """
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, base + CHUNK, side="right")))
        part = data[base : ends[j - 1]]
        up, down = _powers(1 << max(CHUNK.bit_length() - 1, len(part).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=sums[1:])
        first, last = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[last] - sums[first]) * down[first]
        i = j
    return mixed(out)
