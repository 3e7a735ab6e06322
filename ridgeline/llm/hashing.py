"""Hashing of words and word windows, shared by the operators that compare texts.

A word is a maximal run of characters other than ASCII white space; A-Z count
as a-z. Hashes are 64-bit and equal on every machine, so they can be shuffled.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: White space between words, as a character class of a regular expression.
SPACE = r"\x20\x09-\x0D"


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit changes every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of ``text``, in order; empty for null."""
    # bytes.lower and bytes.split know ASCII only, which is the definition above.
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` words, by doubling the run length; empty if there is none."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    count = len(words) - n + 1
    block, size, done, out = words, 1, 0, np.zeros(count, np.uint64)
    while True:
        if n & size:
            out = mix(out * np.uint64(0x9E3779B97F4A7C15) + block[done : done + count])
            done += size
        if done == n:
            return out
        block = mix(block[:-size] * np.uint64(0xD6E8FEB86659FD93) + block[size:])
        size *= 2


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over each window of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[: len(values) - rest], values[rest:]) if rest else values
