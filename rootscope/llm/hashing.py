"""Vectorised hashes of a text's words and word shingles.

A word is a run of bytes without ASCII white space; A-Z count as a-z. Every word's hash comes from
one running sum over the bytes of the text, so no Python string is made per word.
"""

from __future__ import annotations

from functools import cache

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_VALUE = np.random.default_rng(20).integers(1, 2**63, 256).astype(np.uint64)
_VALUE[ord("A"):ord("Z") + 1] = _VALUE[ord("a"):ord("z") + 1]


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The factor's powers modulo 2**64, and their inverses."""
    inverse = pow(_FACTOR, -1, 2**64)
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64),
                                            np.full(size - 1, base, np.uint64)]))
                 for base in (_FACTOR, inverse))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash for each word, in order."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    edges = np.flatnonzero(np.diff(_IS_WORD[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers(1 << len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of size words; a shorter text's whole sequence is its only run."""
    size = min(size, len(words))
    if not size:
        return words
    combined = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        combined = combined * np.uint64(_FACTOR) + words[k:len(words) - size + 1 + k]
    return mix(combined + np.uint64(size))
