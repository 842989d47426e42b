"""Hashes of words and word shingles, computed on whole batches of texts with numpy.

A word is a maximal run of bytes other than ASCII white space.  Each word gets
a 64-bit hash of its bytes, taken from running sums over the joined batch, so
no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Texts are joined into blocks of about this many bytes, which bounds the
# arrays below to some tens of MB (a longer single text is a block of its own).
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(20240701).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(n: int, base: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def blocks(texts: Iterable[bytes | None]) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of about BLOCK_BYTES; a missing text is empty."""
    block, size = [], 0
    for text in texts:
        block.append(text or b"")
        size += len(block[-1]) + 1
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def word_hashes(block: list[bytes], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the block in order, and each text's first word index (one more entry at the end)."""
    data = np.frombuffer(b" ".join(block) + b" ", np.uint8)
    space = _SPACE[data]
    before = np.concatenate(([True], space[:-1]))
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(~before & space)
    codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes[data] * _power_table(len(data), _BASE), dtype=np.uint64)))
    inverse = _power_table(len(data), pow(_BASE, -1, 1 << 64))
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    limits = np.concatenate(([0], np.cumsum([len(t) + 1 for t in block])))
    return hashes, np.searchsorted(starts, limits)


def shingle_sets(block: list[bytes], width: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``width`` consecutive lower-cased words.

    A text of fewer words has one shingle, its whole sequence; a text without
    words has none.
    """
    words, first = word_hashes(block)
    n = len(words)
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    after = np.repeat(first[1:], np.diff(first))  # for each word, where its text ends
    at, total = np.arange(n), np.zeros(n, np.uint64)
    for k in range(width):
        factor = np.uint64(pow(_BASE, k + 1, 1 << 64))
        total += np.where(at + k < after, padded[k : k + n], np.uint64(0)) * factor
    total = mix(total)
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        sets.append(np.unique(total[a : max(b - width + 1, min(a + 1, b))]))
    return sets
