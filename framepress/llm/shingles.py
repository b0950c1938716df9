"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

# Random odd multipliers and byte values, the same in every process.
_random = np.random.default_rng(20240607)
BYTE_VALUES = _random.integers(1, 2**63, 256, "u8")
BASE = int(_random.integers(2**40, 2**62)) * 2 + 1
PLACES = _random.integers(2**40, 2**62, 64, "u8") * np.uint64(2) + np.uint64(1)
WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
FOLD = np.arange(256, dtype="u1")
FOLD[65:91] += 32
BLOCK_BYTES = 2**19


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes with every input bit spread over all output bits (SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, "u8"), np.full(n - 1, base, "u8")])) if n else np.zeros(0, "u8")


def _block(texts: list[bytes], words: int) -> list[np.ndarray]:
    data = np.frombuffer(b"\n".join([*texts, b""]), "u1")
    white = WHITE[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], white]).astype("i1")))
    start, stop = edge[0::2], edge[1::2]
    # A word's hash is the difference of two running sums, brought back to the word's own start.
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(BYTE_VALUES[FOLD[data]] * _powers(BASE, len(data)), dtype="u8")])
    back = _powers(pow(BASE, -1, 2**64), len(data))
    word = mixed((sums[stop] - sums[start]) * back[start] + (stop - start).astype("u8"))
    ends = np.cumsum([len(t) + 1 for t in texts])
    limits = np.concatenate([[0], np.searchsorted(start, ends)])
    runs = len(word) - words + 1
    shingle = np.zeros(max(runs, 0), "u8")
    for k in range(words if runs > 0 else 0):
        shingle += word[k : k + runs] * PLACES[k]
    shingle = mixed(shingle)
    result = []
    for a, b in zip(limits, limits[1:]):
        if b - a >= words:
            result.append(np.unique(shingle[a : b - words + 1]))
        elif b > a:
            result.append(mixed(np.array([(word[a:b] * PLACES[: b - a]).sum(dtype="u8") + np.uint64(b - a)], "u8")))
        else:
            result.append(np.zeros(0, "u8"))
    return result


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Per text, its distinct runs of ``words`` words as sorted hashes.

    Words are what white space (space, tab to carriage return) parts, with A-Z
    lower-cased. A text of fewer words has all of them as its only run; one
    without words, or null, has none.
    """
    result: list[np.ndarray] = []
    block: list[bytes] = []
    size = 0
    for text in texts:
        block.append((text or "").encode())
        size += len(block[-1])
        if size > BLOCK_BYTES:
            result += _block(block, words)
            block, size = [], 0
    return result + (_block(block, words) if block else [])
