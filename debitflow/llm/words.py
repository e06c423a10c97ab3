"""Words and runs of words: helpers shared by the text operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. UTF-8 bytes split the same way, so the helpers
work on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: One word, as a regular expression for Spark's SQL functions.
WORD = r"[^\x20\x09-\x0D]+"

#: Texts are cut into blocks of about this many bytes, so that the arrays
#: built for one text stay small however long it is.
BLOCK_BYTES = 1 << 22

_BYTE_VALUES = np.random.default_rng(20240701).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors)
    return _powers["up"][:n], _powers["down"][:n]


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values so that every bit depends on all others."""
    v = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    v = (v ^ (v >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def _blocks(data: bytes) -> Iterator[bytes]:
    """The text in blocks that end between words (a longer word stays whole)."""
    start = 0
    while len(data) - start > BLOCK_BYTES:
        cut = data.find(b" ", start + BLOCK_BYTES)
        line = data.find(b"\n", start + BLOCK_BYTES, cut if cut >= 0 else len(data))
        cut = line if line >= 0 else cut
        if cut < 0:
            break
        yield data[start:cut]
        start = cut
    yield data[start:] if start else data


def _run_hashes(words: list[bytes], k: int) -> np.ndarray:
    """A 64-bit hash of each run of k words, from prefix sums over the bytes."""
    joined = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    up, down = _powers_of_base(len(joined))
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[joined] * up, out=sums[1:])
    ends = np.flatnonzero(joined == 32)
    last = ends[k - 1 :]
    first = np.concatenate(([0], ends[:-1] + 1))[: len(last)]
    return mix64((sums[last] - sums[first]) * down[first])


def run_hashes(data: bytes, k: int) -> tuple[int, np.ndarray]:
    """The number of words and, in text order, the hash of each run of k words.

    A text with fewer words is one run; a text without words has none.
    """
    n_words, carried, hashes = 0, [], []
    for block in _blocks(data):
        new = block.split()
        n_words += len(new)
        words = carried + new
        if len(words) >= k:
            hashes.append(_run_hashes(words, k))
            carried = words[len(words) - k + 1 :]
        else:
            carried = words
    if not hashes:
        return n_words, _run_hashes(carried, len(carried)) if carried else np.empty(0, np.uint64)
    return n_words, hashes[0] if len(hashes) == 1 else np.concatenate(hashes)
