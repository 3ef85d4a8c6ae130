"""Word and shingle hashes of Arrow text columns, computed with numpy over whole batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MASK = (1 << 64) - 1
#: Texts are hashed in pieces of about this many bytes, to bound the working memory.
PIECE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: A fixed random value for each byte; both cases of A-Z share theirs.
_VALUES = np.random.default_rng(7).integers(1, MASK, 256, dtype=np.uint64)[_LOWER]


def scrambled(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values in which every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of some whole texts at a time, and where each text starts and the last ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + PIECE_BYTES, "right")) - 1)
        yield data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words between ASCII white space, A-Z lower-cased, and where each text's begin."""
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(at), dtype=np.int64)
    inside = ~_SPACES[data]
    cut = np.zeros(len(data) + 1, dtype=bool)  # a word can't go on across the border of two texts
    cut[at] = True
    before, after = np.append(False, inside[:-1]) & ~cut[:-1], np.append(inside[1:], False) & ~cut[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _powers(BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(BASE_INVERSE, len(data))[starts]
    return scrambled(hashes), np.searchsorted(starts, at)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words.

    A text with fewer words has its whole word sequence as the one shingle; a text
    without words, or a null, has none.
    """
    for data, at in pieces(texts):
        words, first = word_hashes(data, at)
        runs = max(0, len(words) - width + 1)
        mixed = np.full(runs, width, dtype=np.uint64)
        for k in range(width):
            mixed = mixed * np.uint64(BASE) + words[k : k + runs]
        mixed = scrambled(mixed)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(mixed[a : b - width + 1])
            elif b > a:
                whole = b - a
                for w in words[a:b].tolist():
                    whole = (whole * BASE + w) & MASK
                yield scrambled(np.array([whole], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
