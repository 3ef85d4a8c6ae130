"""The words of Arrow text columns as Arrow arrays, cut with numpy over whole batches."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Each byte's own value, with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    """Words in order, where each starts and ends in the bytes, and the first word of each text."""

    text: pa.LargeStringArray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def cut_words(data: np.ndarray, at: np.ndarray, between: bytes) -> Words:
    """The words between any of the bytes ``between``, with A-Z lower-cased.

    ``data`` holds the UTF-8 bytes of some texts, which start at ``at[:-1]``; the last ends at
    ``at[-1]``. No word goes on from one text into the next.
    """
    apart = np.zeros(256, dtype=bool)
    apart[list(between)] = True
    inside = np.append(~apart[data], False)
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[at] = True
    starts = np.flatnonzero(inside[:-1] & (np.append(True, ~inside[:-2]) | edge[:-1]))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge[1:])) + 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    letters = LOWER[data[inside[:-1]]]
    text = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters))
    return Words(text, starts, ends, np.searchsorted(starts, at))
