"""Vectorised access to the texts of an Arrow batch.

Operators that look at every byte or word of a text run inside Spark tasks on
Arrow batches.  They take a batch in blocks of a few hundred kilobytes, whole
texts each, so that the arrays built over a block stay small whatever the
batch holds; only a text longer than a block gets a block of its own size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_GOLDEN = 0x9E3779B97F4A7C15
_ODD = np.uint64(_GOLDEN)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of whole texts; a null text is empty.

    ``offsets`` has one more entry than the block has texts; text ``i`` of the
    block is ``bytes[offsets[i]:offsets[i + 1]]`` in UTF-8.
    """
    column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        low = offsets[first]
        yield first, data[low : offsets[last]], offsets[first : last + 1] - low
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    values = (values ^ (values >> np.uint64(29))) * _ODD
    return values ^ (values >> np.uint64(32))


def window_hashes(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values; equal windows hash alike wherever they stand.

    Built by doubling: windows of 2, 4, 8, ... values are combined from two
    halves, and ``width`` from the powers of two in it.
    """
    if len(values) < width:
        return np.zeros(0, np.uint64)
    current = mixed(values.astype(np.uint64) + np.uint64((seed * 2 + 1) * _GOLDEN % (1 << 64)))
    done, taken, size = None, 0, 1
    while True:
        if width & size:
            if done is None:
                done = current
            else:
                keep = len(values) - taken - size + 1
                done = done[:keep] * _STEP + current[taken : taken + keep]
                done ^= done >> np.uint64(31)
            taken += size
        if taken == width:
            return mixed(done)
        keep = len(current) - size
        current = current[:keep] * np.uint64(0xA0761D6478BD642F + 2 * size) + current[size:]
        current ^= current >> np.uint64(32)
        size *= 2


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0xD1342543DE82EF95
    forward = np.full(length, base, np.uint64)
    backward = np.full(length, pow(base, -1, 1 << 64), np.uint64)
    forward[0] = backward[0] = 1
    return np.cumprod(forward, dtype=np.uint64), np.cumprod(backward, dtype=np.uint64)


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)


def segment_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives a 64-bit hash of each ``data[start:end]``, after one pass over the bytes."""
    forward, backward = _powers(1 << max(16, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * forward[: len(data)], out=sums[1:])
    return lambda starts, ends: mixed((sums[ends] - sums[starts]) * backward[starts] + (ends - starts).astype(np.uint64))


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of :func:`segment_hasher` for one set of segments."""
    return segment_hasher(data)(starts, ends)


def spans_of(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


def word_spans(is_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the words of a block, given which bytes belong to words.

    A word ends where its text ends, even if the next text begins with a word.
    """
    lengths = np.diff(offsets)
    begins = np.zeros(len(is_word) + 1, bool)
    begins[offsets[:-1][lengths > 0]] = True
    before = np.concatenate(([False], is_word[:-1])) if len(is_word) else is_word
    starts = np.flatnonzero(is_word & (~before | begins[:-1]))
    after = np.concatenate((is_word[1:], [False])) if len(is_word) else is_word
    begins[len(is_word)] = True
    ends = np.flatnonzero(is_word & (~after | begins[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1
