"""Helpers for functions that Spark runs over Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one slice holds at most, unless a single text is longer.
SLICE_BYTES = 4 << 20


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    """The column as large strings without nulls (a null text is an empty one)."""
    return pc.fill_null(batch.column(name).cast(pa.large_string()), "")


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offsets at which each begins and ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], name: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each slice take at most ``most`` bytes.

    Rows are never dropped: a text longer than that makes a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False))
        begin, before = 0, 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(begin, end - begin)
            begin, before = end, int(ends[end - 1])


ODD = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def mixed(values: np.ndarray) -> np.ndarray:
    """Each value with its bits spread over all places."""
    values = (values ^ values >> np.uint64(30)) * ODD[1]
    values = (values ^ values >> np.uint64(27)) * ODD[2]
    return values ^ values >> np.uint64(31)


_BYTE = mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * ODD[0])
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]  # case of ASCII letters doesn't count


def word_hashes(texts: pa.Array, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and where those of each text begin and end.

    ``in_word`` tells for each of the 256 bytes whether words consist of it.
    """
    data, offsets = text_buffer(texts)
    inside = in_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts_text = offsets[:-1][np.diff(offsets) > 0]
    begins[starts_text] = inside[starts_text]
    first = np.flatnonzero(begins)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    # A word's hash: bytes times a power for their place, added up.
    place = np.arange(len(data), dtype=np.int64)
    place[first[0]:] -= np.repeat(first, np.diff(first, append=len(data)))
    powers = np.cumprod(np.full(int(place[first[0]:].max()) + 1, ODD[0]))
    value = np.where(inside, _BYTE[data], np.uint64(0))
    value[first[0]:] *= powers[place[first[0]:]]
    return mixed(np.add.reduceat(value, first)), np.searchsorted(first, offsets)
