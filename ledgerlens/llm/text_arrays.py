"""Texts as arrays: whole batches of documents cut into hashed words at once.

Words are runs of anything but ASCII white space, with A-Z lowered.  A word is
known by a 64-bit hash of its UTF-8 bytes; at a billion distinct words the
chance that any two of them share one is below 3 %, and any one pair's is
about 5e-20.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BATCH_BYTES = 1 << 22

_BYTES = np.arange(256, dtype=np.uint8)
_SPACE = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWERED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_VALUES = mix(_LOWERED.astype(np.uint64) * _BASE + np.uint64(1))
_POWERS = np.multiply.accumulate(np.full(1 << 12, _BASE, dtype=np.uint64))


@dataclass
class Words:
    """All words of a batch, in order."""

    hashes: np.ndarray
    starts: np.ndarray
    """Byte position of each word in the batch."""
    first: np.ndarray
    """For each document the number of words before it, and the number of all at the end."""

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, a line break after each, and where each starts (with the end at last)."""
    encoded = [text.encode("utf-8", "surrogatepass") for text in texts]
    starts = np.zeros(len(encoded) + 1, dtype=np.int64)
    np.cumsum([len(e) + 1 for e in encoded], out=starts[1:])
    return np.frombuffer(b"\n".join([*encoded, b""]), dtype=np.uint8), starts


def words(buffer: np.ndarray, doc_starts: np.ndarray) -> Words:
    """Cut a batch into words, slice by slice, so that what is held beside the result stays small."""
    global _POWERS
    hashes, starts, at = [], [], 0
    while at < len(buffer):
        end = at + SLICE_BYTES
        if end < len(buffer):
            cut = np.flatnonzero(_SPACE[buffer[at:end]])
            while not len(cut) and end < len(buffer):
                cut = np.flatnonzero(_SPACE[buffer[end : end + SLICE_BYTES]]) + (end - at)
                end += SLICE_BYTES
            end = at + int(cut[-1]) + 1
        part = buffer[at:end]
        space = _SPACE[part]
        before = np.concatenate([[True], space[:-1]])
        begins = np.flatnonzero(before & ~space)
        if len(begins):
            sizes = np.diff(np.append(begins, len(part)))
            place = np.arange(begins[0], len(part)) - np.repeat(begins, sizes)
            if place.max() >= len(_POWERS):
                _POWERS = np.multiply.accumulate(np.full(int(place.max()) * 2, _BASE, dtype=np.uint64))
            values = _VALUES[part[begins[0] :]] * _POWERS[place]
            values[space[begins[0] :]] = 0
            hashes.append(mix(np.add.reduceat(values, begins - begins[0])))
            starts.append(begins + at)
        at = end
    found = np.concatenate(starts) if starts else np.empty(0, dtype=np.int64)
    return Words(
        np.concatenate(hashes) if hashes else np.empty(0, dtype=np.uint64), found, np.searchsorted(found, doc_starts)
    )


def small_batches(frames: Iterator[pd.DataFrame], column: str = "text", size: int = BATCH_BYTES) -> Iterator[pd.DataFrame]:
    """Cut frames so that each holds about ``size`` characters of ``column``, or a single row."""
    for frame in frames:
        sizes = frame[column].str.len().fillna(0).to_numpy(np.int64).cumsum()
        groups = sizes // size
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(frame)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield frame.iloc[a:b]


def small_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    """The columns of ``batches`` as lists, the texts in the last one, cut so that each holds few megabytes or a single row.

    Only what is cut off turns into Python objects, so large batches take little more memory than they came with.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(batch.num_columns - 1)).fill_null(0).to_numpy(zero_copy_only=False)
        groups = sizes.astype(np.int64).cumsum() // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield [column.to_pylist() for column in batch.slice(a, b - a).columns]
