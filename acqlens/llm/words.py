"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a run of characters other than the space and the five control
characters from tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Byte values with A to Z made small.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Texts are worked on in slices of about so many bytes, to stay in the processor's cache and bound memory.
SLICE_BYTES = 2 << 20


@dataclass
class Words:
    """Word k is data[starts[k]:ends[k]] and belongs to text[k]; text i has the words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def joined(self) -> Words:
        """The same words with exactly one space between those of a text."""
        keep = ~SPACE[self.data]
        after = self.ends[self.ends < len(self.data)]
        keep[after[SPACE[self.data[after]]]] = True
        place = np.cumsum(keep) - keep
        starts = place[self.starts]
        data = self.data[keep]
        data[SPACE[data]] = 0x20
        return Words(data, starts, starts + (self.ends - self.starts), self.text, self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after the other, and where each begins, with the end of the last; null: empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> Words:
    """The words of the texts that lie in data from one offset to the next; between marks the bytes that part words."""
    inside = ~between[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = np.flatnonzero(offsets[1:] > offsets[:-1])
    first, last = offsets[filled], offsets[filled + 1] - 1
    begins[first] = inside[first]
    ends[last] = inside[last]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    at = np.searchsorted(starts, offsets)
    return Words(data, starts, stops, np.repeat(np.arange(len(offsets) - 1), np.diff(at)), at)


def slices(batch: pa.RecordBatch | pa.Table, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about `most` bytes, or lists as many values; a longer one comes alone."""
    if not len(batch):
        return
    size = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
    sizes = pc.fill_null(size(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True):
        yield batch.slice(a, b - a)


_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value's bits over the whole value; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(factor: int, n: int) -> np.ndarray:
    """factor to the power 0 to n - 1, modulo 2 ** 64."""
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each values[start:end], the same on every machine and in every run.

    values holds a 64-bit number for each byte or character, from byte_values or mixed.
    """
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_MULTIPLIER, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(values) + 1)[starts])


def byte_values(data: np.ndarray) -> np.ndarray:
    return _VALUES[data]
