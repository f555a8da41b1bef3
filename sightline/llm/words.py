"""Words of whole text columns as numpy arrays: splitting, hashing, windows.

Text arrives in Arrow batches.  A batch is handled in slices of a few megabytes,
so memory does not depend on the batch size; a text longer than a slice gets a
slice of its own.  All functions work on UTF-8 bytes: every separator below is
ASCII, so bytes of other characters never split a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Separators of plain words (white space) and of words made of letters, digits
# and non-ASCII characters (everything else in ASCII).
WHITE_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
NOT_ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

KEEP_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
MIX_A, MIX_B = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
S33, S29 = np.uint64(33), np.uint64(29)


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    h = h ^ (h >> S33)
    h *= MIX_A
    h ^= h >> S29
    h *= MIX_B
    h ^= h >> S33
    return h


def pair_hash(left: np.ndarray, right: np.ndarray, seed: int = 0) -> np.ndarray:
    """Order-sensitive hash of two hashes."""
    return mix(left * MIX_B + (right ^ np.uint64(0x9E3779B97F4A7C15 + seed)))


@dataclass
class Words:
    """Words of a slice of texts; text i owns words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray((len(self.data) + 1,), "<u8", padded, strides=(1,))
        length = self.ends - self.starts
        out = mix(length.astype(np.uint64) + np.uint64(1))
        todo, at, left = None, self.starts, length
        while len(at):
            part = eight[at] & KEEP_BYTES[np.minimum(left, 8)]
            if todo is None:
                out = pair_hash(out, part)
            else:
                out[todo] = pair_hash(out[todo], part)
            more = np.flatnonzero(left > 8)
            todo = more if todo is None else todo[more]
            at, left = at[more] + 8, left[more] - 8
        return out


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text array without nulls, and where each text begins."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a text array (null becomes empty) of about limit bytes each."""
    texts = texts.fill_null("") if texts.null_count else texts
    _, offsets = raw_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield texts.slice(at, end - at)
        at = end


def split_words(texts: pa.Array, separators: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of non-separator bytes in each text; texts never share a word."""
    data, offsets = raw_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = ~separators[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def window_hashes(h: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of width consecutive items, built from runs of powers of two.

    Returns max(0, len(h) - width + 1) values; windows may cross texts, so callers
    use only those inside one text.
    """
    n = len(h) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, run, at, out = 1, h, 0, None
    while True:
        if width & power:
            out = run[at:at + n].copy() if out is None else pair_hash(out, run[at:at + n], power)
            at += power
        if power * 2 > width:
            return mix(out)
        run = pair_hash(run[:-power], run[power:], power)
        power *= 2
