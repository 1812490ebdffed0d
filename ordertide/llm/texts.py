"""Vectorised words and word hashes of Arrow text columns.

Texts are handled as one UTF-8 buffer with document offsets, so the cost per
character is a few array operations and no Python string is made.  Words are
maximal runs of anything but the six ASCII white-space characters; all of
those are single bytes, so byte positions are safe word borders in UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

# A fixed random 64-bit value per byte and an odd base make a polynomial hash
# modulo 2^64 whose substrings need only two prefix sums.
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[:97] = 32
_LETTER[123:128] = 32


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its ``n + 1`` offsets; NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` text bytes, or one longer text."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    """The first ``n`` powers of the hash base: a substring shifts by its position's power."""
    out = np.full(n, base)
    out[:1] = 1
    return np.cumprod(out, out=out)


def prefix_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums over bytes or hashes, and the factors that undo a position."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    values = _BYTE_VALUE[data] if data.dtype == np.uint8 else data
    np.cumsum(values * powers(n + 1)[:n], out=sums[1:])
    return sums, powers(n + 1, _INVERSE)


def span_hash(sums: np.ndarray, undo: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes ``start..end``: equal bytes give equal hashes anywhere."""
    return (sums[end] - sums[start]) * undo[start]


#: Masks that keep the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


@dataclass
class Words:
    """Words of a text column: byte spans, and where each document's words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # n_documents + 1 word positions

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, taken eight bytes at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        eight = np.ndarray(len(self.data) + 1, np.uint64, padded.data, strides=(1,))
        left = self.end - self.start
        out = (eight[self.start] & _FIRST_BYTES[np.minimum(left, 8)]) * _BASE
        out ^= out >> np.uint64(32)
        at = np.flatnonzero(left > 8)
        done = 8
        while len(at):
            more = eight[self.start[at] + done] & _FIRST_BYTES[np.minimum(left[at] - done, 8)]
            out[at] = mix(out[at] + more)
            done += 8
            at = at[left[at] > done]
        return mix(out + left.astype(np.uint64))

    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(texts: pa.Array, lower: bool = True) -> Words:
    """Split a text column into words, with A-Z lower-cased unless told otherwise."""
    # A space behind every text keeps words of neighbouring documents apart.
    data, offsets = utf8(_spaced(texts))
    if lower:
        data = _LOWER[data]
    return _runs(data, offsets, _IS_SPACE[data])


def letter_words(texts: pa.Array) -> Words:
    """Runs of letters in lower case; ASCII digits, signs and white space separate them."""
    data, offsets = utf8(pc.utf8_lower(_spaced(texts)))
    return _runs(_LETTER[data], offsets, _LETTER[data] == 32)


def _spaced(texts: pa.Array) -> pa.Array:
    texts = texts.cast(pa.large_string()).fill_null("")
    return pc.binary_join_element_wise(texts, pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string()))


def _runs(data: np.ndarray, offsets: np.ndarray, space: np.ndarray) -> Words:
    change = np.flatnonzero(np.diff(space.view(np.int8), prepend=1))
    start, end = change[::2], change[1::2]
    return Words(data, start, end, np.searchsorted(start, offsets))


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and each document's first position.

    A document with fewer words gives one hash of its whole word sequence,
    which no full-width run can equal; a document without words gives none.
    """
    h = found.hashes()
    counts = np.diff(found.first)
    full = np.maximum(counts - width + 1, 0)
    short = (counts > 0) & (counts < width)
    sizes = full + short
    first = np.concatenate([[0], np.cumsum(sizes)])
    position = np.repeat(found.first[:-1], sizes) + np.arange(first[-1]) - np.repeat(first[:-1], sizes)
    length = np.repeat(np.minimum(counts, width), sizes)
    out = length.astype(np.uint64)
    padded = np.concatenate([h, np.zeros(width, np.uint64)])
    for k in range(width):
        out = mix(out * _BASE + np.where(k < length, padded[position + k], np.uint64(k + 1)))
    return out, first
