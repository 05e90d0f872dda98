"""Words of many texts at once, as 64-bit codes computed with numpy on Arrow buffers.

A word becomes the value of a polynomial over its bytes modulo 2**64, then mixed; equal
words get equal codes. With 64 bits, two of a billion different words share a code with a
chance below 3 %, and the operators that use codes for candidates only check them again.
Texts are handled in slices, so memory stays bounded for any batch; one very long text
makes one long slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
PIECE_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def byte_table(separators: set[int]) -> np.ndarray:
    """For each byte 0 if it separates words, else its lower-case form (A-Z only) plus one.

    The byte 255, whose entry would wrap to 0, never stands in UTF-8 text.
    """
    return np.array([0 if b in separators else (b + 32 if 65 <= b <= 90 else b) + 1 & 255
                     for b in range(256)], dtype=np.uint8)


# Words between white space, and words of letters and digits (all of non-ASCII counts as letters).
SPACED = byte_table({32, *range(9, 14)})
LETTERS = byte_table({*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)})


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about SLICE_BYTES of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and the offset where each begins (one more for the end). Null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them can choose a bucket."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(base: int, n: int, known: dict[int, np.ndarray] = {}) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; up to a million of them are remembered."""
    if len(known.get(base, ())) < n:
        row = np.full(n, base, np.uint64)
        row[:1] = 1
        row = np.multiply.accumulate(row)
        if n > 1 << 20:
            return row
        known[base] = row
    return known[base][:n]


def span_codes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A code for each span values[start:end]; equal spans get equal codes wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(values) + 1)[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes mapped by ``table``, and where each word starts and ends. No word spans two texts."""
    mapped = table[data]
    inside = mapped != 0
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    breaks = breaks[1:-1]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | breaks
    last[:-1] &= ~inside[1:] | breaks
    return mapped, np.flatnonzero(first), np.flatnonzero(last) + 1


def codes_of(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words in the bytes of texts that begin at ``offsets``, and the byte where each starts."""
    mapped, starts, ends = word_spans(data, offsets, table)
    codes, at = [np.zeros(0, np.uint64)], 0
    while at < len(starts):
        begin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, begin + PIECE_BYTES, side="right")))
        piece = mapped[begin:ends[to - 1]].astype(np.uint64)
        codes.append(span_codes(piece, starts[at:to] - begin, ends[at:to] - begin))
        at = to
    return np.concatenate(codes), starts


def word_codes(column: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words of the texts in order, and the position of each text's first word
    among them (one more for the end)."""
    data, offsets = text_bytes(column)
    codes, starts = codes_of(data, offsets, table)
    return codes, np.searchsorted(starts, offsets)


def shingles(codes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``width`` words of each text, in order, and where each text's begin.

    A text of fewer words, but at least one, gives its whole sequence as its only run.
    """
    n_words = np.diff(bounds)
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    out = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(out[-1]) - np.repeat(out[:-1] - bounds[:-1], counts)
    ends = np.minimum(starts + width, np.repeat(bounds[1:], counts))
    return span_codes(codes, starts, ends), out


def list_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow list column whose rows take ``lengths`` values each."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()),
                                    pa.array(values))
