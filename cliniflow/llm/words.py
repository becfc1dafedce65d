"""Vectorised word and n-gram hashing of whole texts, shared by the text operators.

A batch of texts becomes two arrays, the text each word belongs to and a 64-bit hash of the word,
without a Python step per word. Memory is bounded: callers walk a batch in slices of about
``SLICE_CHARS`` characters (``text_slices``), and the hashing itself works in blocks of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_CHARS = 1_000_000
# The tables of powers for a block are sent to every task, so they are small.
_BLOCK = 1 << 14
_U64 = np.uint64
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64)

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
ASCII_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def text_slices(texts: Sequence[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of a batch whose texts hold about ``limit`` characters; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if i > start and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def slices(column: pa.Array, limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """The same for a column of texts, counted in bytes."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.cumsum(sizes)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(total, total[start] - sizes[start] + limit, "right"))
        end = max(end, start + 1)
        yield start, end
        start = end


def sliced_texts(column: pa.Array, limit: int = SLICE_CHARS) -> Iterator[tuple[int, int, list[str | None]]]:
    """The slices with their texts, made one slice at a time: (start, end, texts)."""
    for start, end in slices(column, limit):
        yield start, end, column.slice(start, end - start).to_pylist()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> _U64(32))
    x = x * _U64(0xD6E8FEB86659FD93)
    x = x ^ (x >> _U64(32))
    x = x * _U64(0xD6E8FEB86659FD93)
    return x ^ (x >> _U64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_MULTIPLIER, _BLOCK)
_INVERSE = _powers(pow(_MULTIPLIER, -1, 2**64), _BLOCK)


def joined(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts with a line feed after each, and where each text starts."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    lengths = np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts))
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8) if parts else np.zeros(0, np.uint8)
    return data, np.cumsum(lengths) - lengths


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where words start and end; ``data`` ends with white space."""
    space = IS_SPACE[data]
    before = np.concatenate(([True], space[:-1]))
    return np.flatnonzero(before & ~space), np.flatnonzero(~before & space)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every span ``data[start:end]``; the spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        lo = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, lo + _BLOCK, "right")))
        n = int(ends[j - 1]) - lo
        powers, inverse = ((_POWERS, _INVERSE) if n <= _BLOCK else
                           (_powers(_MULTIPLIER, n), _powers(pow(_MULTIPLIER, -1, 2**64), n)))
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[lo:lo + n]] * powers[:n], out=total[1:])
        s, e = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = (total[e] - total[s]) * inverse[s]
        i = j
    return mix(out)


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every word of the texts, in order, with A-Z read as a-z."""
    data, offsets = joined(texts)
    data = ASCII_LOWER[data]
    starts, ends = word_spans(data)
    return np.searchsorted(offsets, starts, "right") - 1, span_hashes(data, starts, ends)


def ngram_hashes(doc: np.ndarray, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every run of ``n`` words; a text with fewer words is one run."""
    if not len(words):
        return doc, words
    total = np.zeros(len(words), np.uint64)
    for j in range(min(n, len(words))):
        same = doc[j:] == doc[:len(doc) - j]
        factor = _U64(pow(_MULTIPLIER, 2 * j + 3, 2**64))
        total[:len(words) - j] += np.where(same, words[j:] * factor, _U64(0))
    whole = np.zeros(len(words), bool)
    if len(words) >= n:
        whole[:len(words) - n + 1] = doc[n - 1:] == doc[:len(doc) - n + 1]
    first = np.concatenate(([True], doc[1:] != doc[:-1]))
    keep = whole | first
    return doc[keep], mix(total[keep])
