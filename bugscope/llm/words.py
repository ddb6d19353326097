"""Hashed words and word shingles of a batch of texts, as numpy arrays.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
A whole Arrow batch is hashed at once: prefix sums of a polynomial give every
word's hash without a Python loop over words or texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: ASCII white space and punctuation; other bytes of UTF-8 belong to words.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(1, 257, dtype=np.uint64)
LOWER[65:91] += np.uint64(32)
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)
#: Texts are taken in pieces of about this many bytes, which bounds the working arrays.
PIECE_BYTES = 1 << 21
PIECE_TEXTS = (1 << 16) - 1
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits of the input reach all bits of the output."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; NULL is an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and len(data) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of whole texts: index of the first text, its bytes and offsets."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + PIECE_TEXTS, len(offsets) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        have[0] = 1
        _POWERS[base] = have = np.multiply.accumulate(have)
    return have


def split_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every word; ``between`` marks the bytes that part words."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    solid = ~between[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    filled = offsets[:-1] < offsets[1:]
    starts, ends = offsets[:-1][filled], offsets[1:][filled] - 1
    first[starts], last[ends] = solid[starts], solid[ends]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(offsets, start, "right") - 1


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + PIECE_BYTES, "right")))
        part = data[low : end[to - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(LOWER[part] * _powers(BASE, len(part) + 1)[: len(part)], out=sums[1:])
        a, b = start[at:to] - low, end[at:to] - low
        out[at:to] = mix((sums[b] - sums[a]) * _powers(INVERSE, len(part) + 1)[a] + (b - a).astype(np.uint64))
        at = to
    return out


def shingles(hashes: np.ndarray, text: np.ndarray, texts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every run of ``width`` words; a shorter text gives its whole word sequence."""
    step = np.uint64(0x9E3779B97F4A7C15)
    out_text, out_hash = [], []
    if len(hashes) >= width:
        whole = np.flatnonzero(text[: len(text) - width + 1] == text[width - 1 :])
        out = np.full(len(whole), width, np.uint64)
        for k in range(width):
            out = (out ^ hashes[whole + k]) * step
            out ^= out >> np.uint64(29)
        out_text.append(text[whole])
        out_hash.append(out)
    counts = np.bincount(text, minlength=texts) if len(text) else np.zeros(texts, np.int64)
    begins = np.cumsum(counts) - counts
    for n in range(1, width):
        short = np.flatnonzero(counts == n)
        out = np.full(len(short), n, np.uint64)
        for k in range(n):
            out = (out ^ hashes[begins[short] + k]) * step
            out ^= out >> np.uint64(29)
        out_text.append(short)
        out_hash.append(out)
    return np.concatenate(out_text), np.concatenate(out_hash)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and 48-bit hash of every distinct shingle, sorted by both."""
    start, end, text = split_words(data, offsets)
    text, hashes = shingles(word_hashes(data, start, end), text, len(offsets) - 1, width)
    keys = np.sort((text.astype(np.uint64) << np.uint64(48)) | (mix(hashes) >> np.uint64(16)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1)
