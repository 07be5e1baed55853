"""Vectorised hashing of the tokens and word n-grams in Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes (one longer text makes a slice of its own).
SLICE_BYTES = 1 << 21
_POWER_BITS = 16


_tables: dict[str, np.ndarray] = {}


def _powers() -> np.ndarray:
    if "powers" not in _tables:
        _tables["powers"] = np.cumprod(np.full(1 << _POWER_BITS, 0x9E3779B97F4A7C15, np.uint64))
    return _tables["powers"]


def byte_classes(kind: str) -> np.ndarray:
    """Class of each byte; 0 separates tokens, and a token's bytes are all of one class.

    ``words``: all but blanks. ``marks``: letters and digits, or runs of other
    characters. ``letters``: letters and digits only. Bytes of characters beyond
    ASCII count as letters.
    """
    b = np.arange(256)
    letter = (b >= 128) | ((b >= 48) & (b <= 57)) | ((b >= 65) & (b <= 90)) | ((b >= 97) & (b <= 122))
    blank = (b == 32) | ((b >= 9) & (b <= 13))
    classes = {"words": ~blank, "letters": letter, "marks": np.where(letter, 1, np.where(blank, 0, 2))}
    return classes[kind].astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(row number of the first text, bytes, bounds)`` of successive slices; null texts are empty.

    Text ``i`` of a slice is ``bytes[bounds[i]:bounds[i + 1]]``. ``lower`` lower-cases A-Z.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        part = data[bounds[first]:bounds[last]]
        if lower:
            part = np.where((part >= 65) & (part <= 90), part + 32, part).astype(np.uint8)
        yield first, part, bounds[first:last + 1] - bounds[first]
        first = last


def token_hashes(data: np.ndarray, bounds: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each token in order, and the number of its text in the slice."""
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    classes = byte_classes(kind)[data]
    new = np.empty(n, bool)
    new[0] = True
    np.not_equal(classes[1:], classes[:-1], out=new[1:])
    new[bounds[bounds < n]] = True
    starts = np.flatnonzero(new)
    place = np.arange(n) - np.repeat(starts, np.diff(starts, append=n))
    place &= (1 << _POWER_BITS) - 1
    hashes = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * _powers()[place], starts)
    real = classes[starts] > 0
    return mix(hashes[real]), np.searchsorted(bounds, starts[real], "right") - 1


def ngrams(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``n`` successive tokens of one text, and the place of the first token."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    out = np.full(count, n, np.uint64)
    for k in range(n):
        out = (out + hashes[k:k + count]) * np.uint64(0xD6E8FEB86659FD93)
    at = np.flatnonzero(owner[:count] == owner[n - 1:])
    return mix(out[at]), at
