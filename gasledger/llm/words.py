"""Words and their hashes for whole Arrow batches of texts at once.

A word is a run of bytes other than the six ASCII white-space characters. Texts
stay in Arrow's own byte buffer; NumPy finds the words and hashes them without a
Python object for each, which keeps the cost at a few nanoseconds a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # a worker needs some 70 times as much memory
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece take a few MB; a longer text is a piece of its own."""
    for batch in batches:
        sizes = np.cumsum(np.diff(text_bytes(batch.column(column))[1]))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset at which each begins, with the end last; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return raw, at - at[0]


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        row = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        row[0] = 1
        _powers[base] = np.cumprod(row)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same wherever the span lies."""
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(raw)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(INVERSE, len(raw) + 1)[starts])


@dataclass
class Words:
    """All words of a batch: byte spans, hashes, and the number of the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(raw: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of texts that lie one after another in ``raw``; no word crosses from one text to the next."""
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~SPACE[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return Words(starts, ends, span_hashes(raw, starts, ends), np.searchsorted(starts, offsets))


def runs(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` neighbouring words inside one text, and the number of each run's first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total = total * np.uint64(BASE) + hashes[k : len(hashes) - n + 1 + k]
    whole = np.ones(len(total), bool)
    for k in range(1, n):  # a run that begins less than n words before a text's end would cross it
        late = first[1:] - k
        whole[late[(late >= 0) & (late < len(total)) & (late >= first[:-1])]] = False
    at = np.flatnonzero(whole)
    return mix(total[at]), at


def per_text(flags: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """How many of the flagged items each of ``n`` texts holds."""
    return np.bincount(text[flags], minlength=n).astype(np.int64)


def find_lines(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every line, split at line feeds and at the ends of texts; empty last lines may be missing."""
    feeds = np.flatnonzero(raw == 10)
    starts = np.union1d(offsets[:-1], feeds + 1)
    starts = starts[starts < len(raw)]
    stops = np.append(np.union1d(offsets[1:], feeds), len(raw))
    ends = stops[np.searchsorted(stops, starts)]
    touching = (ends == starts) & (raw[starts] != 10)  # the text before ends where this one begins
    ends[touching] = stops[np.searchsorted(stops, starts[touching], "right")]
    return starts, ends


def sequence_hashes(hashes: np.ndarray, first: np.ndarray, base: int) -> np.ndarray:
    """One hash for each run of words ``first[i]`` to ``first[i + 1]``, which depends on their order."""
    counts = np.diff(first)
    places = np.arange(len(hashes)) - np.repeat(first[:-1], counts)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes + powers(base, int(places.max(initial=0)) + 1)[places]), out=total[1:])
    return counts.astype(np.uint64) + total[first[1:]] - total[first[:-1]]
