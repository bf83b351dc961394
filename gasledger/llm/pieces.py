"""SentencePiece encoding with seeded merge-dropout, and decoding.

Encoding merges neighbouring symbols, best-scored candidate first. With dropout, a keyed
hash of the seed, the document, the pass over it, the word's position, the candidate's place
and its piece decides whether the candidate is skipped when its turn comes. So a text gets
another segmentation for each seed and pass, and the same one in every rerun. Occurrences of
a word in which no candidate is skipped share one result; all others are merged on their own.
Every segmentation decodes to the text it came from.

A piece never holds a space after another character, so words are merged apart from each
other: short words of one length together in NumPy, step by step, long ones one by one.
"""

from __future__ import annotations

import functools
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.llm.words import mix, slices, span_hashes, text_bytes

SPACE = "▁"
NEVER = np.iinfo(np.int64).max
LONGEST = 48
TOGETHER = 8192  # words merged at a time, so that their arrays stay in the processor's cache


class Vocabulary:
    """The pieces of a SentencePiece BPE model with byte fallback, as arrays."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        n = processor.get_piece_size()
        pieces = [processor.id_to_piece(i) for i in range(n)]
        usable = [not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)) for i in range(n)]
        self.size = n
        self.byte_ids = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.chars = np.full(0x110000, -1, np.int32)
        names = {p: i for i, p in enumerate(pieces) if usable[i]}
        for piece, i in names.items():
            if len(piece) == 1 and piece != SPACE:
                self.chars[ord(piece)] = i
        self.chars[ord(" ")] = self.space = names[SPACE]
        scores = np.array([-processor.get_score(i) for i in range(n)])
        rank = np.unique(scores, return_inverse=True)[1].tolist()
        pairs: dict[int, dict[int, int]] = {}
        for piece, i in names.items():
            for k in range(1, len(piece)):
                if piece[:k] in names and piece[k:] in names:
                    pairs.setdefault(names[piece[:k]], {})[names[piece[k:]]] = rank[i] << 32 | i
        self.shift, self.owner, self.value = _overlay(pairs, n)
        written = [p.replace(SPACE, " ").encode() if u else b"" for p, u in zip(pieces, usable)]
        for b, i in enumerate(self.byte_ids):
            written[i] = bytes([b])
        self.lengths = np.array([len(w) for w in written], np.int64)
        self.places = np.cumsum(self.lengths) - self.lengths
        self.written = np.frombuffer(b"".join(written), np.uint8)


def _overlay(rows: dict[int, dict[int, int]], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay sparse rows of up to n + 1 columns over each other so that no two entries share a slot.

    The entry of row r and column c is value[shift[r] + c], if owner[shift[r] + c] is r.
    """
    size = 8 * n
    shift, owner, value = np.zeros(n + 1, np.int64), np.full(size + n + 1, -1, np.int32), np.zeros(size + n + 1, np.int64)
    random = np.random.default_rng(0)
    for r in sorted(rows, key=lambda r: -len(rows[r])):
        columns = np.fromiter(rows[r], np.int64, len(rows[r]))
        at = 0
        while (owner[at + columns] >= 0).any():
            at = int(random.integers(size))
        shift[r], owner[at + columns], value[at + columns] = at, r, list(rows[r].values())
    return shift, owner, value


@functools.lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


class _Candidates:
    """Rates pairs of pieces: rank, place and piece in one number, or NEVER if nothing may be merged there."""

    def __init__(self, vocabulary: Vocabulary, dropout: float):
        self.vocabulary, self.limit = vocabulary, np.uint64(int(dropout * (1 << 53)))

    def skipped(self, found: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Which candidates dropout skips; ``place`` is a hash of the word's occurrence plus the row of the left piece."""
        chance = (place ^ found.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xC2B2AE3D27D4EB4F)
        return chance >> np.uint64(11) < self.limit

    def rate(self, left, right, row, place: np.ndarray) -> np.ndarray:
        at = self.vocabulary.shift[left] + right
        good = self.vocabulary.owner[at] == left
        found = self.vocabulary.value[at]
        if self.limit:
            good &= ~self.skipped(found, place)
        return np.where(good, found | row << 24, NEVER)


def _merge_short(ids: np.ndarray, places: np.ndarray, candidates: _Candidates, trace: list | None = None) -> np.ndarray:
    """Merge words of one length, a word to a column; a piece stays in its first row, other rows become -1.

    ``trace`` receives (column, row, candidate) for all candidates that came up.
    """

    def rated(left, right, row, column: np.ndarray) -> np.ndarray:
        found = candidates.rate(left, right, row, places[column] + np.asarray(row, np.uint64))
        if trace is not None:
            good = found < NEVER
            trace.append((column[good], found[good] >> 24 & 255, found[good] & ~(255 << 24)))
        return found

    n, width = ids.shape
    none = candidates.vocabulary.size
    ids = np.vstack([np.full((1, width), none), ids, np.full((1, width), none)])
    after = np.repeat(np.arange(1, n + 3)[:, None], width, 1)
    before = after - 2
    best = np.full((n + 2, width), NEVER)
    column = np.arange(width)
    for row in range(1, n):
        best[row] = rated(ids[row], ids[row + 1], row, column)
    while len(column):
        least = best[:, column].min(0)
        column, least = column[least < NEVER], least[least < NEVER]
        row, piece = least >> 24 & 255, least & 0xFFFFFF
        gone = after[row, column]
        right, left = after[gone, column], before[row, column]
        ids[row, column], ids[gone, column], best[gone, column] = piece, -1, NEVER
        after[row, column], before[right, column] = right, row
        best[row, column] = rated(piece, ids[right, column], row, column)
        best[left, column] = rated(ids[left, column], piece, left, column)
    return ids[1:-1]


def _merge_long(ids: np.ndarray, place: np.uint64, candidates: _Candidates, trace: list | None = None, column: int = 0) -> np.ndarray:
    """The same for one word of any length, with a heap of candidates."""
    n = len(ids)
    ids = ids.copy()
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def rated(rows: np.ndarray, right: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        found = candidates.rate(ids[rows], ids[right], 0, place + (rows + 1).astype(np.uint64))
        if trace is not None:
            good = found < NEVER
            trace.append((np.full(good.sum(), column), rows[good] + 1, found[good]))
        return [
            (r >> 32, int(i), r & 0xFFFFFF, int(ids[i]), int(ids[j]))
            for r, i, j in zip(found.tolist(), rows, right) if r < NEVER
        ]

    agenda = rated(np.arange(n - 1), np.arange(1, n))
    heapq.heapify(agenda)
    while agenda:
        _, i, piece, left, right = heapq.heappop(agenda)
        j = after[i]
        if ids[i] != left or j >= n or ids[j] != right:
            continue
        ids[i], ids[j], after[i] = piece, -1, after[j]
        if after[i] < n:
            before[after[i]] = i
        near = [(i, after[i])] * (after[i] < n) + [(before[i], i)] * (before[i] >= 0)
        if near:
            for candidate in rated(*np.array(near).T):
                heapq.heappush(agenda, candidate)
    return ids


def _merge(ids: np.ndarray, places: np.ndarray, candidates: _Candidates, trace: list | None = None) -> np.ndarray:
    """Merge words of one length, a word to a column."""
    ids = ids.copy()
    for start in range(0, ids.shape[1], TOGETHER if len(ids) <= LONGEST else 1):
        if len(ids) > LONGEST:
            ids[:, start] = _merge_long(ids[:, start], places[start], candidates, trace, start)
            continue
        some, part = slice(start, start + TOGETHER), None if trace is None else []
        ids[:, some] = _merge_short(ids[:, some], places[some], candidates, part)
        if part:
            trace.extend((column + start, row, found) for column, row, found in part)
    return ids


def _touched(trace: list, same: np.ndarray, places: np.ndarray, n: int, candidates: _Candidates) -> np.ndarray:
    """Numbers of the occurrences in which dropout skips a candidate that came up for their word.

    ``same`` names the word, of ``n``, that each occurrence is; ``places`` are hashes of the occurrences.
    """
    column, row, found = (np.concatenate(x) for x in zip(*trace))
    order = np.argsort(column, kind="stable")
    row, found = row[order].astype(np.uint64), found[order]
    counts = np.bincount(column, minlength=n)
    first, out = np.cumsum(counts) - counts, []
    for start in range(0, len(same), TOGETHER):
        word = same[start : start + TOGETHER]
        times = counts[word]
        owner = np.repeat(np.arange(len(word)), times)
        at = np.arange(len(owner)) + np.repeat(first[word] - np.cumsum(times) + times, times)
        skipped = candidates.skipped(found[at], places[start + owner] + row[at])
        out.append(start + np.flatnonzero(np.bincount(owner[skipped], minlength=len(word))))
    return np.concatenate(out)


def encode_texts(texts: pa.Array, ids: np.ndarray, vocabulary: Vocabulary, dropout: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all texts one after another, and where each text's pieces begin, with the end last.

    ``ids`` are 64-bit numbers that, with ``seed``, key the dropout of each text.
    """
    raw, offsets = text_bytes(texts)
    heads = np.zeros(len(raw) + 1, np.int64)
    np.cumsum((raw & 0xC0) != 0x80, out=heads[1:])
    full = np.flatnonzero(np.diff(offsets))
    points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
    starts = heads[offsets[full]]
    points = np.insert(points, starts, 32)  # every text begins with a space of its own
    starts = starts + np.arange(len(full))
    symbols = vocabulary.chars[points]
    known = symbols >= 0

    space = symbols == vocabulary.space
    head = np.ones(len(symbols), bool)
    head[1:] = (space[1:] & ~space[:-1]) | ~known[1:] | ~known[:-1]
    head[starts] = True
    words = np.flatnonzero(head)
    sizes = np.diff(np.append(words, len(symbols)))
    text = np.searchsorted(starts, words, "right") - 1
    names = span_hashes(symbols, words, words + sizes)
    key = mix(ids[full].astype(np.uint64) + mix(np.array([seed], np.uint64)))
    places = mix(names + mix(key[text] + (words - starts[text]).astype(np.uint64)))

    plain, candidates = _Candidates(vocabulary, 0.0), _Candidates(vocabulary, dropout)
    for size in np.unique(sizes[sizes > 1]):
        chosen = np.flatnonzero(sizes == size)
        _, one, same = np.unique(names[chosen], return_index=True, return_inverse=True)
        one, rows = chosen[one], np.arange(size)[:, None]
        trace: list | None = [] if dropout else None
        merged = _merge(symbols[words[one] + rows], places[one], plain, trace)
        apart = _touched(trace, same, places[chosen], len(one), candidates) if trace else np.zeros(0, np.int64)
        own = _merge(symbols[words[chosen[apart]] + rows], places[chosen[apart]], candidates)
        symbols[words[chosen] + rows] = merged[:, same]
        symbols[words[chosen[apart]] + rows] = own

    lengths = (symbols >= 0).astype(np.int64)
    lengths[~known] = 1 + (points[~known] > 0x7F) + (points[~known] > 0x7FF) + (points[~known] > 0xFFFF)
    ends = np.cumsum(lengths)
    pieces = np.repeat(symbols, lengths)
    for point in np.unique(points[~known]):
        at = np.flatnonzero((points == point) & ~known)
        for k, byte in enumerate(chr(point).encode()):
            pieces[ends[at] - lengths[at] + k] = vocabulary.byte_ids[byte]
    counts = np.zeros(len(texts), np.int64)
    counts[full] = np.diff(np.append(0, ends)[np.append(starts, len(symbols))])
    return pieces, np.append(0, np.cumsum(counts))


def decode_pieces(pieces: np.ndarray, first: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after another, and where each begins, with the end last."""
    lengths = vocabulary.lengths[pieces]
    ends = np.append(0, np.cumsum(lengths))
    shift = np.repeat(vocabulary.places[pieces] - ends[:-1], lengths)
    written = vocabulary.written[shift + np.arange(len(shift))]
    bounds = ends[first]
    full = np.diff(bounds) > 0
    return np.delete(written, bounds[:-1][full]), bounds - np.append(0, np.cumsum(full))


def _encode(model: bytes, dropout: float, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            pieces, first = encode_texts(texts, np.asarray(batch.column("key")), vocabulary, dropout, seed)
            raw, offsets = text_bytes(texts)
            back, bounds = decode_pieces(pieces, first, vocabulary)
            same = len(back) == len(raw) and bool((back == raw).all() and (bounds == offsets).all())
            lossless = np.full(len(texts), same)
            if not same:
                for i in range(len(texts)):
                    lossless[i] = back[bounds[i] : bounds[i + 1]].tobytes() == raw[offsets[i] : offsets[i + 1]].tobytes()
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(pieces.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), lists, pa.array(np.diff(first)), pa.array(lossless)],
                names=["id", "pieces", "n_pieces", "lossless"],
            )

    return run


def _decode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        for batch in batches:
            lists = batch.column("pieces").fill_null([])
            first = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
            raw, bounds = decode_pieces(np.asarray(lists.flatten()), first.astype(np.int64), vocabulary)
            texts = [raw[a:b].tobytes().decode() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], names=["id", "text"])

    return run


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A SentencePiece model file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(
    docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text", dropout: float = 0.1, seed: int = 0,
    pass_column: str | None = None,
) -> DataFrame:
    """One row per document: (id, pieces, n_pieces, lossless).

    ``dropout`` is the share of merge candidates skipped; 0 gives the model's own encoding.
    ``lossless`` tells whether decoding gave back the text. A null or empty text has no
    pieces. Characters that the model lacks, the mark it uses for spaces among them, become
    bytes. Repeated rows are encoded alike, unless ``pass_column`` numbers them as passes over one
    document. Other columns are not used.
    """
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(*[F.col(c) for c in (id_column, pass_column) if c]).alias("key"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_encode(model, dropout, seed), f"id {kind}, pieces array<int>, n_pieces bigint, lossless boolean")


def decode(encoded: DataFrame, model: bytes, id_column: str = "id", pieces_column: str = "pieces") -> DataFrame:
    """(id, text) from the pieces of each row; null and empty lists give an empty text."""
    rows = encoded.select(F.col(id_column).alias("id"), F.col(pieces_column).cast("array<int>").alias("pieces"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_decode(model), f"id {kind}, text string")
