"""Toxicity of texts whose words may be disguised.

A disguised word ("1d10t", "i d i o t", "idiooot") is read as a noisy copy of a plain one.
Each of its characters may stand for itself, for look-alike letters, for nothing or for a
repetition; a Viterbi search over that lattice finds the likeliest plain spelling under a
character language model of the corpus. A logistic regression then scores the restored words.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.llm.storage import materialize
from gasledger.llm.words import find_words, slices, text_bytes

# Letters that a digit or sign often stands for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i",
    "|": "il", "+": "t", "(": "c", "€": "e", "#": "h", "*": "aeiou",
}
SUBSTITUTED, DIGIT_SUBSTITUTED, REPEATED = -2.5, -1.5, -1.0
DROPPED, DIGIT_DROPPED = -1.5, -6.0
PARTING, DIGIT_PARTING = 0.0, -3.0  # the sign stands for itself and parts two words
PREFIXES = (5, 7, 9)
DECORATION = re.compile(r"^(\W|_)\1{2,}|(\W|_)\2{2,}$")
EDGES = ".,;:?!\"'()[]{}<>…«»„“”‘’/\\-_&%#*^~=`"
REPEAT = re.compile(r"(.)\1")
CACHED, CACHED_LENGTH = 200_000, 100
BITS, MOST_CELLS = 21, 1 << 22


@functools.lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """The code point of the small letter for every code point; 0 for all that is not a letter."""
    codes = np.zeros(0x110000, np.int32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha() and len(lower := char.lower()) == 1:
            codes[point] = ord(lower)
    return codes


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = letter_codes()
    for batch in slices(batches, "text"):
        raw, offsets = text_bytes(batch.column("text"))
        spaced = np.insert(raw, offsets[1:-1], 32)
        code = codes[np.frombuffer(spaced.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
        present = np.zeros(0x110000, bool)
        present[code] = present[0] = True
        letters = np.flatnonzero(present)  # numbered anew, so that most batches need no sorting
        code = np.concatenate([[0, 0], (np.cumsum(present) - 1)[code], [0]])
        before = np.where(code[1:-1] == 0, 0, code[:-2])
        n = len(letters)
        named = ((before * n + code[1:-1]) * n + code[2:])[(code[1:-1] > 0) | (code[2:] > 0)]
        if n**3 <= MOST_CELLS:
            counts = np.bincount(named)
            seen = np.flatnonzero(counts)
            counts = counts[seen]
        else:
            seen, counts = np.unique(named, return_counts=True)
        keys = (letters[seen // n**2] << 2 * BITS) | (letters[seen // n % n] << BITS) | letters[seen % n]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(counts, pa.int64())], names=["trigram", "n"])


class Counts:
    """How often each of many numbers occurs, in two sorted arrays."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, at = np.unique(keys, return_inverse=True)
        self.counts = np.bincount(at, counts, len(self.keys))

    def __getitem__(self, key: int) -> float:
        at = int(np.searchsorted(self.keys, key))
        return float(self.counts[at]) if at < len(self.keys) and self.keys[at] == key else 0.0


class LanguageModel:
    """P(letter | two letters before) from the trigrams of a corpus, smoothed by shorter contexts."""

    def __init__(self, trigrams: np.ndarray, counts: np.ndarray):
        last, pair = (1 << BITS) - 1, (1 << 2 * BITS) - 1
        self.three, self.three_before = Counts(trigrams, counts), Counts(trigrams >> BITS, counts)
        self.two, self.two_before = Counts(trigrams & pair, counts), Counts(trigrams >> BITS & last, counts)
        self.one, self.total = Counts(trigrams & last, counts), float(counts.sum())

    def cost(self, trigram: int) -> float:
        """The log-probability of the last letter of a trigram."""
        before, letter = trigram >> BITS, trigram & (1 << BITS) - 1
        single = (self.one[letter] + 1) / (self.total + len(self.one.keys) + 1)
        double = (self.two[trigram & (1 << 2 * BITS) - 1] + 5 * single) / (self.two_before[before & (1 << BITS) - 1] + 5)
        return math.log((self.three[trigram] + 5 * double) / (self.three_before[before] + 5))


def language_model(docs: DataFrame, text_column: str = "text") -> LanguageModel:
    """Counted over every text and every letter of any script; words begin and end with 0."""
    rows = docs.select(F.col(text_column).cast("string").alias("text"))
    counted = rows.mapInArrow(_trigrams, "trigram bigint, n bigint").groupBy("trigram").agg(F.sum("n").alias("n")).toArrow()
    return LanguageModel(counted["trigram"].to_numpy(), counted["n"].to_numpy())


class Restorer:
    """Finds the plain spelling of disguised words."""

    def __init__(self, model: LanguageModel):
        self.model, self.costs = model, {}

    def _cost(self, trigram: int) -> float:
        cost = self.costs.get(trigram)
        if cost is None:
            cost = self.costs[trigram] = self.model.cost(trigram)
        return cost

    def _options(self, char: str, times: int) -> list[tuple[str, float]]:
        """What a run of one character may stand for, and the log-probability of writing it so."""
        if char.isalpha():
            return [(char, 0.0 if times == 1 else REPEATED), *([(char * 2, 0.0 if times == 2 else REPEATED)] if times > 1 else [])]
        digit = char.isdigit()
        found = [(" ", DIGIT_PARTING if digit else PARTING), ("", DIGIT_DROPPED if digit else DROPPED)]
        cost = DIGIT_SUBSTITUTED if digit else SUBSTITUTED
        for letter in LOOKALIKES.get(char, ""):
            found.append((letter, cost - (len(LOOKALIKES[char]) > 2)))
            if times > 1:
                found.append((letter * 2, cost - 1))
        return found

    def decode(self, written: str) -> str:
        """The likeliest plain spelling of a word in lower case; parts are parted by spaces."""
        # The spelling so far is a chain of parts, so that long words take no copies.
        best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for char, run in groupby(written):
            reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            options = self._options(char, sum(1 for _ in run))
            for (a, b), (score, chain) in best.items():
                for plain, cost in options:
                    x, y, total = a, b, score + cost
                    for letter in plain:
                        code = ord(letter) if letter.isalpha() else 0
                        if code or y:
                            total += self._cost((x << BITS | y) << BITS | code)
                        x, y = (y, code) if code else (0, 0)
                    if (x, y) not in reached or total > reached[x, y][0]:
                        reached[x, y] = (total, (chain, plain))
            best = reached
        ends = [(score + (self._cost((a << BITS | b) << BITS) if b else 0.0), chain) for (a, b), (score, chain) in best.items()]
        chain, parts = max(ends, key=lambda end: end[0])[1], []
        while chain:
            chain, plain = chain
            parts.append(plain)
        return " ".join("".join(reversed(parts)).split())

    def restore(self, word: str) -> list[str]:
        """Plain words behind one written word in lower case.

        Decoration at its ends goes first. Words of letters alone, none of them twice in a
        row, have one path through the lattice and stay as they are.
        """
        word = DECORATION.sub("", word).strip(EDGES)
        if word.isalpha() and not REPEAT.search(word) or not word:
            return [word]
        return self.decode(word).split()


def markers(word: str) -> list[str]:
    """A plain word and its beginnings, as features."""
    return [f"{word}$", *(word[:n] for n in PREFIXES if len(word) >= n)]


def spelled_out(texts: pa.Array) -> dict[int, list[str]]:
    """By text: runs of at least four single characters parted by white space, joined with spaces."""
    raw, offsets = text_bytes(texts)
    words = find_words(raw, offsets)
    single = words.ends - words.starts == 1
    text, found = words.text, {}
    if not single.any():
        return found
    edge = np.diff(np.concatenate([[0], single.astype(np.int8), [0]]))
    for start, end in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)):
        for t in range(text[start], text[end - 1] + 1) if end - start >= 4 else ():
            a, b = max(start, words.first[t]), min(end, words.first[t + 1])
            if b - a >= 4:
                found.setdefault(t, []).append(" ".join(chr(c) for c in raw[words.starts[a:b]]).lower())
    return found


class Reader:
    """Counts the features of whole texts; remembers those of recent words."""

    def __init__(self, model: LanguageModel, known: dict[str, int] | None):
        self.restorer, self.known, self.memory = Restorer(model), known, {}
        self.heads = None if known is None else {k[:4] for k in known}

    def _features(self, word: str) -> tuple:
        plain = self.restorer.restore(word)
        if self.known is None:
            return tuple(m for p in plain for m in markers(p) if p)
        return tuple(self.known[m] for p in plain if p[:4] in self.heads or f"{p}$"[:4] in self.heads for m in markers(p) if m in self.known)

    def read(self, texts: pa.Array) -> Iterator[Counter]:
        apart = spelled_out(texts)
        memory = self.memory
        for t, text in enumerate(texts.to_pylist()):
            counts: Counter = Counter()
            words = (text or "").lower().split()
            for word in words:
                found = memory.get(word)
                if found is None:
                    if len(memory) >= CACHED:
                        memory.clear()
                    found = self._features(word)
                    if len(word) <= CACHED_LENGTH:
                        memory[word] = found
                if found:
                    counts.update(found)
            for run in apart.get(t, ()):
                for plain in self.restorer.decode(run).split():
                    counts.update(self._features(plain))
            yield counts


@dataclass
class ToxicityModel:
    """The language model, the features and their weights; the intercept comes last."""

    language: LanguageModel
    features: dict[str, int]
    weights: np.ndarray


def _association(language: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, counts = Reader(language, None), (Counter(), Counter())
        for batch in slices(batches, "text"):
            for label, found in zip(batch.column("label").to_pylist(), reader.read(batch.column("text"))):
                counts[label].update(found.keys())
        names = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in counts)],
            names=["feature", "clean", "toxic"],
        )

    return run


def _vectors(language: LanguageModel, features: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(language, features)
        for batch in slices(batches, "text"):
            found = [sorted(c.items()) for c in reader.read(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("label"),
                    pa.array([[k for k, _ in f] for f in found], pa.list_(pa.int32())),
                    pa.array([[n for _, n in f] for f in found], pa.list_(pa.int32())),
                ],
                names=["label", "features", "counts"],
            )

    return run


def _scores(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, weights = Reader(model.language, model.features), model.weights
        for batch in slices(batches, "text"):
            total = [
                weights[-1] + sum(weights[k] * np.log1p(n) for k, n in found.items()) for found in reader.read(batch.column("text"))
            ]
            score = 1 / (1 + np.exp(-np.clip(np.array(total, float), -50, 50)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(score)], names=["row", "score"])

    return run


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.02, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression with a ridge penalty, by Newton's method; the last column is not penalised."""
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train_toxicity(
    docs: DataFrame, labelled: DataFrame, text_column: str = "text", label_column: str = "toxic", most_rows: int = 8_000,
    most_features: int = 500, least_documents: int = 4,
) -> ToxicityModel:
    """Learn the language model from all ``docs`` and the weights from ``labelled`` texts.

    About ``most_rows`` labelled rows are used, drawn by a hash of the text; of their
    features, the ``most_features`` that tell the labels apart best, by four standard errors or
    more, and that occur in at least ``least_documents`` texts. Rows without a text or a label of 0 or 1 are left out.
    """
    language = language_model(docs, text_column)
    rows = labelled.select(F.col(text_column).cast("string").alias("text"), F.col(label_column).cast("int").alias("label"))
    rows = rows.where("text is not null and label in (0, 1)")
    share = min(1.0, most_rows / max(1, rows.count()))
    rows = materialize(rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < round(1_000_000 * share)), "labelled")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    clean, toxic = max(1, sizes.get(0, 0)), max(1, sizes.get(1, 0))

    seen = rows.mapInArrow(_association(language), "feature string, clean bigint, toxic bigint")
    seen = seen.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    both = F.col("clean") + F.col("toxic")
    spread = both / (clean + toxic) * (1 - both / (clean + toxic)) * (1 / clean + 1 / toxic)
    apart = F.abs(F.col("toxic") / toxic - F.col("clean") / clean) / F.sqrt(spread + 1e-9)
    chosen = seen.where((both >= least_documents) & (apart >= 4)).orderBy(apart.desc(), "feature").limit(most_features).collect()
    features = {row["feature"]: k for k, row in enumerate(chosen)}

    vectors = rows.mapInArrow(_vectors(language, features), "label int, features array<int>, counts array<int>").toPandas()
    x = np.zeros((len(vectors), len(features) + 1))
    x[:, -1] = 1
    for k, (found, counts) in enumerate(zip(vectors["features"], vectors["counts"])):
        x[k, np.asarray(found, int)] = np.log1p(np.asarray(counts, float))
    weights = fit_logistic(x, vectors["label"].to_numpy(float)) if len(x) else np.zeros(x.shape[1])
    return ToxicityModel(language, features, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, columns: list[str], text_column: str = "text") -> DataFrame:
    """The named columns of every row of ``docs`` and its ``score``; 1 is surely toxic.

    The whole text counts. A null or empty text gets the score of a text without any
    feature. Repeated rows are scored alike. Other columns are not used; a column named
    ``score`` is replaced.
    """
    columns = [c for c in columns if c != "score"]
    text = F.col(text_column).cast("string").alias("text")
    rows = docs.select(text, F.struct(*columns).alias("row"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_scores(model), f"row {kind}, score double").select("row.*", "score")
