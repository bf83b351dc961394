"""Secrets in texts: candidates by form, false positives removed by a random forest."""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.llm.storage import materialize
from gasledger.llm.words import Words, find_words, slices, text_bytes

LEAST_LENGTH = 16
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_-]{%d,}={0,2}" % LEAST_LENGTH)
# Values given to a name that speaks of credentials: quoted, or up to white space; unquoted passphrases take the rest of the line.
# The last form is the password in an address, between the user's name and the host.
QUOTED = rb"""\"((?:[^\"\\\n]|\\.)+)\"|'((?:[^'\\\n]|\\.)+)'|`([^`\n]+)`"""
GIVEN = rb"""[\w.-]*+[\"'`\])]*\s*(?::\s*\w+\s+=\s|:=|=>|=|:)\s*"""
ASSIGNED = re.compile(
    rb"(?i)(?:pass[_ -]?phrase" + GIVEN + rb"(?:" + QUOTED + rb"|([^\s\"'`][^\r\n]*))"
    rb"|(?:passw(?:or)?d|pwd|secret|token|credential|auth|(?:api|access|private|account|encryption|signing)[_ -]?key)"
    + GIVEN + rb"(?:" + QUOTED + rb"|([^\s\"'`]\S*?)(?=[,;]?(?:\s|$)))"
    rb"|://[^\s/:@\"'`]*+:([^\s/@\"'`]++)@)"
)
PARTS = re.compile(r"[a-z]+")
NEIGHBOURS, PATHS = 48, 16
FOUND = "id {id}, path string, start bigint, candidate string, features array<double>"


def coverage(letters: str, dictionary: frozenset[str], longest: int = 12) -> float:
    """The largest share of ``letters`` that words of the dictionary cover without overlap."""
    if not letters:
        return 0.0
    best = [0] * (len(letters) + 1)
    for end in range(1, len(letters) + 1):
        best[end] = best[end - 1]
        for size in range(4, min(longest, end) + 1):
            if best[end - size] + size > best[end] and letters[end - size : end] in dictionary:
                best[end] = best[end - size] + size
    return best[-1] / len(letters)


def features(candidate: str, before: str, after: str, path: str, dictionary: frozenset[str]) -> list[float]:
    """Length, character classes and their transitions, dictionary coverage, neighbouring words and path."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in candidate]
    n, counts = len(candidate), Counter(candidate)
    steps = Counter(zip(kinds, kinds[1:]))
    changes = [steps[a, b] / n for a in "dul" for b in "dul"]
    entropy = -sum(c / n * math.log2(c / n) for c in counts.values())
    runs = re.split(r"[^A-Za-z]+", candidate)
    numbers = [n, entropy, len(counts) / n, *(kinds.count(k) / n for k in "duls"), *changes, max(map(len, runs)) / n]
    near, folders = [0.0] * NEIGHBOURS, [0.0] * PATHS
    for word in PARTS.findall(f"{before} {after}".lower()):
        near[zlib.crc32(word.encode()) % NEIGHBOURS] = 1.0
    for word in PARTS.findall(path.lower()):
        folders[zlib.crc32(word.encode()) % PATHS] = 1.0
    return [float(x) for x in numbers] + [coverage("".join(runs).lower(), dictionary), *near, *folders]


def _spans(raw: np.ndarray, offsets: np.ndarray, words: Words) -> list[tuple[int, int, int]]:
    """(text, start, end) in bytes of all candidates; a value given to a credential's name is one, with all runs inside it."""
    found = []
    for t, (start, end) in enumerate(zip(offsets, offsets[1:])):
        for m in ASSIGNED.finditer(raw[start:end].tobytes()):
            a, b = m.span(m.lastindex)
            found.append((t, int(start) + a, int(start) + b))
    begins, ends = [a for _, a, _ in found], [b for *_, b in found]
    # Other candidates are long and have a digit, or a capital after a small letter.
    digit = (raw >= 48) & (raw <= 57)
    digit[1:] |= (raw[1:] >= 65) & (raw[1:] <= 90) & (raw[:-1] >= 97) & (raw[:-1] <= 122)
    marks = np.append(0, np.cumsum(digit))
    long = (words.ends - words.starts >= LEAST_LENGTH) & (marks[words.ends] > marks[words.starts])
    text = words.text
    for w in np.flatnonzero(long):
        start = int(words.starts[w])
        for m in CANDIDATE.finditer(raw[start : words.ends[w]].tobytes()):
            a, b = start + m.start(), start + m.end()
            k = bisect_right(begins, a) - 1
            if re.search(rb"\d|[a-z][A-Z]", m[0]) and not (k >= 0 and b <= ends[k]):
                found.append((int(text[w]), a, b))
    return sorted(found)


def _find(dictionary: frozenset[str], words_before: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            raw, offsets = text_bytes(batch.column("text"))
            words = find_words(raw, offsets)
            characters = np.append(0, np.cumsum((raw & 0xC0) != 0x80))
            ids, paths, rows = batch.column("id").to_pylist(), batch.column("path").to_pylist(), []

            def between(a: int, b: int) -> str:
                return raw[a:b].tobytes().decode("utf-8", "replace")

            for t, start, end in _spans(raw, offsets, words):
                first, last = np.searchsorted(words.starts, [start, end - 1], "right") - 1
                first, last = max(words.first[t], first - words_before), min(words.first[t + 1] - 1, last + 1)
                value, before, after = between(start, end), between(words.starts[first], start), between(end, words.ends[last])
                at = int(characters[start] - characters[offsets[t]])
                rows.append((ids[t], paths[t], at, value, features(value, before, after, paths[t] or "", dictionary)))
            columns = list(zip(*rows)) if rows else [[]] * 5
            kinds = [batch.schema.field("id").type, pa.string(), pa.int64(), pa.string(), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["id", "path", "start", "candidate", "features"]
            )

    return run


def find_candidates(
    docs: DataFrame,
    dictionary: frozenset[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str = "source",
    words_before: int = 3,
) -> DataFrame:
    """(id, path, start, candidate, features) for each string in ``docs`` that might be a secret.

    These are long runs of letters and digits, and all values given to names like ``password`` or
    placed as a password in an address, whatever their length and characters.
    ``start`` counts characters from 0. Null and empty texts have none.
    """
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(path_column).cast("string").alias("path"), F.col(text_column).cast("string").alias("text")
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_find(dictionary, words_before), FOUND.format(id=kind))


def train_forest(
    findings: DataFrame, dictionary: frozenset[str], path_column: str = "path", most_rows: int = 6_000, trees: int = 40, seed: int = 0
) -> PipelineModel:
    """A random forest from labelled findings (text, path, label).

    Each text holds a finding with its surroundings; ``label`` is 1 for a secret and 0 for
    a false positive. About ``most_rows`` rows are used, drawn by a hash of the text. Without
    any finding the result is a model without a forest, which scores nothing.
    """
    findings = findings.where("label is not null")
    share = min(1.0, most_rows / max(1, findings.count()))
    sample = findings.where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)) < round(1_000_000 * share))
    found = find_candidates(sample, dictionary, "label", "text", path_column)
    rows = found.select(F.col("id").cast("double").alias("label"), array_to_vector("features").alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed, featuresCol="features", labelCol="label")
    rows = materialize(rows, "labelled_features")
    return PipelineModel([] if rows.isEmpty() else [forest.fit(rows)])


def scan_secrets(
    docs: DataFrame,
    forest: PipelineModel,
    dictionary: frozenset[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """(id, path, start, candidate, score, secret) for every candidate in ``docs``.

    ``score`` is the forest's probability of a real secret; ``secret`` is true from
    ``threshold``. Null and empty texts have no rows; repeated rows are scanned alike; a
    null path is an empty one. With a model that was trained on nothing, both are null. Other columns are not used.
    """
    found = find_candidates(docs, dictionary, id_column, text_column, path_column)
    scored = forest.transform(found.withColumn("features", array_to_vector("features")))
    score = F.element_at(vector_to_array("probability"), 2) if forest.stages else F.lit(None).cast("double")
    return scored.select("id", "path", "start", "candidate", score.alias("score"), (score >= threshold).alias("secret"))


def dictionary_words(pieces: list[str], least: int = 4) -> frozenset[str]:
    """Whole words of a tokenizer's vocabulary that are long enough to tell text from chance."""
    words = (p[1:].lower() for p in pieces if p[:1] == "▁")
    return frozenset(w for w in words if len(w) >= least and w.isascii() and w.isalpha())
