"""Catalog exports: decompress each file and expose its variables as rows.

Spark has no xz/LZMA codec, so decompression is the one step that runs Python
on the executors: an Arrow-batched ``mapInArrow`` over the raw file table, one
file per row. Everything after it (JSON parsing, exploding the variable array,
reading the fields of each element) is built-in Spark.
"""

from __future__ import annotations

import json
import lzma

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECODED_SCHEMA = "archivo string, ok boolean, documento string, error string"

# The document layout: only Metadata[0] counts. Each variable element is kept
# as its raw JSON text, so its keys (present, absent or null) can be inspected.
DOCUMENT_SCHEMA = (
    "Metadata array<struct<version: struct<name: string, publication_date: string>, "
    "variable: array<string>>>"
)

VARIABLE_FIELDS = (
    ("uid", "string"),
    ("name", "string"),
    ("role_node_uid", "string"),
    ("node_uid", "string"),
    ("is_calculated", "boolean"),
    ("is_editable", "boolean"),
    ("nke_allowed", "boolean"),
)
VARIABLE_SCHEMA = ", ".join(f"{n} {t}" for n, t in VARIABLE_FIELDS)


def _make_decoder():
    """Build the per-batch decoder as a closure, so it ships to Python workers by
    value and needs no copy of this package installed there."""

    def decode_one(data):
        if data is None:
            return None, "empty content"
        try:
            decompressor = lzma.LZMADecompressor(format=lzma.FORMAT_AUTO)
            raw = decompressor.decompress(data)
            if not decompressor.eof:
                return None, "truncated stream: end-of-stream marker missing"
            if decompressor.unused_data:
                return None, "trailing bytes after the compressed stream"
            text = raw.decode("utf-8")
            if not isinstance(json.loads(text), dict):
                return None, "document is not a JSON object"
            return text, None
        except lzma.LZMAError as exc:
            return None, f"not an xz/LZMA stream: {exc}"
        except UnicodeDecodeError as exc:
            return None, f"not UTF-8 text: {exc}"
        except ValueError as exc:
            return None, f"invalid JSON: {exc}"

    def decode_batches(batches):
        for batch in batches:
            # One document at a time, so that only one is held in memory.
            for name, data in zip(batch.column("archivo"), batch.column("contenido")):
                doc, error = decode_one(data.as_py())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([name.as_py()], pa.string()),
                        pa.array([error is None], pa.bool_()),
                        pa.array([doc], pa.string()),
                        pa.array([error], pa.string()),
                    ],
                    names=["archivo", "ok", "documento", "error"],
                )

    return decode_batches


def read_compressed_json(raw_files: DataFrame) -> DataFrame:
    """One row per catalog file: archivo, ok, documento (text when ok), error.

    Truncated streams, uncompressed files, non-UTF-8 bytes and text that is not
    a JSON object are flagged, never skipped.
    """
    files = raw_files.select("archivo", "contenido")
    # About one compressed file for each task: decompression is CPU-bound and files are independent.
    spread = files.repartition(max(1, files.count()), "archivo")
    return spread.mapInArrow(_make_decoder(), DECODED_SCHEMA)


def _parsed_documents(decoded: DataFrame) -> DataFrame:
    meta = F.get(F.from_json("documento", DOCUMENT_SCHEMA).getField("Metadata"), 0)
    return decoded.filter(F.col("ok")).select("archivo", meta.alias("meta"))


def explode_catalog(decoded: DataFrame) -> DataFrame:
    """One row per element of Metadata[0].variable, with its file and position.

    ``claves`` lists the element's keys, sorted, which tells an absent flag
    from one that is present with a JSON null. Each document is parsed once
    (an outer explode, so no filter re-evaluates the parse); its elements are
    then spread over tasks by their size and each is parsed once.
    """
    elements = (
        _parsed_documents(decoded)
        .select("archivo", F.posexplode_outer(F.col("meta").getField("variable")).alias("pos", "elemento"))
        .filter(F.col("pos").isNotNull())
        .hint("rebalance", F.col("archivo"), F.col("pos"))
    )
    parsed = elements.select(
        "archivo",
        F.col("pos").cast("int").alias("pos"),
        F.inline(F.array(F.from_json("elemento", VARIABLE_SCHEMA))),
        F.array_sort(F.json_object_keys("elemento")).alias("claves"),
    )
    return parsed.select("archivo", "pos", *[n for n, _ in VARIABLE_FIELDS], "claves")


def catalog_header(decoded: DataFrame) -> DataFrame:
    """Version name, publication date and variable count of each readable file."""
    meta = F.col("meta")
    return _parsed_documents(decoded).select(
        "archivo",
        meta.getField("version").getField("name").alias("version"),
        meta.getField("version").getField("publication_date").alias("publicado"),
        F.when(meta.getField("variable").isNull(), F.lit(0))
        .otherwise(F.size(meta.getField("variable")))
        .cast("int")
        .alias("n_variables"),
    )
