"""From raw documents to training pieces.

Each stage takes the documents that the one before it kept, and works on all of them:
toxic documents go, then lines that an earlier document has, then near-duplicate documents
but one of each group; the rest is mixed by source and encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasledger.llm import pieces
from gasledger.llm.lines import deduplicate_lines
from gasledger.llm.minhash import near_duplicates
from gasledger.llm.mixing import mixed_documents
from gasledger.llm.queries import TOXIC_FROM, read, toxicity_model
from gasledger.llm.storage import materialize
from gasledger.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the limit; null and empty texts are among them."""
    scored = score_toxicity(docs, toxicity_model(docs, read(spark, sf_dir, "labels")), docs.columns)
    return scored.where(F.col("score") < TOXIC_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that came earlier; those that lose all they had go."""
    cleaned = deduplicate_lines(docs)
    left = cleaned.where((F.col("n_removed") == 0) | (F.trim(F.regexp_replace("text", r"\s+", " ")) != ""))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return left.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group, the one with the smallest id; rows without an id stay, rows repeated in full stay once."""
    kept = near_duplicates(docs).where("kept and id is not null").select(F.col("id").alias("doc_id")).distinct()
    one = docs.join(kept, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
    return one.dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in its order, with the number of the pass."""
    return mixed_documents(docs, pass_column="mix_pass")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, pieces, n_pieces, lossless) of each document of the mix."""
    return pieces.encode(docs, pieces.read_model(), pass_column="mix_pass").withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("MinHash near-dedup", drop_near_duplicates),
    ("source mix", mix),
    ("SentencePiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
