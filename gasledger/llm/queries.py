"""The operators over a folder of tables, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gasledger.llm import pieces
from gasledger.llm.clusters import cluster_vectors
from gasledger.llm.embeddings import near_duplicate_vectors
from gasledger.llm.lines import deduplicate_lines
from gasledger.llm.minhash import near_duplicates
from gasledger.llm.mixing import mix_sources
from gasledger.llm.pages import extract_pages
from gasledger.llm.quality import quality_rules
from gasledger.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

TOXIC_FROM = 0.7


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, whose labels no model sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Trained on the labelled documents that are not held out."""
    known = labels.where("toxic is not null").select(F.col("doc_id").alias("labelled"), "toxic")
    labelled = docs.select("doc_id", "text").join(known, F.col("doc_id") == F.col("labelled")).where(~held_out())
    return train_toxicity(docs, labelled.select("text", "toxic"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document."""
    docs = read(spark, sf_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(docs, read(spark, sf_dir, "labels")), ["doc_id"])
    held = F.coalesce(held_out(), F.lit(False))
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    mixed = mix_sources(read(spark, sf_dir, "documents"))
    taken = (F.col("size") * F.col("passes")).alias("taken")
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken)


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates(read(spark, sf_dir, "documents")).withColumnRenamed("id", "doc_id")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as SentencePiece pieces with merge-dropout, decoded again as a check."""
    return pieces.encode(read(spark, sf_dir, "documents"), pieces.read_model()).withColumnRenamed("id", "doc_id")


def duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The links of every vector and the group that they join it to."""
    return near_duplicate_vectors(read(spark, sf_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read(spark, sf_dir, "pages")).withColumnRenamed("id", "page_id")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has."""
    return deduplicate_lines(read(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document and whether it passes the rules."""
    return quality_rules(read(spark, sf_dir, "documents")).withColumnRenamed("id", "doc_id")


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every vector, with a digest of its centroid."""
    found = cluster_vectors(read(spark, sf_dir, "embeddings"))
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest)
