"""Corpus jobs over a folder of tables: ``documents``, ``labels``, ``pages``, ``embeddings``, ``benchmark``.

Each job takes (spark, folder) and returns one row per document, page, query
or finding, with the figures that a reader of the corpus checks.  The modules
beside this one work on any DataFrame and return texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import decontamination, mixing, near_duplicates, neighbours, repeated_text
from ordermill.llm import secret_scan, similar_vectors, token_counts, token_files, toxicity, url_filter, vector_codes

URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
END_OF_DOCUMENT = 2
TOKEN_LIMIT = 1024


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(id_col: str = "doc_id"):
    """A fifth of all documents, by the checksum of their id, that no model is fitted on."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(5)) == 0


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict for every page's URL."""
    return url_filter.judge_urls(read(spark, folder, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read it back, and describe each document's ids."""
    index = token_files.write_token_files(read(spark, folder, "documents"), tokenizer_file(), END_OF_DOCUMENT)
    return token_files.read_token_files(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a model that has not seen the held-out fifth."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = toxicity.train_toxicity(docs, labels.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    return token_counts.token_counts(read(spark, folder, "documents"), tokenizer_file(), TOKEN_LIMIT)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = read(spark, folder, "documents")
    found = secret_scan.scan_secrets(docs, secret_scan.labelled_samples(docs))
    counts = [secret_scan.count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in secret_scan.KINDS[:3]]
    digest = F.sha2(secret_scan.written(F.col("base")).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), secret_scan.written(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    return repeated_text.remove_repeats(read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words of every document that a weighted mix of the sources takes."""
    return mixing.mix_sources(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return decontamination.contained_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code for every vector, with the error it makes."""
    return vector_codes.encode_vectors(read(spark, folder, "embeddings"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The links and the group of every vector among those of its label."""
    return similar_vectors.similar_vectors(read(spark, folder, "embeddings"))
