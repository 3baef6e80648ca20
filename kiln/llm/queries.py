"""The operators of this package applied to the corpus tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import (
    clusters, dropout, exact, mixing, neighbours, packing, phrases, quality, simhash, token_counts, token_files, toxicity,
    warc,
)
from kiln.llm.tables import whole_text
from kiln.session import load_table, scratch_path

END_ID = 2
SEQUENCE_LENGTH = 1024
CONTEXT_LIMIT = 4096
#: Documents below the first or from the second score on are not fit for training.
KEEP_SCORE = 0.3
TOXIC_SCORE = 0.3


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and SentencePiece tokens of every document, and whether it exceeds the context limit."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, tokenizer_file("piece_bpe_32k.model"))
    return counted.select(
        "doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with merge dropout: number and checksum of its ids, and whether they decode to it."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = dropout.encode_with_dropout(docs, tokenizer_file("piece_bpe_32k.model"), rate=0.1, seed=1)
    return encoded.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
        (F.col("decoded") == whole_text()).alias("lossless"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1,024 tokens."""
    docs = load_table(spark, data_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_LENGTH)
    slim = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(slim, SEQUENCE_LENGTH)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token-id files and read back: position, number and checksum of each one's ids."""
    docs = load_table(spark, data_dir, "documents")
    folder = scratch_path(spark, "ids")
    files = token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), END_ID, folder)
    return token_files.read_token_files(files).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back: payload size and digest, record type and what it revisits."""
    chunks = warc.archive_pages(load_table(spark, data_dir, "pages"), scratch_path(spark, "warc"))
    # A response's digest is the one of the bytes read; a revisit holds none and bears its response's.
    digest = F.when(F.col("record_type") == "revisit", F.col("payload_digest")).otherwise(F.col("digest_so_far"))
    return chunks.filter("last").select(
        F.col("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all texts equal to it."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return exact.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(load_table(spark, data_dir, "documents"), shingle_words=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def near_copy_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the group it belongs to."""
    return neighbours.near_duplicate_vectors(load_table(spark, data_dir, "embeddings"), threshold=0.95)


def held_out(parts: int, left: int) -> Column:
    """Whether a document's labels are kept from training: those of one remainder of the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == left, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a network that has not seen the held-out labels."""
    docs = load_table(spark, data_dir, "documents")
    labels = load_table(spark, data_dir, "labels").filter(~held_out(5, 0))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), quality.quality_score(docs, labels).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and how many of its sentences are toxic."""
    docs = load_table(spark, data_dir, "documents")
    labels = load_table(spark, data_dir, "labels").filter(~held_out(4, 2))
    found = docs.select("doc_id", held_out(4, 2).alias("held_out"), toxicity.toxicity_score(docs, labels).alias("found"))
    return found.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        F.size("found.offending").alias("n_offending"),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the training mix takes, with the size and the target of its source."""
    taken = mixing.with_copies(load_table(spark, data_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(load_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its cluster, its distance from the centroid and the sums of these distances."""
    assigned, centroids = clusters.cluster_vectors(load_table(spark, data_dir, "embeddings"))
    return clusters.with_inertia(assigned, centroids)
