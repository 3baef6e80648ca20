"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and drops some; the last one packs what is left.  Between
the stages the documents are written as Parquet to the shared folder, so a later failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import exact, packing, quality, simhash, toxicity
from kiln.llm.queries import END_ID, KEEP_SCORE, SEQUENCE_LENGTH, TOXIC_SCORE, held_out, tokenizer_file
from kiln.llm.tables import in_files, stored
from kiln.session import load_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = load_table(spark, sf_dir, "labels").filter(~held_out(5, 0))
    return docs.filter(quality.quality_score(docs, labels) >= KEEP_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    labels = load_table(spark, sf_dir, "labels").filter(~held_out(4, 2))
    return docs.filter(toxicity.toxicity_score(docs, labels)["score"] < TOXIC_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, or any if none has one."""
    rows = in_files(docs, "documents")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "_metadata.file_path", "_metadata.row_index")
    found = simhash.near_duplicates(rows.select(place.alias("doc_id"), "text"), shingle_words=3, radius=3)
    surplus = found.filter("doc_id != component_id").select("doc_id.file_path", "doc_id.row_index")
    # Few rows go, so the texts that stay need not move to be compared with them.
    surplus = stored(surplus, "near-copies").alias("surplus")
    same = [F.col(f"docs._metadata.{part}") == F.col(f"surplus.{part}") for part in ("file_path", "row_index")]
    return rows.alias("docs").join(surplus, same, "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every piece of every document and their place in training sequences."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_LENGTH)
    return packing.pack_pieces(pieces, SEQUENCE_LENGTH)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
