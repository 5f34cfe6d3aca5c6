"""Preparing the documents for training: screened, without copies, encoded.

Each stage takes (spark, docs, sf_dir) and returns a table. It is written to the shared folder
and read again before the next stage, so a lost executor costs no more than a part of one
stage. All stages but the last return documents in their original columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromarket.llm.contamination import find_passages
from aeromarket.llm.near_copies import near_copies
from aeromarket.llm.secrets import mask_secrets
from aeromarket.llm.sentence_pieces import bundled_model, encode_texts
from aeromarket.llm.text import release_memory
from aeromarket.llm.toxicity import score_toxicity
from aeromarket.operators.joins import checked_broadcast
from aeromarket.sources.storage import materialize


def row_hash() -> Column:
    """What tells documents apart: ids may be missing or repeated, so the text counts too."""
    return F.xxhash64("doc_id", "text")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose row hash isn't the first column of ``rejected``."""
    hashes = checked_broadcast(materialize(rejected.toDF("rejected_hash").distinct(), "rejected"))
    return docs.join(hashes, row_hash() == F.col("rejected_hash"), "left_anti")


def by_hash(docs: DataFrame) -> DataFrame:
    """The texts, with row hashes for ids."""
    return docs.select(row_hash().alias("doc_id"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't predicted to be toxic."""
    scores = score_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return without(docs, scores.where("predicted = 1").select("row_hash"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are alike to 80 percent.

    Of rows that repeat doc_id and text one stays too.
    """
    kept = without(docs, near_copies(by_hash(docs)).where("not kept").select("doc_id"))
    again = kept.groupBy(row_hash().alias("repeated_hash")).count().where("count > 1").select("repeated_hash")
    again = checked_broadcast(materialize(again, "repeated-rows"))
    same = row_hash() == F.col("repeated_hash")
    repeated = kept.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(again, same, "left_anti").unionByName(repeated)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without(docs, find_passages(by_hash(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of the documents that are left."""
    return encode_texts(docs, bundled_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", hide_secrets),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        release_memory()
    return docs
