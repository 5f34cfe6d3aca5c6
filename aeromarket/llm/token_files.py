"""Training token ids in ORC files that readers can split and prune.

Documents are written in doc_id order, one row each: its ids (run-length encoded integers),
its id and the number of ids before it in its part. ORC's row indexes and Bloom filters on
doc_id let a reader fetch single documents from a few row groups, and stripes let a job read
one file with many tasks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromarket.llm.encoding import added_strings, json_encoder, list_array
from aeromarket.llm.text import pieces, sliced
from aeromarket.sources.storage import new_run_dir

STRIPE_BYTES = 16 << 20
ROWS_PER_INDEX = 1000


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = 1) -> None:
    """Encode all texts and write them to ``path``, a new folder of ORC files.

    Columns: part (files of one part follow each other in doc_id order), doc_id, before (ids
    of earlier documents of the part) and ids, with ``end_id`` after each document. A null text
    counts as empty: its only id is ``end_id``. Rows without a doc_id come first, and rows that
    share one are ordered by text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, whole, before = json_encoder(definition), added_strings(definition), 0
        for batch in sliced(batches):
            ids, bounds, _ = encoder(pieces(batch["text"], after_words=True, whole=whole))
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            yield pa.record_batch({
                "part": batch["part"],
                "doc_id": batch["doc_id"],
                "before": pa.array(before + bounds[:-1]),
                "ids": list_array(ids, bounds),
            })
            before += len(ids)

    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
        .mapInArrow(encode, "part int, doc_id bigint, before bigint, ids array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.row.index.stride", ROWS_PER_INDEX)
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows: part, doc_id, before, ids."""
    return spark.read.schema("part int, doc_id bigint, before bigint, ids array<int>").orc(path)


def token_file_index(files: DataFrame) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            bounds = lists.offsets.to_numpy()
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch({
                "part": batch["part"], "doc_id": batch["doc_id"], "before": batch["before"],
                "n_tokens": pa.array(np.diff(bounds).astype(np.int64)), "ids_crc32": pa.array(sums, pa.int64()),
            })

    found = files.mapInArrow(digest, "part int, doc_id bigint, before bigint, n_tokens bigint, ids_crc32 bigint")
    # One row per part of the files.
    sizes = files.groupBy("part").agg(F.sum(F.size("ids")).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return found.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents as ORC files and report each document from the files."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = new_run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), definition, path)
    return token_file_index(read_token_files(spark, path))
