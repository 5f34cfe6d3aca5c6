"""Token counts of documents, without encoding any document.

A byte-level tokenizer cuts a text into pre-tokens and encodes each on its own. So the
corpus is counted by distinct piece first, each distinct piece is encoded once, and a
document's count is the sum over its pieces of frequency times length. Pieces follow Zipf's
law: the few frequent ones make up most of the text, and are looked up where the document is
read; the many rare ones are joined, which no frequent piece can skew.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromarket.llm.encoding import added_strings, library_tokenizer
from aeromarket.llm.text import per_text, pieces, sliced
from aeromarket.llm.weights import most_frequent
from aeromarket.sources.storage import materialize

#: Pieces looked up where documents are read, at most; the others are joined.
FREQUENT = 1 << 18


def piece_lengths(docs: DataFrame, definition: str) -> DataFrame:
    """Distinct pieces of the texts: piece, n (times in the corpus), tokens (ids that encode it)."""

    whole = added_strings(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            split = pieces(batch["text"], after_words=True, whole=whole)
            times = np.bincount(split.codes, minlength=len(split.words))
            yield pa.record_batch({"piece": split.words, "n": pa.array(times, pa.int64())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = library_tokenizer(definition)
        for batch in batches:
            found = tokenizer.encode_batch_fast(batch["piece"].to_pylist(), add_special_tokens=False)
            yield batch.append_column("tokens", pa.array([len(e) for e in found], pa.int32()))

    counted = docs.select("text").mapInArrow(count, "piece string, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))
    return materialize(counted.mapInArrow(encode, "piece string, n bigint, tokens int"), "piece-lengths")


def count_tokens(docs: DataFrame, definition: str, limit: int = 512, frequent: int = FREQUENT) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit).

    ``definition`` is the text of a tokenizer.json whose pre-tokenizer keeps letters apart
    from white space after them. Special tokens within a text count as the library counts
    them; none are added. A null text counts as empty, with 0 tokens. Every row gets a row of
    its own, also rows that repeat a doc_id or have none.
    """
    lengths = piece_lengths(docs, definition)
    common = most_frequent(lengths, frequent).select("piece", "tokens").toArrow().combine_chunks()
    known, worth = (common[c].combine_chunks() for c in ("piece", "tokens"))

    whole = added_strings(definition)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in sliced(batches):
            split = pieces(batch["text"], after_words=True, whole=whole)
            at = pc.index_in(split.words, value_set=known)
            tokens = pc.fill_null(worth.take(at), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            rare = np.asarray(at.is_null())
            where = np.flatnonzero(rare[split.codes])
            yield pa.record_batch({
                "row": pa.array(np.arange(row, row + batch.num_rows)),
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_tokens": pa.array(per_text(tokens[split.codes], split.bounds)),
                "rare": pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(where, split.bounds).astype(np.int32)), split.words.take(pa.array(split.codes[where]))
                ),
            })
            row += batch.num_rows

    schema = "row bigint, doc_id bigint, n_bytes bigint, n_tokens bigint, rare array<string>"
    found = materialize(docs.select("doc_id", "text").mapInArrow(look_up, schema), "token-counts")
    rare = (
        found.select("row", F.explode("rare").alias("piece"))
        .join(lengths.select("piece", "tokens"), "piece")
        .select("row", F.lit(None).cast("bigint").alias("doc_id"), F.lit(None).cast("bigint").alias("n_bytes"), F.col("tokens").alias("n_tokens"))
    )
    return (
        found.drop("rare").unionByName(rare)
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it passes 512 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), definition)
