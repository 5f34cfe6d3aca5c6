"""How many documents have a word, and which words are the most frequent."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromarket.llm.text import LETTERS, SMALL_SLICE, sliced, words


def word_weights(docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """IDF of the vocabulary's words over all documents; words that none has are left out."""
    known = pa.array(vocabulary, pa.string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, texts = np.zeros(len(known), np.int64), 0
        for batch in sliced(batches, size=SMALL_SLICE):
            split = words(pc.ascii_lower(batch["text"]), LETTERS)
            at = pc.fill_null(pc.index_in(split.words, value_set=known), -1).to_numpy(zero_copy_only=False)[split.codes]
            held = np.flatnonzero(at >= 0)
            text = np.searchsorted(split.bounds, held, side="right") - 1
            times += np.bincount(np.unique(text * len(known) + at[held]) % max(1, len(known)), minlength=len(known))
            texts += batch.num_rows
        found = np.flatnonzero(times)
        # The number of texts stands in a row without a word.
        yield pa.record_batch({"word": pa.array([None, *found.tolist()], pa.int32()), "n": pa.array([texts, *times[found].tolist()], pa.int64())})

    counts = docs.select("text").mapInArrow(count, "word int, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    found = dict(zip(counts["word"].to_pylist(), counts["n"].to_pylist(), strict=True))  # a row for each word of the vocabulary
    total = found.pop(None, 0)
    return {vocabulary[word]: math.log((total + 1) / n) for word, n in sorted(found.items())}


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` with the largest n: as many as ``most`` allows, by steps of n.

    What is left out is at most 1 / ``most`` of the total each, so no such row is frequent
    enough to hold up a join.
    """
    step = F.floor(8 * F.log2("n"))
    left, least = most, 512
    for at, rows in sorted(counts.groupBy(step).count().collect(), reverse=True):  # at most 512 steps
        left -= rows
        if left < 0:
            break
        least = at
    return counts.where(step >= least)
