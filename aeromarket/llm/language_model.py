"""Scoring texts with a bigram model held in a log-frequency Bloom filter.

Counts of word pairs are taken over the whole training part. The filter stores a count as the
whole part of its binary logarithm: a pair of level q is entered q times, and a reader probes
one level after another until one is missing. The filter is cut into slices by range of
hashes. Their number grows with the texts and each is sized from the levels counted in it, so
every pair is entered whatever the corpus. Texts send their pairs to the slices once, to be
counted and looked up, so no worker needs more than one slice at a time.

Counts of single words are exact, as is the add-one unigram score that stands beside the model's.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromarket.llm.text import SPACED, Split, hashes, mixed, per_text, release_memory, sliced, words
from aeromarket.llm.weights import most_frequent
from aeromarket.sources.storage import materialize

#: Probes for each entry of the filter.
PROBES = 6
#: Pairs of words, with repetitions, that one slice of the filter gets, about.
SLICE_PAIRS = 1 << 21
#: Rows of split texts in a file. Readers take a file's rows together, and each is megabytes large.
ROWS_PER_FILE = 4
#: Words looked up where documents are read, at most; the others are joined.
FREQUENT = 1 << 18
#: How many occurrences the unigram estimate counts for beside a context's own.
PRIOR = 2.0
END = np.uint64(0x9E3779B97F4A7C15)


def held_out(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document isn't learnt from: crc32 of its id as text; no id counts as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def packed(codes: np.ndarray) -> bytes:
    """Codes as bytes, all lowest ones first; most of the higher ones are 0 and compress well."""
    return np.ascontiguousarray(codes.astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes()


def unpacked(content: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(content, np.uint8).reshape(4, -1).T).view("<i4").ravel()


class Part(NamedTuple):
    """Some texts split into words, and which of them aren't learnt from."""

    part: int
    doc_id: pa.Array
    held_out: pa.Array
    split: Split


def split_texts(docs: DataFrame) -> DataFrame:
    """The words of all texts, a few megabytes of text in each row; split once for all readers."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in sliced(batches):
            codes, found, bounds = words(pc.ascii_lower(batch["text"]), SPACED)
            lists = {"doc_id": batch["doc_id"], "held_out": batch["held_out"], "words": found}
            yield pa.record_batch({
                "part": pa.array([part], pa.int64()), "n_tokens": pa.array([len(codes) + batch.num_rows], pa.int64()),
                **{name: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for name, v in lists.items()},
                "codes": pa.array([packed(codes)], pa.binary()), "bounds": pa.array([packed(bounds)], pa.binary()),
            })
            part += 1

    schema = "part bigint, n_tokens bigint, doc_id array<bigint>, held_out array<boolean>, words array<string>, codes binary, bounds binary"
    return materialize(docs.mapInArrow(split, schema), "text-words", ROWS_PER_FILE)


def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[Part]:
    """The rows of ``split_texts``, one by one."""
    for batch in batches:
        for row in range(batch.num_rows):
            doc_id, out, found = (batch[c][row].values for c in ("doc_id", "held_out", "words"))
            codes, bounds = (unpacked(batch[c][row].as_buffer()) for c in ("codes", "bounds"))
            yield Part(batch["part"][row].as_py(), doc_id, out, Split(codes, found, bounds.astype(np.int64)))
            release_memory()


def learnt(part: Part, bounds: np.ndarray) -> np.ndarray:
    """Which tokens belong to training texts."""
    return np.repeat(~part.held_out.to_numpy(zero_copy_only=False), np.diff(bounds))


def word_counts(texts: DataFrame) -> DataFrame:
    """Exact counts of the words of training texts: word, n; '' counts the ends of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            codes, found, bounds = part.split
            times = np.bincount(codes[learnt(part, bounds)], minlength=len(found))
            yield pa.record_batch({"word": found.filter(pa.array(times > 0)), "n": pa.array(times[times > 0], pa.int64())})
            ends = len(part.held_out) - part.held_out.true_count
            if ends:
                yield pa.record_batch({"word": pa.array([""]), "n": pa.array([ends], pa.int64())})

    counted = texts.mapInArrow(count, "word string, n bigint")
    return materialize(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def word_pairs(split: Split) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the pairs that each token closes, with an end after each text, and the texts' bounds.

    The first token of a text follows the end of another.
    """
    tokens = np.insert(hashes(split.words)[split.codes], split.bounds[1:], END)
    bounds = split.bounds + np.arange(len(split.bounds))
    before = np.roll(tokens, 1)
    before[bounds[:-1]] = END
    return mixed(mixed(before) * np.uint64(3) + tokens), bounds


def by_slice(keys: np.ndarray) -> Iterator[tuple[np.ndarray, list[slice]]]:
    """Where sorted keys pass from one slice of the filter to the next: slices' numbers and ranges, some at a time."""
    numbers = (keys >> np.uint64(32)).astype(np.int64)
    cuts = np.append(np.flatnonzero(np.diff(numbers, prepend=-1)), len(keys))
    for at in range(0, len(cuts) - 1, 1024):
        some = cuts[at : at + 1025]
        yield numbers[some[:-1]], [slice(a, b) for a, b in zip(some[:-1], some[1:], strict=True)]


def levels(counts: np.ndarray) -> np.ndarray:
    """1 + whole part of the binary logarithm."""
    return np.frexp(counts.astype(np.float64))[1].astype(np.uint8)


def level_counts() -> np.ndarray:
    """The count that each level stands for, the geometric mean of its smallest and largest."""
    low = 2.0 ** np.arange(64)
    return np.concatenate([[0.0], np.sqrt(low * (2 * low - 1))])


def entry(keys: np.ndarray, level: int) -> np.ndarray:
    """Hashes of pairs at a level, whose halves give the places of all probes."""
    return mixed(keys + np.array([level], np.uint64) * END)


def position(entries: np.ndarray, probe: int, size: int) -> np.ndarray:
    """The bit that an entry sets or tests in a slice of ``size`` bits, a power of 2."""
    return (entries + np.uint64(probe) * ((entries >> np.uint64(32)) | np.uint64(1))) & np.uint64(size - 1)


def filled(keys: np.ndarray, level: np.ndarray) -> np.ndarray:
    """A slice that holds all keys at their levels, large enough that at most half of its bits are set."""
    size = 1 << max(6, math.ceil(math.log2(int(level.sum(dtype=np.int64)) * PROBES / math.log(2))))
    bits = np.zeros(size, bool)
    for q in range(1, int(level.max()) + 1):
        entries = entry(keys[level >= q], q)
        for probe in range(PROBES):
            bits[position(entries, probe, size)] = True
    return np.packbits(bits, bitorder="little")


def held_levels(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Levels of keys in a slice, never too low; 0 for those not held."""
    found, left = np.zeros(len(keys), np.uint8), np.arange(len(keys))
    for level in range(1, 64):
        entries = entry(keys[left], level)
        for probe in range(PROBES):
            at = position(entries, probe, 8 * len(bits))
            held = (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
            left, entries = left[held], entries[held]
        if not len(left):
            break
        found[left] = level
    return found


def pair_levels(texts: DataFrame, unused: int) -> DataFrame:
    """Levels of the distinct pairs of each part, in the order of their hashes: part, slice, levels.

    Each part sends its pairs once, with how often they stand in its training texts. The task of
    a slice enters them all into the filter and then answers every part from it. So no pair,
    however frequent, is more than one entry of each part. Hashes are used without their
    ``unused`` lowest bits and sent as the steps from one to the next, which compress better.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            pairs, bounds = word_pairs(part.split)
            keys, at = np.unique(pairs >> np.uint64(unused), return_inverse=True)
            low, times = keys.astype("<u4"), np.bincount(at[learnt(part, bounds)], minlength=len(keys))
            for numbers, ranges in by_slice(keys):
                yield pa.record_batch({
                    "part": pa.array(np.full(len(numbers), part.part)), "slice": pa.array(numbers),
                    "keys": pa.array([packed(np.diff(low[r], prepend=low[:1] * 0)) for r in ranges], pa.binary()), "times": pa.array([packed(times[r]) for r in ranges], pa.binary()),
                })

    def answer(table: pa.Table) -> pa.Table:
        asked = [np.cumsum(unpacked(steps.as_buffer()).view("<u4"), dtype=np.uint32) for steps in table["keys"]]
        keys, times = np.concatenate(asked), np.concatenate([unpacked(t.as_buffer()) for t in table["times"]])
        order = np.flatnonzero(times)[np.argsort(keys[times > 0])]
        keys, times = keys[order], times[order].astype(np.int64)
        first = np.flatnonzero(np.diff(keys.astype(np.int64), prepend=-1))
        bits = filled(keys[first].astype(np.uint64), levels(np.add.reduceat(times, first))) if len(keys) else np.zeros(8, np.uint8)
        found = [held_levels(bits, some.astype(np.uint64)).tobytes() for some in asked]
        return pa.table({"part": table["part"], "slice": table["slice"], "levels": pa.array(found, pa.binary())})

    sent = texts.mapInArrow(send, "part bigint, slice bigint, keys binary, times binary")
    return sent.groupBy("slice").applyInArrow(answer, "part bigint, slice bigint, levels binary")


def score_texts(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Log probabilities (base 10) of each text, learnt from the documents that aren't held out.

    Columns: doc_id; held_out; n_tokens (words and one end); n_known (tokens that training
    texts have) and train_tokens; base_score, the exact add-one unigram score; score, the bigram
    model's. A null text counts as empty and has its end only. Every row gets a row, and learns
    or is held out on its own, also if it repeats a doc_id.
    """
    texts = split_texts(docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")))
    counts = word_counts(texts)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = most_frequent(counts, frequent).select("word", "n").toArrow().combine_chunks()
    known, times = (common[c].combine_chunks() for c in ("word", "n"))
    ends = counts.where("word = ''").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    n_tokens = texts.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    unused = 32 - min(31, max(6, math.ceil(math.log2(n_tokens / SLICE_PAIRS + 1))))

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            at = np.flatnonzero(pc.index_in(part.split.words, value_set=known).is_null())
            yield pa.record_batch({
                "part": pa.array(np.full(len(at), part.part)), "code": pa.array(at.astype(np.int32)), "word": part.split.words.take(pa.array(at)),
            })

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        (part,) = parts(texts.to_batches())
        codes, own, _ = part.split
        single = pc.fill_null(times.take(pc.index_in(own, value_set=known)), 0).to_numpy(zero_copy_only=False).copy()
        joined = found.filter(pc.is_valid(found["code"]))
        single[joined["code"].to_numpy()] = joined["n"].to_numpy()
        pairs, bounds = word_pairs(part.split)
        single = np.insert(single[codes], part.split.bounds[1:], ends)
        before = np.roll(single, 1)
        before[bounds[:-1]] = ends
        held = found.filter(pc.is_valid(found["levels"])).sort_by("slice")
        level = np.frombuffer(b"".join(held["levels"].to_pylist()), np.uint8)
        both = level_counts()[level][np.unique(pairs >> np.uint64(unused), return_inverse=True)[1]]
        unigram = (single + 1) / (total + distinct + 1)
        chance = np.log10((np.minimum(both, before) + PRIOR * unigram) / (before + PRIOR))
        return pa.table({
            "doc_id": part.doc_id, "held_out": part.held_out, "n_tokens": pa.array(np.diff(bounds)),
            "n_known": pa.array(per_text((single > 0).astype(np.int64), bounds)), "train_tokens": pa.array(np.full(len(bounds) - 1, total)),
            "base_score": pa.array(per_text(np.log10(unigram), bounds)), "score": pa.array(per_text(chance, bounds)),
        })

    joined = texts.mapInArrow(rare, "part bigint, code int, word string").join(counts, "word").drop("word")
    found = pair_levels(texts, unused).unionByName(joined, allowMissingColumns=True)
    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return texts.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and bigram log probabilities of every document."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
