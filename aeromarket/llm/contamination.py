"""Benchmark passages in documents, by SimHash fingerprints of item-sized windows.

For each benchmark item, every place of a text where as many words follow is a window. Most
windows hold too many pairs of words that no item has to be a copy, and are passed over by that
count. The others get a 64-bit SimHash of their words. Its four blocks are looked up among the items'
blocks with up to four bits changed: fingerprints within 19 bits always agree that far in a
block. What is found counts once the weighted five-word shingles are alike enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromarket.llm.text import LETTERS, SMALL_SLICE, hashes, shingles, sliced, words

BLOCKS, BLOCK_BITS, BLOCK_ERRORS = 4, 16, 4
RADIUS = BLOCKS * (BLOCK_ERRORS + 1) - 1
#: Items searched for in one pass over the documents, about.
ITEMS_AT_ONCE = 1024
PAIR_BITS = 22
#: Words of windows fingerprinted at a time, about; each takes 64 bytes, one for each bit.
WORDS_AT_ONCE = 1 << 18


class Items(NamedTuple):
    """Benchmark items of at least one word, with what a search needs of them."""

    ids: np.ndarray
    sizes: np.ndarray
    fingerprints: np.ndarray
    shingles: list[np.ndarray]
    #: Which of the lowest PAIR_BITS bits of hashed words and of hashed word pairs occur.
    words: np.ndarray
    pairs: np.ndarray
    #: For each block, the items by value of the block: those of v are members[starts[v]:starts[v + 1]].
    members: list[np.ndarray]
    starts: list[np.ndarray]


def simhash(tokens: np.ndarray) -> np.ndarray:
    """Fingerprints of rows of hashed words: each bit as most of the row's words have it."""
    bits = np.unpackbits(tokens.view(np.uint8).reshape(*tokens.shape, 8), axis=-1)
    most = 2 * bits.sum(axis=1, dtype=np.uint8 if tokens.shape[1] < 128 else np.int64) > tokens.shape[1]
    return np.packbits(most, axis=1).view(np.uint64).ravel()


def changed(errors: int = BLOCK_ERRORS) -> np.ndarray:
    """All ways to change up to ``errors`` bits of a block."""
    return np.array([sum(1 << b for b in bits) for n in range(errors + 1) for bits in combinations(range(BLOCK_BITS), n)], np.uint64)


def block(fingerprints: np.ndarray, i: int) -> np.ndarray:
    return (fingerprints >> np.uint64(i * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)


def table(values: np.ndarray) -> np.ndarray:
    """A table of the lowest bits of the values."""
    found = np.zeros(1 << PAIR_BITS, bool)
    found[low_bits(values)] = True
    return found


def running(flags: np.ndarray) -> np.ndarray:
    """How many flags are set before each place, and in all."""
    return np.concatenate([np.zeros(1, np.int32), np.cumsum(flags, dtype=np.int32)])


def low_bits(values: np.ndarray) -> np.ndarray:
    return values & np.uint64((1 << PAIR_BITS) - 1)


def prepare_items(ids: list[int], texts: pa.Array, shingle: int) -> Items:
    """Split, fingerprint and index the items; those without words are left out."""
    split = words(pc.ascii_lower(texts), LETTERS)
    tokens = hashes(split.words)[split.codes]
    rows = [(i, tokens[a:b]) for i, a, b in zip(ids, split.bounds[:-1], split.bounds[1:], strict=True) if b > a]
    prints = np.array([simhash(t[None, :])[0] for _, t in rows], np.uint64)
    members, starts = [], []
    for b in range(BLOCKS):
        keys = (block(prints, b)[:, None] ^ changed()[None, :]).astype(np.int64)
        order = np.argsort(keys.ravel(), kind="stable")
        members.append((order // keys.shape[1]).astype(np.int32))
        starts.append(np.searchsorted(keys.ravel()[order], np.arange((1 << BLOCK_BITS) + 1)))
    return Items(
        np.array([i for i, _ in rows], np.int64), np.array([len(t) for _, t in rows], np.int64), prints,
        [np.sort(shingles(t, min(shingle, len(t)))) for _, t in rows], table(tokens),
        table(np.concatenate([shingles(t, 2) for _, t in rows] or [tokens])), members, starts,
    )


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of two bags of shingles, each weighted by how often it stands there."""
    names, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = (np.bincount(part, minlength=len(names)) for part in (at[: len(a)], at[len(a) :]))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


def largest_similarity(own: np.ndarray | None, item: np.ndarray, items: Items) -> np.ndarray:
    """The similarity that windows would have if no shingle stood in them twice; it is never less."""
    most = np.zeros(len(item))
    for i in np.unique(item):
        rows = np.flatnonzero(item == i)
        shared = np.isin(own[rows], items.shingles[i]).sum(axis=1)
        most[rows] = shared / (2 * own.shape[1] - shared)
    return most


def windows(count: np.ndarray, bounds: np.ndarray, size: int, shingle: int, least: float) -> np.ndarray:
    """Starts of windows of ``size`` words with enough of an item's words or word pairs for a copy.

    ``count`` has how many of them stand before each place of the texts.

    Shingles that are alike to ``least`` share 2 * least / (1 + least) of those of an item, and
    so at least as many of its words or pairs, and those that complete one shingle.
    """
    short = min(shingle, size)
    span = size - 1 if size > 1 else 1  # pairs, or the only word
    needed = int(np.ceil((size - short + 1) * 2 * least / (1 + least) - 1e-9)) + span - (size - short + 1)
    if len(count) <= span:
        return np.zeros(0, np.int64)
    starts = np.flatnonzero(count[span:] - count[:-span] >= needed)
    text = np.searchsorted(bounds, starts, side="right")
    return starts[starts + size <= bounds[text]]


def candidates(prints: np.ndarray, wanted: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a fingerprint and an item in ``wanted`` that differ in RADIUS bits at most."""
    pairs = []
    for b in range(BLOCKS):
        value = block(prints, b).astype(np.int64)
        first, n = items.starts[b][value], items.starts[b][value + 1] - items.starts[b][value]
        row = np.repeat(np.arange(len(prints)), n)
        item = items.members[b][np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)]
        near = wanted[item] & (np.bitwise_count(prints[row] ^ items.fingerprints[item]) <= RADIUS)
        pairs.append(row[near] * len(items.ids) + item[near])
    found = np.unique(np.concatenate(pairs))
    return found // len(items.ids), found % len(items.ids)


def find_passages(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, least: float = 0.8) -> DataFrame:
    """Benchmark items that documents contain: doc_id, item_id, first_word, n_words, similarity.

    A row for each document and item, with the place of the best window (words count from 0; of
    equal ones the first). Words are runs of digits and letters in lower case. Documents
    without a passage have no row, nor have null and empty texts or items. Items with fewer words
    than a shingle are one shingle. Items without an item_id couldn't be named and are left out.
    """
    benchmark = benchmark.where("item_id is not null")
    total = benchmark.count()
    parts = max(1, -(-total // ITEMS_AT_ONCE))
    found = None
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).select("item_id", "text").toArrow().combine_chunks()
        texts = pc.fill_null(pa.array(rows["text"].to_pylist(), pa.string()), "")
        items = prepare_items(rows["item_id"].to_pylist(), texts, shingle)
        one = _search(docs, items, shingle, least)
        found = one if found is None else found.unionByName(one)
    return found


def _search(docs: DataFrame, items: Items, shingle: int, least: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, size=SMALL_SLICE):
            split = words(pc.ascii_lower(batch["text"]), LETTERS)
            tokens = hashes(split.words)[split.codes]
            single, pairs = running(items.words[low_bits(tokens)]), running(items.pairs[low_bits(shingles(tokens, 2))])
            runs = {n: shingles(tokens, n) for n in {min(shingle, int(size)) for size in items.sizes}}
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for size in np.unique(items.sizes):
                short = min(shingle, int(size))
                starts = windows(pairs if size > 1 else single, split.bounds, int(size), shingle, least)
                at_once = max(1, WORDS_AT_ONCE // int(size))
                for at in range(0, len(starts), at_once):
                    some = starts[at : at + at_once]
                    prints = simhash(tokens[some[:, None] + np.arange(size)])
                    row, item = candidates(prints, items.sizes == size, items)
                    own = runs[short][some[row][:, None] + np.arange(size - short + 1)] if len(row) else None
                    text = np.searchsorted(split.bounds, some[row], side="right") - 1
                    most = largest_similarity(own, item, items)
                    for i in np.lexsort((some[row], -most)):
                        key = (int(text[i]), int(item[i]))
                        if most[i] >= least and most[i] >= best.get(key, (0.0, 0))[0]:
                            best[key] = max(best.get(key, (0.0, 0)), (similarity(own[i], items.shingles[item[i]]), -int(some[row[i]])))
            keys = sorted(k for k, (alike, _) in best.items() if alike >= least)
            text, item = (np.array([k[i] for k in keys], np.int64) for i in (0, 1))
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(text)), "item_id": pa.array(items.ids[item]),
                "first_word": pa.array(np.array([-best[k][1] for k in keys], np.int64) - split.bounds[text]),
                "n_words": pa.array(items.sizes[item]), "similarity": pa.array([best[k][0] for k in keys], pa.float64()),
            })

    return docs.select("doc_id", "text").mapInArrow(search, "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, similarity double")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
