"""Ranked search for the documents that share the most telling words with each query.

The words of the queries are counted in every document once, and the counts are kept as a small
table. A task indexes some thousand documents at a time. For each word, its list of documents is
cut into blocks of similar ones, and a block is summed up by the largest effect that each word has
in it. The words of a query by these effects bound the score of every document in the block, so
a block is passed over only if none of its documents can be among the best. Words are taken from
the rarest on; the lists of frequent ones are cut up only if a query still needs them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromarket.llm.text import LETTERS, SMALL_SLICE, sliced, words
from aeromarket.sources.storage import materialize

#: Queries answered in one pass over the documents, about.
QUERIES_AT_ONCE = 512
#: Effects (documents times words) that a task holds at a time, and documents at most.
CELLS, MOST_DOCS = 12 << 20, 4096
#: Documents in a block, about, and numbers that stand for a document when blocks are formed.
BLOCK, SKETCH = 32, 16
#: Parts in which the best documents of a query are chosen first, so that no task gets them all.
PARTS = 64


class Query(NamedTuple):
    """The distinct words of a query by their place in the vocabulary, and how often each stands there."""

    terms: np.ndarray
    times: np.ndarray


class Corpus(NamedTuple):
    """Weights of the vocabulary's words, and the corpus counts that a document's length is set against."""

    weights: np.ndarray
    documents: int
    words: int

    def effects(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a word adds to a document's score, before its weight: more if it is frequent there, less in a long text."""
        norm = 75 + 25 * length * self.documents // max(1, self.words)
        return 1_000_000_000 * times // (1000 * times + 12 * norm)


def count_words(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Per document: doc_id, length in words, and the vocabulary's words in it (terms) with their numbers (times)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, size=SMALL_SLICE):
            split = words(pc.ascii_lower(batch["text"]), LETTERS)
            at = pc.fill_null(pc.index_in(split.words, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)[split.codes]
            held = np.flatnonzero(at >= 0)
            text = np.searchsorted(split.bounds, held, side="right") - 1
            pairs, times = np.unique(text * len(vocabulary) + at[held], return_counts=True)
            cuts = pa.array(np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32))
            terms = pairs % max(1, len(vocabulary))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "length": pa.array(np.diff(split.bounds).astype(np.int64)),
                "terms": pa.ListArray.from_arrays(cuts, pa.array(terms.astype(np.int32))), "times": pa.ListArray.from_arrays(cuts, pa.array(times.astype(np.int32))),
            })

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, length bigint, terms array<int>, times array<int>")


def weigh(vectors: DataFrame, size: int) -> Corpus:
    """Counts over all documents, and the weight of each word: the fewer documents have it, the more."""
    documents, total = vectors.where("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
    having = np.zeros(size, np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each word of the queries
        having[term] = n
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in having.tolist()]
    return Corpus(np.array(weights, np.int64), documents, total or 0)


def blocks(effects: np.ndarray, sketches: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents of one list grouped by similarity: their order, the groups' starts, and the largest effects in each."""
    centres = docs[:: BLOCK]
    nearest = np.argmax(sketches[docs] @ sketches[centres].T, axis=1) if len(centres) > 1 else np.zeros(len(docs), np.int64)
    order = np.argsort(nearest, kind="stable")
    docs, starts = docs[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))
    return docs, starts, np.maximum.reduceat(effects[docs], starts, axis=0)


class Best:
    """The best documents of each query so far: scores, highest first, and ids."""

    def __init__(self, queries: int, most: int) -> None:
        self.most = most
        self.scores = [np.zeros(0, np.int64)] * queries
        self.ids = [np.zeros(0, np.int64)] * queries

    def least(self, query: int) -> int:
        """The score that a further document needs at least."""
        found = self.scores[query]
        return int(found[-1]) if len(found) == self.most else 1

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least(query)
        scores, ids = np.append(self.scores[query], scores[good]), np.append(self.ids[query], ids[good])
        order = np.lexsort((ids, -scores))[: self.most]
        self.scores[query], self.ids[query] = scores[order], ids[order]


def search_some(effects: np.ndarray, ids: np.ndarray, queries: list[Query], weights: np.ndarray, best: Best) -> None:
    """Add to ``best`` what some documents have, given the effect of each word in each of them."""
    sketches = effects.astype(np.float32) * weights.astype(np.float32)
    signs = np.where(np.random.default_rng(0).random((effects.shape[1], SKETCH)) < 0.5, -1, 1).astype(np.float32)
    sketches = sketches @ signs
    sketches /= np.maximum(1, np.sqrt((sketches**2).sum(axis=1, keepdims=True)))
    largest = effects.max(axis=0).astype(np.int64) * weights
    asked: dict[int, list[tuple[int, int]]] = {}
    orders, rest = [], []
    for q, query in enumerate(queries):
        order = np.argsort(-weights[query.terms], kind="stable")
        orders.append(Query(query.terms[order], query.times[order]))
        # What a document can have at most if it lacks the words before this one.
        rest.append(np.cumsum((largest[query.terms] * query.times)[order][::-1])[::-1])
        for at, term in enumerate(query.terms[order].tolist()):
            asked.setdefault(term, []).append((q, at))
    for term in sorted(asked, key=lambda t: (-weights[t], t)):
        open_queries = [(q, at) for q, at in asked[term] if rest[q][at] >= best.least(q)]
        docs = np.flatnonzero(effects[:, term]) if open_queries else ()
        if not len(docs):
            continue
        docs, starts, summaries = blocks(effects, sketches, docs)
        sizes = np.diff(starts, append=len(docs))
        for q, at in open_queries:
            terms, times = orders[q]
            value = weights[terms] * times
            near = summaries[:, terms].astype(np.int64) @ value >= best.least(q)
            if near.any():
                some = docs[np.repeat(near, sizes)]
                found = effects[some[:, None], terms]
                new = ~found[:, :at].any(axis=1)  # others came with an earlier word
                best.add(q, found[new].astype(np.int64) @ value, ids[some[new]])


def rank_documents(docs: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents for each query: item_id, rank (from 1), doc_id, score.

    ``queries`` has item_id and text. Words are runs of digits, letters and characters beyond
    ASCII, with A to Z in lower case. A query's repeated words count as often as they stand there.
    Equal scores are ranked by doc_id; documents without a common word, or with a score of 0, have
    no rank. Null texts have no words. Rows of ``queries`` that are repeated in full count once; an
    item_id with several texts gets the ranks of each. Documents without a doc_id are left out.
    """
    queries = queries.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    parts = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    found = None
    for part in range(parts):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow().combine_chunks()
        one = _rank(docs, rows["item_id"].to_pylist(), pa.array(rows["text"].to_pylist(), pa.string()), most)
        found = one if found is None else found.unionByName(one)
    return found


def _rank(docs: DataFrame, items: list[int | None], texts: pa.Array, most: int) -> DataFrame:
    split = words(pc.ascii_lower(texts), LETTERS)
    queries = [Query(*np.unique(split.codes[a:b], return_counts=True)) for a, b in zip(split.bounds[:-1], split.bounds[1:], strict=True)]
    size = len(split.words)
    vectors = materialize(count_words(docs, split.words), "word-counts")
    corpus = weigh(vectors, size)
    at_once = max(1, min(MOST_DOCS, CELLS // max(1, size)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries), most)
        for whole in batches:
            for start in range(0, whole.num_rows, at_once):
                batch = whole.slice(start, at_once)
                terms, times = (batch[c].flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "times"))
                row = np.repeat(np.arange(batch.num_rows), batch["terms"].value_lengths().to_numpy(zero_copy_only=False))
                effects = np.zeros((batch.num_rows, size), np.int32)
                effects[row, terms] = corpus.effects(times, batch["length"].to_numpy(zero_copy_only=False)[row])
                search_some(effects, batch["doc_id"].to_numpy(zero_copy_only=False), queries, corpus.weights, best)
        query = np.repeat(np.arange(len(queries)), [len(s) for s in best.scores])
        yield pa.record_batch({
            "query": pa.array(query), "item_id": pa.array([items[q] for q in query], pa.int64()),
            "doc_id": pa.array(np.concatenate([*best.ids, np.zeros(0, np.int64)])), "score": pa.array(np.concatenate([*best.scores, np.zeros(0, np.int64)])),
        })

    asked = vectors.where("doc_id is not null and size(terms) > 0")
    found = asked.mapInArrow(search, "query bigint, item_id bigint, doc_id bigint, score bigint").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    order = [F.desc("score"), F.asc("doc_id")]
    for keys in (["query", "part"], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= most)
    return found.select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that come closest to each benchmark item."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
