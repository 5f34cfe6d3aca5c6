"""Toxicity of texts by their nearest labelled examples.

Similarity is the exact cosine of TF-IDF vectors over all words of the examples; words that set
the two labels apart weigh more. An inverted index over the examples keeps each word's largest
weight in each block of examples. That bounds the similarity of a whole block, so blocks that
can't hold a nearer example are passed over, and the nearest are still exact. They vote by
similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromarket.llm.text import LETTERS, SMALL_SLICE, hashes, mixed, release_memory, sliced, words
from aeromarket.llm.weights import word_weights

#: Labelled documents learnt from, about, for each label; nearest examples that vote.
EXAMPLES, NEIGHBOURS = 3000, 25
#: Log-likelihood ratio between the labels at which a word has half of the full weight, fewest
#: examples that show it, and the part of the full weight that every word has.
HALF_RATIO, LEAST_EXAMPLES, LEAST_PART = 25.0, 4, 0.05
#: Examples in a block, and blocks searched first, for a bound that rules others out.
BLOCK, FIRST_BLOCKS = 64, 6
#: Words in more than this part of the examples are held as a value for every example.
FREQUENT = 1 / 16
#: Votes of the overall share of toxic examples, which draw small or distant votes to it.
PRIOR_VOTES = 0.5


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a document's label isn't learnt: crc32 of its id as text; no id counts as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def draw_examples(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> pa.Table:
    """About ``examples`` documents of each label, drawn by a hash of their ids.

    Columns: doc_id, toxic, weight (labelled documents that it stands for), words and times, the
    distinct words and how often each occurs. Labels other than 0 and 1 are passed over; a
    document with both counts as toxic. Copies with slight changes would weigh as much as
    independent texts: of texts that agree in the smallest of their words by each of three
    hashes, one stands for all.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = dict(known.groupBy("toxic").count().collect())
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    rate = F.when(F.col("toxic") == 1, examples / totals.get(1, examples)).otherwise(examples / totals.get(0, examples))
    drawn = F.broadcast(known.where(part < rate))  # about 2 * examples rows of two numbers

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, size=SMALL_SLICE):
            split = words(pc.ascii_lower(batch["text"]), LETTERS)
            keys = hashes(split.words)
            keys = np.stack([keys, mixed(keys), mixed(mixed(keys))])
            counts = [np.unique(split.codes[a:b], return_counts=True) for a, b in zip(split.bounds[:-1], split.bounds[1:], strict=True)]
            yield pa.record_batch({
                "key": pa.array([keys[:, codes].min(axis=1).tobytes() if len(codes) else b"" for codes, _ in counts], pa.binary()),
                "doc_id": batch["doc_id"], "toxic": batch["toxic"].cast(pa.int32()),
                "words": pa.array([split.words.take(pa.array(codes)).to_pylist() for codes, _ in counts], pa.list_(pa.string())),
                "times": pa.array([n.tolist() for _, n in counts], pa.list_(pa.int32())),
            })

    counted = docs.select("doc_id", "text").join(drawn, "doc_id").mapInArrow(count, "key binary, doc_id bigint, toxic int, words array<string>, times array<int>")
    one = counted.groupBy("key").agg(F.min(F.struct("doc_id", "toxic", "words", "times")).alias("one")).select("one.*")
    weight = F.greatest(F.lit(1.0), F.when(F.col("toxic") == 1, totals.get(1, 0) / examples).otherwise(totals.get(0, 0) / examples))
    return one.withColumn("weight", weight).toArrow().combine_chunks().sort_by([("doc_id", "ascending")])


def telling_parts(toxic: np.ndarray, other: np.ndarray, sizes: tuple[int, int]) -> np.ndarray:
    """The part of its full weight that each word has, by how much more often toxic examples have it.

    ``toxic`` and ``other`` are the numbers of examples with the word, ``sizes`` those of all.
    """
    share = (toxic + other) / max(1, sum(sizes))
    ratio = np.zeros(len(toxic))
    for seen, size in ((toxic, sizes[0]), (other, sizes[1])):
        for n, expected in ((seen, size * share), (size - seen, size * (1 - share))):
            ratio += 2 * n * np.log(np.where(n > 0, n, 1) / np.where(n > 0, expected, 1))
    ratio[(toxic < LEAST_EXAMPLES) | (toxic <= sizes[0] * share)] = 0
    return np.maximum(LEAST_PART, ratio**2 / (ratio**2 + HALF_RATIO**2))


class BlockMaxIndex:
    """Postings of the examples' unit vectors by word and block, with the largest value of each block.

    ``terms`` and ``times`` hold the examples' words, as places in ``weights``, and how often
    they occur; those of example i lie from bounds[i] to bounds[i + 1]. Frequent words have no
    postings: their values are kept for all examples, and are added up before any bound is taken.
    """

    def __init__(self, terms: np.ndarray, times: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> None:
        self.weights = weights
        n, width = len(bounds) - 1, max(1, len(weights))
        self.n_blocks = n // BLOCK + 1
        vectors = [self.vector(terms[a:b], times[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        # Examples with the same heaviest word share blocks, which keeps the bounds tight.
        heaviest = np.array([terms[a:b][v.argmax()] if b > a else -1 for a, b, v in zip(bounds[:-1], bounds[1:], vectors, strict=True)], np.int64)
        self.order = np.argsort(heaviest, kind="stable")
        place = np.empty(n, np.int64)
        place[self.order] = np.arange(n)
        owner = np.repeat(place, np.diff(bounds))
        values = np.concatenate([np.zeros(0), *vectors]).astype(np.float32)
        frequent = np.flatnonzero(np.bincount(terms, minlength=width) > max(BLOCK, n * FREQUENT))
        self.rows = np.full(width, -1, np.int32)
        self.rows[frequent] = np.arange(len(frequent))
        self.dense = np.zeros((len(frequent), self.n_blocks * BLOCK), np.float32)
        often = self.rows[terms] >= 0
        self.dense[self.rows[terms[often]], owner[often]] = values[often]
        terms, owner, values = terms[~often], owner[~often], values[~often]
        by_term = np.argsort(terms * n + owner, kind="stable")
        self.places, self.values = owner[by_term].astype(np.int32), values[by_term]
        # A pair is a word in a block: where its postings start, and their largest value.
        pair = terms[by_term] * self.n_blocks + self.places // BLOCK
        starts = np.flatnonzero(np.diff(pair, prepend=-1))
        self.starts = np.append(starts, len(pair)).astype(np.int32)
        self.blocks = (self.places[starts] // BLOCK).astype(np.int32)
        self.largest = np.maximum.reduceat(self.values, starts) if len(starts) else self.values
        self.pairs = np.searchsorted(terms[by_term][starts], np.arange(width + 1)).astype(np.int32)

    def vector(self, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """TF-IDF values of a text's words, of length 1 together."""
        values = (1 + np.log(times)) * self.weights[terms]
        return values / max(1e-300, np.sqrt((values * values).sum()))

    def nearest(self, terms: np.ndarray, times: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of largest cosine, nearest first, and their cosines; none that share no word."""
        query = self.vector(terms, times)
        rows = self.rows[terms]
        cosines = (query[rows >= 0].astype(np.float32) @ self.dense[rows[rows >= 0]]).astype(np.float64)
        first, lengths = self.pairs[terms], self.pairs[terms + 1] - self.pairs[terms]
        at = runs(first, lengths)
        values, blocks = np.repeat(query, lengths), self.blocks[at]
        bounds = cosines.reshape(-1, BLOCK).max(axis=1) + np.bincount(blocks, values * self.largest[at], minlength=self.n_blocks)
        early = np.zeros(self.n_blocks, bool)
        early[np.argsort(-bounds, kind="stable")[:FIRST_BLOCKS]] = True
        self.add(cosines, at, values, early[blocks])
        known = cosines.reshape(-1, BLOCK)[early].ravel()
        least = np.partition(known, -k)[-k] if len(known) > k else 0.0
        late = ~early & (bounds >= least - 1e-5)
        self.add(cosines, at, values, late[blocks])
        # What the other blocks hold can't be among the nearest.
        cosines = np.round(np.where(np.repeat(early | late, BLOCK), cosines, 0), 6)[: len(self.order)]
        if len(cosines) > k:
            near = np.flatnonzero(cosines >= np.partition(cosines, -k)[-k])
        else:
            near = np.arange(len(cosines))
        best = near[np.argsort(-cosines[near], kind="stable")][:k]
        best = best[cosines[best] > 0]
        return self.order[best], cosines[best]

    def add(self, cosines: np.ndarray, at: np.ndarray, values: np.ndarray, chosen: np.ndarray) -> None:
        """Add the chosen pairs' postings to the cosines."""
        at = at[chosen]
        lengths = self.starts[at + 1] - self.starts[at]
        held = runs(self.starts[at], lengths)
        cosines += np.bincount(self.places[held], np.repeat(values[chosen], lengths) * self.values[held], minlength=len(cosines))


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``lengths`` consecutive numbers from each of ``starts``."""
    after = np.cumsum(lengths)
    return np.repeat(starts - after + lengths, lengths) + np.arange(after[-1] if len(after) else 0)


class Votes:
    """Scores by the nearest examples' labels."""

    def __init__(self, examples: pa.Table, docs: DataFrame) -> None:
        column = pc.list_flatten(examples["words"]).combine_chunks().dictionary_encode()
        lengths = pc.list_value_length(examples["words"]).to_numpy()
        weights = word_weights(docs, column.dictionary.to_pylist()) if len(column) else {}
        self.words = column.dictionary
        terms = column.indices.to_numpy().astype(np.int64)
        bounds = np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])
        self.doc_ids, self.toxic, self.share = (examples[c].to_numpy() for c in ("doc_id", "toxic", "weight"))
        bad = np.repeat(self.toxic == 1, lengths)
        seen = [np.bincount(terms[side], minlength=len(self.words)) for side in (bad, ~bad)]
        parts = telling_parts(*seen, (int((self.toxic == 1).sum()), int((self.toxic == 0).sum())))
        self.telling = parts >= 0.5
        idf = np.array([weights.get(w, 0.0) for w in self.words.to_pylist()])
        self.index = BlockMaxIndex(terms, pc.list_flatten(examples["times"]).to_numpy(), bounds, idf * parts)
        total = self.share.sum()
        self.prior = float((self.share * self.toxic).sum() / total) if total else 0.0

    def score(self, terms: np.ndarray, times: np.ndarray) -> tuple[float, list[int]]:
        """The toxic share of the votes, and the ids of the three nearest examples."""
        if not len(terms):
            return self.prior, []
        near, cosines = self.index.nearest(terms, times)
        votes = cosines * self.share[near]
        return float(((votes * self.toxic[near]).sum() + PRIOR_VOTES * self.prior) / (votes.sum() + PRIOR_VOTES)), self.doc_ids[near[:3]].tolist()


def score_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1), predicted (1 from 0.5 on), telling, nearest, row_hash.

    telling are the text's words that set toxic examples apart most, nearest the labelled
    documents most like it, row_hash is xxhash64 of doc_id and text. A text without any word of
    the examples, also a null or empty one, gets the share of toxic documents among the labelled
    ones. Without any usable label all scores are 0. Every row gets a row, also rows that repeat
    a doc_id.
    """
    votes = Votes(draw_examples(docs, labels, examples), docs)
    release_memory()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, size=SMALL_SLICE):
            texts = batch["text"].dictionary_encode()  # equal texts are scored once
            split = words(pc.ascii_lower(texts.dictionary), LETTERS)
            at = pc.fill_null(pc.index_in(split.words, value_set=votes.words), -1).to_numpy(zero_copy_only=False)[split.codes]
            found, telling = [], []
            for a, b in zip(split.bounds[:-1], split.bounds[1:], strict=True):
                terms, times = np.unique(at[a:b], return_counts=True)
                terms, times = terms[terms >= 0], times[terms >= 0]
                found.append(votes.score(terms, times))
                telling.append(sorted(votes.words.take(pa.array(terms[votes.telling[terms]])).to_pylist()))
            scores = pa.array([s for s, _ in found], pa.float64())
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": scores.take(texts.indices),
                "predicted": pc.greater_equal(scores, 0.5).cast(pa.int32()).take(texts.indices),
                "telling": pa.array(telling, pa.list_(pa.string())).take(texts.indices),
                "nearest": pa.array([near for _, near in found], pa.list_(pa.int64())).take(texts.indices), "row_hash": batch["row_hash"],
            })

    schema = "doc_id bigint, held_out boolean, score double, predicted int, telling array<string>, nearest array<bigint>, row_hash bigint"
    rows = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"), F.xxhash64("doc_id", "text").alias("row_hash"))
    return rows.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of every document, learnt from ``labels``."""
    return score_toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
