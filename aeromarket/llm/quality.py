"""Quality of texts, learnt from trusted good ones and from text of unknown quality.

Examples of bad text are rarely collected, and those there are don't cover what the web holds.
So the classifier learns from labelled good documents and from all documents, of which a known
share is good: what all documents have more of than this share of good ones explains is bad.
With squared loss, the risk of a linear model depends on the documents only through means and
products of their features. One pass sums these over every document, and the model is then
fitted to the sums. Its risk on bad text, a difference of two estimates, is kept from falling
below zero, which would reward fitting noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromarket.llm.text import SMALL_SLICE, SPACED, byte_class, mixed, per_text, shingles, sliced, utf8, words
from aeromarket.operators.joins import checked_broadcast

#: Places where the effect of a measure, from 0 to 1, can bend.
KNOTS = np.array([0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.85, 1.0])
MEASURES = (
    "upper case", "digits", "signs", "beyond ASCII", "words ending in signs", "words without letters",
    "repeated words", "words said twice", "repeated runs", "line ends", "mean word length", "length",
)
SIZE = 1 + len(MEASURES) * len(KNOTS)
#: Least mean product of two features for an estimate of the good documents' share.
COMMON = 0.3
#: Labelled good documents learnt from, about.
EXAMPLES = 20_000
#: Weight of small coefficients against a close fit, and steps of the fit.
RIDGE, STEPS, RATE = 1e-4, 400, 0.1

UPPER, LOWER, DIGIT = (byte_class(bytes(range(ord(a), ord(b) + 1))) for a, b in ("AZ", "az", "09"))
WIDE = byte_class(bytes(range(128, 256)))
SIGN = SPACED & ~UPPER & ~LOWER & ~DIGIT & ~WIDE
STOPS = byte_class(b".,;:!?'\")")


def held_out(doc_id: Column, folds: int = 3, fold: int = 1) -> Column:
    """Whether a document's label isn't learnt: crc32 of its id as text; no id counts as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def repeated(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text, how many of its values stand there before already."""
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    # A text's number and 40 bits of each scrambled value sort as one.
    keys = np.sort(text << np.uint64(40) | mixed(values.astype(np.uint64)) >> np.uint64(24))
    same = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)
    return np.bincount(same.astype(np.int64), minlength=len(bounds) - 1)


def measures(texts: pa.Array) -> np.ndarray:
    """A row of MEASURES, each from 0 to 1, for each text; zeros for one without words."""
    offsets, data = utf8(texts)
    split = words(texts, SPACED)
    n_words = np.diff(split.bounds)
    counted = {name: per_text(kind[data].astype(np.int64), offsets) for name, kind in
               (("upper", UPPER), ("lower", LOWER), ("digit", DIGIT), ("sign", SIGN), ("wide", WIDE), ("line", byte_class(b"\n")))}
    chars = np.maximum(1, sum(counted[name] for name in ("upper", "lower", "digit", "sign", "wide")))
    word_offsets, word_data = utf8(split.words)
    last = word_data[word_offsets[1:] - 1] if len(split.words) else np.zeros(0, np.uint8)
    odd_end = (SIGN & ~STOPS)[last]
    second = word_data[np.maximum(word_offsets[1:] - 2, word_offsets[:-1])] if len(split.words) else last
    odd_end |= SIGN[last] & SIGN[second]
    bare = per_text((UPPER | LOWER | WIDE)[word_data].astype(np.int64), word_offsets) == 0
    runs = shingles(split.codes.astype(np.uint64), 3)
    again = np.append(split.codes[1:] == split.codes[:-1], np.zeros(min(1, len(split.codes)), bool))
    again[split.bounds[1:][n_words > 0] - 1] = False
    per_word = np.maximum(1, n_words)
    columns = (
        counted["upper"] / np.maximum(1, counted["upper"] + counted["lower"]), counted["digit"] / chars, counted["sign"] / chars,
        counted["wide"] / chars, per_text(odd_end[split.codes].astype(np.int64), split.bounds) / per_word,
        per_text(bare[split.codes].astype(np.int64), split.bounds) / per_word, repeated(split.codes, split.bounds) / per_word,
        per_text(again.astype(np.int64), split.bounds) / per_word, repeated(runs, np.minimum(split.bounds, len(runs))) / per_word, counted["line"] / per_word, chars / per_word / 20, np.log2(1 + n_words) / 16,
    )
    return np.where(n_words[:, None] > 0, np.clip(np.stack(columns, axis=1), 0, 1), 0)


def features(texts: pa.Array) -> np.ndarray:
    """A constant, and how close each measure is to each of the KNOTS around it."""
    values = measures(texts)
    left = np.clip(np.searchsorted(KNOTS, values, side="right") - 1, 0, len(KNOTS) - 2)
    part = (values - KNOTS[left]) / (KNOTS[left + 1] - KNOTS[left])
    out = np.zeros((len(values), len(MEASURES), len(KNOTS)))
    np.put_along_axis(out, left[:, :, None], (1 - part)[:, :, None], axis=2)
    np.put_along_axis(out, left[:, :, None] + 1, part[:, :, None], axis=2)
    return np.hstack([np.ones((len(values), 1)), out.reshape(len(values), -1)])


def times(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return np.einsum("ij,j->i", matrix, vector)


def solve(matrix: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The vector that ``matrix``, plus RIDGE on its diagonal, turns into ``wanted``, by conjugate gradients."""
    found, left = np.zeros(len(wanted)), wanted.copy()
    step, size = left.copy(), float((left**2).sum())
    for _ in range(10 * len(wanted)):
        if size < 1e-20:
            break
        moved = times(matrix, step) + RIDGE * step
        rate = size / float((step * moved).sum())
        found, left = found + rate * step, left - rate * moved
        before, size = size, float((left**2).sum())
        step = left + size / before * step
    return found


class Moments(NamedTuple):
    """Documents of one kind: their number, and the mean products of their features."""

    n: float
    products: np.ndarray

    def risk(self, weights: np.ndarray, side: int) -> tuple[float, np.ndarray]:
        """Mean of (side - score)^2 / 4 over the documents, and its slope."""
        slope = times(self.products, weights) - side * self.products[0]
        return float((weights * (slope - side * self.products[0])).sum() + self.products[0, 0]) / 4, slope / 2


def good_share(good: Moments, every: Moments) -> float:
    """The largest part of all documents that can be good.

    Bad documents only add to the products of features, which are never negative. So no product
    is smaller over all documents than the good ones among them make it.
    """
    common = good.products >= COMMON
    return float(min(1.0, (every.products[common] / good.products[common]).min()))


def fit(good: Moments, every: Moments, prior: float) -> np.ndarray:
    """Weights of least risk, when the part ``prior`` of all documents is good.

    That is the least unbiased risk, unless the risk on bad text is negative there. Then steps
    lead back until it isn't, and the weights of least corrected risk are kept.
    """
    weights = solve(every.products, 2 * prior * good.products[0] - every.products[0])
    best, least = weights, np.inf
    for step in range(STEPS):
        (right, up), (wrong, down), (all_bad, back) = good.risk(weights, 1), good.risk(weights, -1), every.risk(weights, -1)
        on_bad = all_bad - prior * wrong
        if prior * right + max(0.0, on_bad) < least:
            best, least = weights, prior * right + max(0.0, on_bad)
        if on_bad >= 0 and not step:
            break
        slope = prior * up + back - prior * down if on_bad >= 0 else prior * down - back
        weights = weights - RATE * 2 * solve(every.products, slope)
    return best


def sum_moments(docs: DataFrame) -> dict[int, Moments]:
    """Moments of all documents (0) and of those whose column ``good`` is true (1)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((2, SIZE, SIZE)), np.zeros(2)
        for batch in sliced(batches, size=SMALL_SLICE):
            rows = features(batch["text"])
            good = rows[batch["good"].to_numpy(zero_copy_only=False)]
            for kind, some in enumerate((rows, good)):
                total[kind] += some.T @ some
                n[kind] += len(some)
        kinds, at = np.divmod(np.arange(2 * SIZE), SIZE)
        yield pa.record_batch({
            "kind": pa.array(kinds), "at": pa.array(at), "n": pa.array(n[kinds]),
            "products": pa.array(list(total.reshape(-1, SIZE)), pa.list_(pa.float64())),
        })

    # Each task sends one row for each row of its two tables, whatever it has read.
    sums = [F.sum(F.col("products")[i]).alias(f"p{i}") for i in range(SIZE)]
    rows = docs.select("text", "good").mapInArrow(add, "kind bigint, at bigint, n double, products array<double>").groupBy("kind", "at").agg(F.sum("n").alias("n"), *sums)
    found = {(r.kind, r.at): r for r in rows.collect()}
    out = {}
    for kind in (0, 1):
        n = found[kind, 0].n if found else 0.0
        products = np.array([found[kind, i][3:] for i in range(SIZE)]) if n else np.zeros((SIZE, SIZE))
        out[kind] = Moments(n, products / max(1.0, n))
    return out


def score_quality(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1), predicted (1, good, from 0.5 on).

    Learns from about ``examples`` documents that ``labels`` marks with quality 1 and never with
    another number, drawn by a hash of their ids, and from the texts of all documents. Null
    texts count as empty ones, which have features too. Without any usable label all scores are
    0. Every row gets a row, also rows that repeat a doc_id.
    """
    trusted = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.min("quality").alias("least"), F.max("quality").alias("most")
    ).where("least = 1 and most = 1")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    drawn = trusted.where(part < examples / max(1, trusted.count())).select("doc_id", F.lit(True).alias("good"))
    marked = docs.select("doc_id", "text").join(checked_broadcast(drawn), "doc_id", "left")
    every, good = sum_moments(marked.select("text", F.coalesce("good", F.lit(False)).alias("good"))).values()
    weights = fit(good, every, good_share(good, every)) if good.n else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, size=SMALL_SLICE):
            found = np.zeros(batch.num_rows) if weights is None else (1 + np.tanh(times(features(batch["text"]), weights))) / 2
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "held_out": batch["held_out"],
                "score": pa.array(found), "predicted": pa.array((found >= 0.5).astype(np.int32)),
            })

    schema = "doc_id bigint, held_out boolean, score double, predicted int"
    return docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")).mapInArrow(score, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of every document, learnt from ``labels``."""
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
