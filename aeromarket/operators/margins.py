"""Error margins of mean fares by a Poisson bootstrap.

The survey is one sample of many that could have been drawn. Each draw of the bootstrap imitates
another one: every sample enters it as often as a Poisson number of mean 1 says. How far the mean
fare moves between draws shows how far it can be trusted. The numbers follow from the sample's id
and the draw alone. So a group's draws can be summed in parts, wherever its samples lie, and a
repeated task gives the same margins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromarket.operators.fares import AIRPORT_ROUTE, paid
from aeromarket.sources.storage import materialize

KEYS = ("year", "airline_id", *AIRPORT_ROUTE)
#: Draws, and samples whose groups are summed at a time.
DRAWS, AT_ONCE = 2000, 1024
#: Draws made at a time, so few that a processor's cache holds them for AT_ONCE samples.
DRAWS_AT_ONCE = 64
#: Upper ends, in 2^32, of the numbers that stand for Poisson values 0, 1, 2 and so on.
STEPS = (np.cumsum([math.exp(-1) / math.factorial(k) for k in range(13)]) * 2**32).astype(np.uint64)
TABLE = np.searchsorted(STEPS >> np.uint64(16), np.arange(1 << 16, dtype=np.uint64), side="right").astype(np.uint8)
MARGINS = "year int, airline_id bigint, origin_airport_id bigint, dest_airport_id bigint, samples bigint, mean_fare double, lower double, upper double"


def poisson(sample_ids: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """How often each sample enters each of the draws, which count from 1: a row for each draw."""
    mixed = draws.astype(np.uint64)[:, None] * np.uint64(0xD1B54A32D192ED03) + sample_ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift in (32, 29):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return TABLE[mixed >> np.uint64(48)]


def margins(cents: np.ndarray, n: np.ndarray, tail: float) -> tuple[np.ndarray, np.ndarray]:
    """The points below and above which the part ``tail`` of each row's draws lies; empty draws don't count."""
    means = np.sort(np.divide(cents, n, out=np.full(cents.shape, np.nan), where=n > 0), axis=1)
    valid = np.maximum(1, (n > 0).sum(axis=1))
    low = np.ceil(tail * valid).astype(int) - 1
    rows = np.arange(len(means))
    return means[rows, np.maximum(0, low)], means[rows, np.minimum(valid - 1, valid - 1 - low)]


def sum_draws(batches: Iterator[pa.RecordBatch], draws: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Groups of sorted samples: keys, samples, and sums of cents and passengers as surveyed (column 0) and by draw."""
    for whole in batches:
        for start in range(0, whole.num_rows, AT_ONCE):
            batch = whole.slice(start, AT_ONCE)
            keys = np.stack([batch[k].to_numpy(zero_copy_only=False).astype(np.int64) for k in KEYS], axis=1)
            first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
            ids, passengers, fares = (batch[c].to_numpy(zero_copy_only=False) for c in ("sample_id", "passengers", "fare_cents"))
            passengers = passengers.astype(np.float64)
            paid_cents = passengers * fares
            cents, n = np.empty((2, len(first), draws + 1))
            cents[:, 0], n[:, 0] = np.add.reduceat(paid_cents, first), np.add.reduceat(passengers, first)
            for at in range(1, draws + 1, DRAWS_AT_ONCE):
                some = slice(at, min(at + DRAWS_AT_ONCE, draws + 1))
                times = poisson(ids, np.arange(some.start, some.stop))
                cents[:, some] = np.add.reduceat(times * paid_cents, first, axis=1).T
                n[:, some] = np.add.reduceat(times * passengers, first, axis=1).T
            yield keys[first], np.diff(first, append=len(keys)), cents, n


def record(keys: np.ndarray, samples: np.ndarray, cents: np.ndarray, n: np.ndarray, tail: float | None) -> pa.RecordBatch:
    """Groups with their margins, or without ``tail`` with the sums that these follow from."""
    empty = pa.nulls(len(keys), pa.float64())
    lower, upper = margins(cents[:, 1:], n[:, 1:], tail) if tail else (empty, empty)
    kinds = (pa.int32(), *[pa.int64()] * 3)
    return pa.record_batch({
        **{k: pa.array(keys[:, i], kind) for i, (k, kind) in enumerate(zip(KEYS, kinds, strict=True))},
        "samples": pa.array(samples, pa.int64()), "mean_fare": pa.array(cents[:, 0] / n[:, 0]), "lower": pa.array(lower), "upper": pa.array(upper),
        "cents": pa.array([None if tail else c for c in cents], pa.list_(pa.float64())),
        "n": pa.array([None if tail else c for c in n], pa.list_(pa.float64())),
    })


def joined(pieces: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """The same groups, each whole: the last one of a piece may go on in the next."""
    left = None
    for piece in pieces:
        if left:
            same = (left[0][0] == piece[0][0]).all()
            if same:
                for own, before in zip(piece[1:], left[1:], strict=True):
                    own[0] += before[0]
            else:
                piece = tuple(np.concatenate(both) for both in zip(left, piece, strict=True))
        if len(piece[0]) > 1:
            yield tuple(part[:-1] for part in piece)
        left = tuple(part[-1:] for part in piece)
    if left:
        yield left


def fare_margins(survey: DataFrame, draws: int = DRAWS, tail: float = 0.025) -> DataFrame:
    """Per year, carrier and route: samples, mean_fare, and the margins lower and upper, in cents.

    Only samples with a fare and passengers count. A group with one fare has no margin: all three
    are equal. Samples are dealt out in the order of their groups, so a group of any size is
    shared by several tasks. Of the groups at its ends, a task passes on the sums.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for at, groups in enumerate(joined(sum_draws(batches, draws))):
            if held:
                yield record(*held, tail)
            start = 0 if at else 1
            if not at:
                yield record(*[part[:1] for part in groups], None)
            held = tuple(part[start:] for part in groups) if len(groups[0]) > start else None
        if held:
            yield record(*[part[:-1] for part in held], tail)
            yield record(*[part[-1:] for part in held], None)

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                for i in range(batch.num_rows):
                    keys = np.array([[batch[k][i].as_py() for k in KEYS]], np.int64)
                    yield keys, np.array([batch["samples"][i].as_py()]), *[batch[c][i].values.to_numpy(zero_copy_only=False)[None].copy() for c in ("cents", "n")]

        for groups in joined(pieces()):
            yield record(*groups, tail).select(columns)

    columns = [*KEYS, "samples", "mean_fare", "lower", "upper"]
    order = [*KEYS, "sample_id"]
    samples = paid(survey).select(*order, "fare_cents", "passengers").repartitionByRange(*order).sortWithinPartitions(*order)
    sums = materialize(samples.mapInArrow(summed, f"{MARGINS}, cents array<double>, n array<double>"), "fare-draws")
    ends = sums.where("cents is not null").repartition(*KEYS).sortWithinPartitions(*KEYS).mapInArrow(finished, MARGINS)
    return sums.where("cents is null").select(*columns).unionByName(ends)
