"""Quarters in which a route's traffic moved to a lastingly different level.

A route's series is cut into stretches of about equal traffic. Each further cut must explain more
than it costs: the division of least squared deviations plus a price for every cut is found by
dynamic programming, for many routes at a time. A series is never longer than the time that the
market table spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromarket.operators.fares import AIRPORT_ROUTE

#: Divisions whose costs differ by less are equally good.
EQUAL = 1e-9
SHIFTS = "origin_airport_id bigint, dest_airport_id bigint, year int, quarter int, mean_before double, mean_after double"


def first_cuts(values: np.ndarray, price: float) -> np.ndarray:
    """For each row of series of one length, and each place: where the stretch that begins there ends, in the best division.

    Of equally good divisions the one with fewest cuts counts, then the one with the earliest.
    """
    rows, n = values.shape
    level = np.log1p(values)
    level = level - level.mean(axis=1, keepdims=True)
    sums, squares = (np.concatenate([np.zeros((rows, 1)), np.cumsum(v, axis=1)], axis=1) for v in (level, level**2))
    cost, cuts, end = np.zeros((rows, n + 1)), np.zeros((rows, n + 1), int), np.full((rows, n), n)
    for start in range(n - 1, -1, -1):
        best, fewest = np.full(rows, np.inf), np.zeros(rows, int)
        for stop in range(start + 1, n + 1):
            spread = squares[:, stop] - squares[:, start] - (sums[:, stop] - sums[:, start]) ** 2 / (stop - start)
            further = stop < n
            total, number = spread + cost[:, stop] + price * further, cuts[:, stop] + further
            better = (total < best - EQUAL) | ((total < best + EQUAL) & (number < fewest))
            best, fewest = np.where(better, total, best), np.where(better, number, fewest)
            end[better, start] = stop
        cost[:, start], cuts[:, start] = best, fewest
    return end


def level_shifts(scheduled: DataFrame, price: float = 2.0) -> DataFrame:
    """One row per route and shift: the first quarter of the new level, and the mean passengers before and after.

    The means are those of the stretch that ends and the one that begins. A series runs from the
    route's first to its last quarter with a line; quarters without passengers, and with a
    negative sum, count as 0. Deviations are those of ln(1 + passengers), so that a route of any
    size shifts by proportion.
    """
    lines = scheduled.where(F.col("month").between(1, 12))
    at = (F.col("year") * 4 + F.floor((F.col("month") + 2) / 3) - 1).cast("int").alias("at")
    quarters = lines.groupBy(*AIRPORT_ROUTE, at).agg(F.greatest(F.coalesce(F.sum("passengers"), F.lit(0)), F.lit(0)).alias("v"))
    series = quarters.groupBy(*AIRPORT_ROUTE).agg(F.sort_array(F.collect_list(F.struct("at", "v"))).alias("series"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            origins, dests, series = (batch[c].to_pylist() for c in (*AIRPORT_ROUTE, "series"))
            by_length: dict[int, list[int]] = {}
            for i, quarters in enumerate(series):
                by_length.setdefault(quarters[-1]["at"] - quarters[0]["at"] + 1, []).append(i)
            out = []
            for n, some in by_length.items():
                values = np.zeros((len(some), n))
                for row, i in enumerate(some):
                    for q in series[i]:
                        values[row, q["at"] - series[i][0]["at"]] = q["v"]
                ends = first_cuts(values, price)
                for row, i in enumerate(some):
                    start, stop = 0, ends[row, 0]
                    while stop < n:
                        after = ends[row, stop]
                        year, quarter = divmod(series[i][0]["at"] + int(stop), 4)
                        out.append((origins[i], dests[i], year, quarter + 1, values[row, start:stop].mean(), values[row, stop:after].mean()))
                        start, stop = stop, after
            columns = list(zip(*out, strict=True)) or [()] * 6
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.float64())
            names = (*AIRPORT_ROUTE, "year", "quarter", "mean_before", "mean_after")
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=list(names))

    return series.mapInArrow(cut, SHIFTS)
