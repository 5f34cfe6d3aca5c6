"""Near copies among embeddings, by spherical k-means cells and blocked cosine products.

Vectors are compared within the cells of a clustering. Of two linked vectors on both sides of a
border, one is at most half their distance away from it. Vectors so near to a border also visit
the cell behind it, so few links are lost there. Equal vectors are compared once and count with
their number, and large cells are compared in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromarket.llm.groups import connected
from aeromarket.sources.storage import materialize

#: Cells are fitted on about SAMPLE vectors and hold about CELL_ROWS each, up to MOST_CELLS of them.
SAMPLE, CELL_ROWS, MOST_CELLS, PASSES = 20_000, 2_000, 1_024, 8
#: Vectors of a cell that one task compares with as many others.
BLOCK_ROWS = 2_048
#: How far apart linked vectors may lie across a border, in standard deviations of a random direction.
REACH = 5.0


def unit_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length 1 in double precision, and which rows have one.

    Null and zero vectors, and those with a null or non-finite component, have none, nor do
    vectors whose number of dimensions isn't the most common one.
    """
    lists = column.to_pylist() if column.null_count or column.flatten().null_count else None
    lengths = np.array([len(v or ()) for v in lists]) if lists else np.diff(column.offsets.to_numpy())
    width = np.bincount(lengths).argmax() if len(lengths) else 0
    if width == 0 and lengths.any():
        width = np.bincount(lengths[lengths > 0]).argmax()
    rows = np.zeros((len(column), width))
    if lists is None and (lengths == width).all():
        rows[:] = column.flatten().to_numpy(zero_copy_only=False).reshape(rows.shape)
    else:
        for i, v in enumerate(lists or column.to_pylist()):
            if v is not None and len(v) == width:
                rows[i] = np.array([math.nan if x is None else x for x in v], np.float64)
    largest = np.abs(rows).max(axis=1, initial=0.0)
    valid = np.isfinite(largest) & (largest > 0)
    rows[valid] /= largest[valid, None]
    rows[valid] /= np.linalg.norm(rows[valid], axis=1, keepdims=True)
    return rows, valid


def distinct_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with copy (null if they link with nothing), and one unit vector for each copy.

    ``copy`` is a hash of label and vector; the second table has label, copy, vec_id (the
    smallest), n (rows) and unit.
    """

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, valid = unit_rows(batch["embedding"])
            ids, labels = batch["vec_id"].to_pylist(), batch["label"].to_pylist()
            content = [r.tobytes() if ok and i is not None and label is not None else None for r, ok, i, label in zip(rows, valid, ids, labels, strict=True)]
            copies = [None if c is None else xxhash.xxh3_64_intdigest(c, seed=hash(label) & 0xFFFFFFFF) - (1 << 63) for c, label in zip(content, labels, strict=True)]
            yield pa.record_batch({"vec_id": batch["vec_id"], "label": batch["label"], "copy": pa.array(copies, pa.int64()), "unit": pa.array(content, pa.binary())})

    chosen = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("embedding").cast("array<double>"))
    rows = materialize(chosen.mapInArrow(normalise, "vec_id bigint, label bigint, copy bigint, unit binary"), "unit-vectors")
    merged = rows.where("copy is not null").groupBy("label", "copy").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("n"), F.any_value("unit").alias("unit"))
    return rows.drop("unit"), materialize(merged, "distinct-vectors")


def freedom(offsets: np.ndarray) -> float:
    """In how many directions vectors vary: their dimensions if all vary alike, fewer if some hardly do."""
    products = offsets.T @ offsets
    return float(np.trace(products) ** 2 / max(1e-300, (products**2).sum()))


def fit_cells(distinct: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Centres of a spherical k-means on a sample drawn by hash, and the freedom of the vectors around them."""
    total = distinct.count()
    drawn = distinct.where(F.pmod(F.xxhash64("copy"), F.lit(1 << 30)) < F.lit(int(min(1.0, sample / max(1, total)) * (1 << 30))))
    rows = [np.frombuffer(r[0]) for r in drawn.orderBy("copy").select("unit").collect()]
    if not rows:
        return np.zeros((1, 0)), 1.0
    width = np.bincount([len(r) for r in rows]).argmax()
    points = np.stack([r for r in rows if len(r) == width])
    k = min(MOST_CELLS, len(points), max(1, total // CELL_ROWS))
    centres = points[np.linspace(0, len(points) - 1, k).astype(int)]
    for _ in range(PASSES):
        home = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, points)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centres)
    return centres, freedom(points - centres[(points @ centres.T).argmax(axis=1)])


def visited(points: np.ndarray, centres: np.ndarray, cosine: float, directions: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and all cells that it visits: of two linked vectors at least one visits the other's cell.

    A link leads over a border if it makes up for both vectors' differences between the two
    centres' cosines, so the smaller difference is at most half of what the link changes. How much
    that is depends on its length, the distance of the centres and the number of ``directions`` in
    which vectors vary.
    """
    near = points @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    half = math.sqrt((1 - cosine) / 2)  # of the distance between vectors at the least cosine
    reach = half * apart[home] * min(1.0, REACH / math.sqrt(max(1.0, directions)))
    return home, near.max(axis=1, keepdims=True) - near <= reach


def links_between(a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have at least the cosine."""
    return a @ b.T >= cosine


def meetings(own: np.ndarray, block: np.ndarray, low: int, high: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Which rows of two blocks of a cell to compare with which; the first ones are the cell's ``own``.

    Two visitors aren't compared: they meet in the cell of one of them if they can be linked.
    """
    here, guests = np.flatnonzero(own & (block == low)), np.flatnonzero(~own & (block == low))
    if low == high:
        return [(here, here), (here, guests)]
    others, their_guests = np.flatnonzero(own & (block == high)), np.flatnonzero(~own & (block == high))
    return [(here, others), (here, their_guests), (others, guests)]


def linked_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Per vector: vec_id, n_links, component_id and kept.

    Vectors link if their labels are equal and their cosine is at least ``cosine``. n_links is
    the number of others linked directly, component_id the smallest vec_id that links lead to,
    and the vector with that id is kept. Vectors that are null or zero or hold null or non-finite
    components, and rows without a label, link with nothing. A row without a vec_id doesn't
    either, has no component and is kept. Rows that repeat a vec_id are vectors of their own.
    """
    rows, distinct = distinct_vectors(vectors)
    centres, directions = fit_cells(distinct)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            points = [np.frombuffer(v) for v in batch["unit"].to_pylist()]
            fits = np.array([len(p) == centres.shape[1] for p in points])
            home, near = np.zeros(len(points), np.int64), np.zeros((len(points), len(centres)), bool)
            if fits.any():
                home[fits], near[fits] = visited(np.stack([p for p, ok in zip(points, fits, strict=True) if ok]), centres, cosine, directions)
            near[np.arange(len(points)), home] = True
            row, cell = np.nonzero(near)
            taken = batch.take(pa.array(row))
            yield pa.record_batch({
                **{c: taken[c] for c in ("label", "vec_id", "n", "unit")}, "cell": pa.array(cell.astype(np.int32)), "home": pa.array(home[row].astype(np.int32)),
                "visits": pa.array([np.packbits(near[r]).tobytes() for r in row], pa.binary()),
            })

    schema = "label bigint, vec_id bigint, n bigint, unit binary, cell int, home int, visits binary"
    placed = materialize(distinct.select("label", "vec_id", "n", "unit").mapInArrow(place, schema), "placed-vectors")
    blocks = placed.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    own = placed.join(blocks, ["label", "cell"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(table: pa.Table) -> pa.Table:
        ids, times, home, block = (table[c].to_numpy() for c in ("vec_id", "n", "home", "block"))
        cell, low, high = table["cell"][0].as_py(), table["low"][0].as_py(), table["high"][0].as_py()
        units = [np.frombuffer(v) for v in table["unit"].to_pylist()]
        width = max(map(len, units))
        points = np.stack([u if len(u) == width else np.zeros(width) for u in units])
        visits = np.unpackbits(np.stack([np.frombuffer(v, np.uint8) for v in table["visits"].to_pylist()]), axis=1)
        found = np.zeros(len(ids), np.int64)
        links = []
        for a, b in meetings(home == cell, block, low, high):
            linked = links_between(points[a], points[b], cosine)
            if a is b:
                np.fill_diagonal(linked, False)
            # Vectors of two cells that visit each other are compared in the lower one only.
            linked &= (home[b] >= cell) | (visits[a][:, home[b]] == 0)
            found[a] += linked @ times[b]
            if a is not b:
                found[b] += linked.T @ times[a]
            links.append((a, b, linked))
        group = np.arange(len(ids))  # smallest row that links within this block lead to
        order = np.argsort(ids, kind="stable")
        rank = np.empty(len(ids), np.int64)
        rank[order] = group
        while True:
            reached = rank.copy()
            for a, b, linked in links:
                for i in np.flatnonzero(linked.any(axis=1)):
                    ends = np.append(b[linked[i]], a[i])
                    reached[ends] = reached[ends].min()
            if (reached == rank).all():
                break
            rank = reached
        some = np.flatnonzero(found > 0)
        return pa.table({"vec_id": ids[some], "n_links": found[some], "joined": ids[order][rank[some]]})

    met = met.select("label", "cell", "low", "high", "vec_id", "n", "home", "block", "unit", "visits")
    found = materialize(met.groupBy("label", "cell", "low", "high").applyInArrow(compare, "vec_id bigint, n_links bigint, joined bigint"), "vector-links")
    groups = connected(found.select(F.col("vec_id").alias("a"), F.col("joined").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    named = (
        distinct.select("label", "copy", "vec_id", "n").join(counts, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("label", "copy", (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("group", "vec_id").alias("component_id"))
    )
    return (
        rows.join(named, ["label", "copy"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embeddings with equal labels."""
    return linked_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
