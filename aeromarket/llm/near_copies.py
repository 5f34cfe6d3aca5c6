"""Near copies of documents, by MinHash signatures and a multi-index Hamming join.

A document is the set of its word pairs. Documents with the same set form one class. A class
has a signature of b-bit minimum hashes, cut into chunks. Two signatures that differ in fewer
than twice as many values as there are chunks have a chunk that differs in one value at most
(the pigeonhole principle), and so agree in one of the chunk's keys with a value left out.
Classes that share a key are candidates, and count as linked once their full sets confirm it.

Groups of copies can hold a large part of all documents, so candidates aren't listed in pairs.
First every class is compared with the nearest of those that stand for its keys. Classes that
this leaves apart are then compared with all others that keys lead to, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromarket.llm.groups import connected
from aeromarket.llm.text import SMALL_SLICE, SPACED, Split, hashes, mixed, shingles, sliced, words
from aeromarket.operators.joins import checked_broadcast
from aeromarket.sources.storage import materialize

#: Chunks of a signature, and values of 16 bits in each.
CHUNKS, VALUES = 9, 7
#: Signatures that differ in more values belong to sets far below any threshold from 0.7 on.
FARTHEST = 36
#: Rounds in which a class is compared with one other, and sets in a block for the comparison after.
ROUNDS, BLOCK_ROWS = 3, 512
FACTORS = (mixed(np.arange(1, CHUNKS * VALUES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(split: Split, size: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; fewer words than ``size`` are one."""
    tokens = hashes(split.words)[split.codes]
    return [
        np.unique(shingles(tokens[a:b], min(size, b - a))) if b > a else tokens[:0]
        for a, b in zip(split.bounds[:-1], split.bounds[1:], strict=True)
    ]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minimum hashes of sets that aren't empty, 16 bits of each, one row for each set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(values * f, starts).astype(np.uint16) for f in FACTORS], axis=1)


def chunk_keys(signature: np.ndarray) -> np.ndarray:
    """Hashes of each chunk with each of its values left out, one row for each signature."""
    chunks = signature.reshape(-1, CHUNKS, VALUES).astype(np.uint64)
    salt = np.arange(CHUNKS * VALUES, dtype=np.uint64).reshape(CHUNKS, VALUES)
    keys = np.empty(chunks.shape, np.uint64)
    for left_out in range(VALUES):
        total = np.broadcast_to(salt[:, left_out], chunks.shape[:2])
        for i in range(VALUES):
            if i != left_out:
                total = mixed(total * np.uint64(65599) + chunks[:, :, i] + np.uint64(1))
        keys[:, :, left_out] = total
    return keys.reshape(len(signature), CHUNKS * VALUES)


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """Per document: doc_id, n_shingles, class (a hash of its set, null if empty), signature."""

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, size=SMALL_SLICE):
            sets = shingle_sets(words(pc.ascii_lower(batch["text"]), SPACED), size)
            full = [s for s in sets if len(s)]
            rows = iter(signatures(full) if full else [])
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "class": pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets], pa.int64()),
                "signature": pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary()),
            })

    return docs.select("doc_id", "text").mapInArrow(sketches, "doc_id bigint, n_shingles bigint, class bigint, signature binary")


def shared_keys(classes: DataFrame) -> DataFrame:
    """Keys that several classes have: key, class."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = chunk_keys(np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(batch.num_rows, -1))
                owners = np.repeat(batch["class"].to_numpy(), found.shape[1])
                yield pa.record_batch({"key": pa.array(found.ravel().view(np.int64)), "class": pa.array(owners)})

    found = classes.select("class", "signature").mapInArrow(keys, "key bigint, class bigint")
    several = found.groupBy("key").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a != b").select("key")
    return materialize(found.join(several, "key"), "shared-keys")


def differing(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs a, b with distance, the number of values in which their signatures differ."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(batch.num_rows, CHUNKS * VALUES) for c in ("sa", "sb"))
            yield pa.record_batch({"a": batch["a"], "b": batch["b"], "distance": pa.array((a != b).sum(axis=1).astype(np.int32))})

    own = pairs.join(classes.select(F.col("class").alias("a"), F.col("signature").alias("sa")), "a")
    both = own.join(classes.select(F.col("class").alias("b"), F.col("signature").alias("sb")), "b")
    return both.select("a", "b", "sa", "sb").mapInArrow(compare, "a bigint, b bigint, distance int").where(F.col("distance") <= FARTHEST)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch["sa"], batch["sb"], strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    own = pairs.select("a", "b").join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("sa")), "a")
    both = own.join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("sb")), "b")
    return both.select("a", "b", "sa", "sb").mapInArrow(check, "a bigint, b bigint").distinct()


def full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """class and shingles (sorted 64-bit hashes) of the documents whose doc_id is in ``wanted``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, size=SMALL_SLICE):
            sets = shingle_sets(words(pc.ascii_lower(batch["text"]), SPACED), size)
            yield pa.record_batch({
                "class": pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets], pa.int64()),
                "shingles": pa.array([s.tobytes() for s in sets], pa.binary()),
            })

    chosen = docs.select("doc_id", "text").join(checked_broadcast(wanted), "doc_id", "left_semi")
    return materialize(chosen.mapInArrow(collect, "class bigint, shingles binary"), "shingle-sets")


def grouped(classes: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``classes`` with group, their own class if no link has given them another."""
    if groups is None:
        return classes.withColumn("group", F.col("class"))
    return classes.join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn("group", F.coalesce("group", "class"))


def nearest_members(keys: DataFrame, classes: DataFrame, turn: int) -> DataFrame:
    """For each class of ``keys`` the nearest of those that stand for a key: a, b.

    A key is stood for by one of its classes, another one each turn. Keys whose classes are in
    one group have nothing left to find.
    """
    order = F.struct(F.xxhash64("class", F.lit(turn)), "class", "group")
    by_key = keys.groupBy("key").agg(F.min(order).alias("one"), F.min("group").alias("low"), F.max("group").alias("high"))
    apart = by_key.where("low != high").select("key", F.col("one.class").alias("b"), F.col("one.group").alias("other"))
    pairs = keys.join(apart, "key").where("group != other").select(F.col("class").alias("a"), "b").distinct()
    return differing(pairs, classes).groupBy("a").agg(F.min(F.struct("distance", "b")).alias("near")).select("a", F.col("near.b").alias("b"))


def remaining_links(keys: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between classes that keys lead from one to the other but ``group`` still holds apart.

    Everything outside a cluster's largest group is compared with the whole cluster, in blocks
    of bounded size that yield links only.
    """
    groups = keys.groupBy("key").agg(F.min("group").alias("b"), F.max("group").alias("high")).where("b != high").drop("high")
    led = materialize(keys.join(groups, "key").select(F.col("group").alias("a"), "b").where("a != b").distinct(), "groups-apart")
    if led.isEmpty():
        return led
    clusters = connected(led).select(F.col("node").alias("group"), F.col("group").alias("cluster"))
    member = materialize(keys.select("class", "group").distinct().join(clusters, "group"), "clusters")
    sizes = member.groupBy("cluster", "group").agg(F.count(F.lit(1)).alias("n"))
    split = sizes.groupBy("cluster").agg(F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("main")).where("n > main.n")
    counts = {"all": F.col("n"), "rest": F.col("n") - F.col("main.n")}
    blocks = split.select("cluster", F.col("main.group").alias("main"), *(F.ceil(n / BLOCK_ROWS).cast("int").alias(c) for c, n in counts.items()))
    own = member.join(blocks, "cluster").withColumn("hash", F.xxhash64("class"))
    names = ["cluster", "class", "group"]
    own_row, own_col = (F.pmod("hash", F.col(c)).cast("int") for c in ("rest", "all"))
    every_row, every_col = (F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in ("rest", "all"))
    asked = own.where("group != main").select(*names, F.lit(True).alias("asks"), own_row.alias("row"), every_col.alias("col"))
    others = own.select(*names, F.lit(False).alias("asks"), every_row.alias("row"), own_col.alias("col"))

    def compare(table: pa.Table) -> pa.Table:
        asks = np.asarray(table["asks"].combine_chunks())
        names, groups = table["class"].to_numpy(), table["group"].to_numpy()
        members = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"].combine_chunks()]
        held = np.flatnonzero(~asks)
        found = []
        if len(held):
            lengths = np.array([len(members[i]) for i in held])
            values = np.concatenate([members[i] for i in held])
            order = np.argsort(values, kind="stable")
            values, owner = values[order], np.repeat(np.arange(len(held)), lengths)[order]
            for i in np.flatnonzero(asks):
                low, high = np.searchsorted(values, members[i]), np.searchsorted(values, members[i], side="right")
                n = high - low
                shared = np.bincount(owner[np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)], minlength=len(held))
                linked = held[(100 * shared >= percent * (lengths + len(members[i]) - shared)) & (groups[held] != groups[i])]
                # A link to one member of a group joins them all.
                found += [(names[i], names[linked[k]]) for k in np.unique(groups[linked], return_index=True)[1]]
        return pa.table({c: pa.array([pair[k] for pair in found], pa.int64()) for k, c in enumerate("ab")})

    rows = asked.unionByName(others).join(sets, "class")
    return rows.groupBy("cluster", "row", "col").applyInArrow(compare, "a bigint, b bigint")


def link_classes(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Groups of linked classes: node, group; classes that nothing links may be missing."""
    keys = shared_keys(classes)
    wanted = classes.join(keys.select("class").distinct(), "class", "left_semi").select("doc_id")
    sets = full_sets(docs, wanted, size)
    groups = None
    for turn in range(ROUNDS + 1):
        own = grouped(keys, groups)
        found = confirmed(nearest_members(own, classes, turn), sets, percent) if turn < ROUNDS else remaining_links(own, sets, percent)
        found = materialize(found, "confirmed-links")
        if groups is None:
            groups = connected(found)
        elif not found.isEmpty():  # groups stay as links to their smallest class
            groups = connected(groups.select(F.col("node").alias("a"), F.col("group").alias("b")).unionByName(found))
    return groups


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if the sets of their distinct shingles of ``size`` words share at least
    ``percent`` of their union. component_id is the smallest doc_id that links lead to, and
    the document with that id is kept. A null text or one without words has no shingles and is
    linked with nothing; a row without a doc_id isn't either, has no component and is kept. Rows
    that share a doc_id are each compared by their own text.
    """
    sketches = materialize(sketch(docs, size), "sketches")
    named = sketches.where("doc_id is not null and class is not null")
    classes = materialize(named.groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.any_value("signature").alias("signature")), "classes")
    groups = link_classes(docs, classes, size, percent)
    member = classes.select("class", "doc_id").join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn("group", F.coalesce("group", "class"))
    first = member.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    names = member.join(first, "group").select("class", "component_id")
    alone = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        sketches.join(names, "class", "left")
        .select("doc_id", "n_shingles", alone.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents by pairs of words."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), size=2)
