"""The trie of conversations that begin with the same turns, and what sharing them saves.

Conversations are sorted by their turns, so that the members of every node stand side by side
and no first turn, however common, has to fit into one task. A task peels its conversations from
the deepest turn up: at each depth, conversations that end there join the nodes that are left
from below, nodes that agree up to there become one, and the last turn is stripped. Nodes on
the path of a batch's first or last conversation may have members elsewhere. Their parts go, as
one row for each path, into the next round, which peels them in the same way. A round leaves two
rows of each batch, so few rounds are needed whatever the number and length of conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromarket.operators.joins import checked_broadcast
from aeromarket.sources.storage import materialize

#: Conversations, and turns, that a task peels at a time.
ROWS, TURNS = 1 << 14, 1 << 20
DIGEST = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()

COUNTS = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = ", ".join(f"{c} bigint" for c in ("conv_id", "depth", "parent_conv_id", *COUNTS[1:])) + ", ends_sha256 string, node binary, parent binary"
PATH = "path array<binary>, words array<bigint>, depths array<bigint>, parts array<array<bigint>>, ends array<string>"
EXACT = pa.int64()


def fold_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each conversation: conv_id, path (a digest of each turn) and words of each turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        "turn",
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"),
    )
    folded = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"))
        folded = folded.unionByName(ids.distinct(), allowMissingColumns=True)
    folded = folded.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return folded.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.words").alias("words"))


def paths(batch: pa.RecordBatch) -> list[bytes]:
    """The digests of each row's path in one string."""
    column = batch["path"]
    joined = b"".join(column.flatten().to_pylist())
    ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False)) * DIGEST
    return [joined[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]


def join_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations of equal turns that follow each other become one row with a list of their ids."""
    for batch in batches:
        own, ids = paths(batch), batch["conv_id"].to_pylist()
        starts = [i for i in range(len(own)) if not i or own[i] != own[i - 1]]
        runs = [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
        yield pa.record_batch({
            "conv_id": pa.array([r[0] for r in runs], EXACT), "path": batch["path"].take(pa.array(starts, EXACT)),
            "words": batch["words"].take(pa.array(starts, EXACT)), "n": pa.array([len(r) for r in runs], EXACT),
            "ids": pa.array([",".join(map(str, r)) for r in runs], pa.string()),
        })


class Peeled:
    """Paths, sorted, with parts of nodes on them; ``add`` them, then ``peel``."""

    def __init__(self, most: int) -> None:
        self.most = most
        self.paths: list[bytes] = []
        self.words: list[list[int]] = []
        self.parts: list[tuple[int, ...]] = []  # row, depth, COUNTS
        self.ends: list[str | None] = []
        self.turns = 0

    def add(self, path: bytes, words: list[int], parts: Iterable[tuple[int, ...]], ends: Iterable[str | None]) -> None:
        self.parts += [(len(self.paths), *p) for p in parts]
        self.ends += ends
        self.paths.append(path)
        self.words.append(words)
        self.turns += len(words)

    def full(self) -> bool:
        return len(self.paths) >= self.most or self.turns >= TURNS

    def keys(self, row: int) -> list[bytes]:
        """Names of the nodes on a path, by depth."""
        name, found = xxhash.xxh3_128(), []
        for at in range(0, len(self.paths[row]) + 1, DIGEST):
            found.append(name.digest())
            name.update(self.paths[row][at : at + DIGEST])
        return found

    def shared(self, sizes: np.ndarray) -> np.ndarray:
        """How many turns each path has in common with the next one."""
        turns = np.frombuffer(b"".join(self.paths), np.uint64).reshape(-1, 2)
        starts, least = np.cumsum(sizes) - sizes, np.minimum(sizes[1:], sizes[:-1])
        row = np.repeat(np.arange(len(least)), least)
        at = np.arange(len(row)) - np.repeat(np.cumsum(least) - least, least)
        differ = np.flatnonzero((turns[starts[row] + at] != turns[starts[row + 1] + at]).any(axis=1))
        rows, first = np.unique(row[differ], return_index=True)
        least[rows] = at[differ[first]]
        return least

    def peel(self, whole: bool, named: bool) -> Iterator[pa.RecordBatch]:
        """All nodes, and for the paths that others may share (none if ``whole``) their parts.

        Nodes have a name if ``named``, and the name of their parent if it isn't among them.
        """
        if not self.paths:
            return
        sizes = np.array([len(w) for w in self.words], np.int64)
        starts, words = np.cumsum(sizes) - sizes, np.array([n for w in self.words for n in w], np.int64)
        alike = self.shared(sizes)
        last = len(sizes) - 1
        with_first = np.minimum.accumulate(np.append(sizes[0], alike))
        with_last = np.minimum.accumulate(np.append(alike, sizes[last])[::-1])[::-1]
        parts = np.array(self.parts, np.int64)
        order = np.lexsort((parts[:, 0], -parts[:, 1]))
        parts, bounds = parts[order], np.searchsorted(-parts[order, 1], -np.arange(-1, sizes.max() + 1))
        keys = {row: self.keys(row) for row in (range(len(sizes)) if named else {0, last})}
        edges: dict[int, list[tuple[list[int], str | None]]] = {0: [], last: []}
        below = np.zeros((0, 2 + len(COUNTS)), np.int64)
        below_ends: list[str] = []
        for depth in range(int(sizes.max()), -1, -1):
            ended = np.arange(bounds[depth + 1], bounds[depth])
            rows = np.concatenate([below[:, 0], parts[ended, 0]])
            place = np.argsort(rows, kind="stable")
            rows = rows[place]
            if len(rows) > 1:
                near = np.minimum.reduceat(np.append(alike, 0), rows)[:-1]
                first = np.append(True, (rows[1:] != rows[:-1]) & (near < depth))
            else:
                first = np.ones(len(rows), bool)
            at = np.flatnonzero(first)
            counts = np.concatenate([below[:, 2:], parts[ended, 2:]])
            counts[: len(below), 2] = 1  # to its parent, a node is one child
            counts = counts[place]
            merged = np.stack([f.reduceat(counts[:, i], at) for i, f in enumerate((np.minimum, *[np.add] * 4))], axis=1) if len(at) else counts
            known = np.full(len(rows), -1)
            known[len(below) :] = np.where([self.ends[order[e]] is not None for e in ended], ended, -1)
            known = np.maximum.reduceat(known[place], at) if len(at) else known
            ends = [self.ends[order[e]] if e >= 0 else None for e in known]
            rows = rows[at]
            open_first, open_last = (np.zeros(len(at), bool) if whole else w[rows] >= depth for w in (with_first, with_last))
            is_open = open_first | open_last
            if len(below):
                group = np.empty(len(place), np.int64)
                group[place] = np.cumsum(first) - 1
                group = group[: len(below)]
                away = is_open[group]
                names = [keys[0 if open_first[g] else last][depth] if a else None for g, a in zip(group, away, strict=True)]
                yield self._nodes(below, depth + 1, below_ends, keys if named else None, pa.array(merged[group, 0], mask=away), names)
            for i in np.flatnonzero(is_open):
                edges[0 if open_first[i] else last].append(([depth, *merged[i].tolist()], ends[i]))
            done = ~is_open
            merged[:, 3] = np.where(merged[:, 2] == 0, 1, merged[:, 3])
            if depth:
                merged[:, 4] += (merged[:, 1] - 1) * words[starts[rows] + depth - 1]
            below = np.column_stack([rows, np.zeros(len(rows), np.int64), merged])[done]
            below_ends = [e or NO_ENDS for e, d in zip(ends, done, strict=True) if d]
        if len(below):
            yield self._nodes(below, 0, below_ends, keys if named else None, pa.nulls(len(below), EXACT), [None] * len(below))
        found = [(row, some) for row, some in edges.items() if some]
        digests = [[self.paths[r][i : i + DIGEST] for i in range(0, len(self.paths[r]), DIGEST)] for r, _ in found]
        yield _batch({
            "path": pa.array(digests, pa.list_(pa.binary())), "words": pa.array([self.words[r] for r, _ in found], pa.list_(EXACT)),
            "depths": pa.array([[p[0] for p, _ in some] for _, some in found], pa.list_(EXACT)),
            "parts": pa.array([[p[1:] for p, _ in some] for _, some in found], pa.list_(pa.list_(EXACT))),
            "ends": pa.array([[e for _, e in some] for _, some in found], pa.list_(pa.string())),
        }, len(found))

    def _nodes(self, nodes: np.ndarray, depth: int, ends: list[str], keys: dict | None, parents: pa.Array, names: list) -> pa.RecordBatch:
        return _batch({
            **{c: pa.array(nodes[:, 2 + i]) for i, c in enumerate(COUNTS)}, "depth": pa.array(np.full(len(nodes), depth)), "parent_conv_id": parents,
            "ends_sha256": pa.array(ends, pa.string()), "parent": pa.array(names, pa.binary()),
            "node": pa.array([keys[r][depth] if keys else None for r in nodes[:, 0]], pa.binary()),
        }, len(nodes))


FIELDS = {
    **{c: EXACT for c in ("conv_id", "depth", "parent_conv_id", *COUNTS[1:])}, "ends_sha256": pa.string(), "node": pa.binary(), "parent": pa.binary(),
    "path": pa.list_(pa.binary()), "words": pa.list_(EXACT), "depths": pa.list_(EXACT), "parts": pa.list_(pa.list_(EXACT)), "ends": pa.list_(pa.string()),
}


def _batch(columns: dict[str, pa.Array], n: int) -> pa.RecordBatch:
    """The columns that there are, and nulls for the others."""
    return pa.record_batch({name: columns.get(name, pa.nulls(n, kind)) for name, kind in FIELDS.items()})


def peel_conversations(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted conversations. Rows of equal turns follow each other, ordered by their ids."""
    peeled, now = Peeled(most), None
    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("words", "conv_id", "n", "ids"))
        for path, words, conv_id, n, ids in zip(paths(batch), *columns, strict=True):
            if now and now[0] == path:
                now[4].update(f",{ids}".encode())
                now = (*now[:3], now[3] + n, now[4])
                continue
            if now:
                peeled.add(now[0], now[1], [(len(now[1]), now[2], now[3], 0, 0, 0)], [now[4].hexdigest()])
            now = (path, words, conv_id, n, hashlib.sha256(ids.encode()))
            if peeled.full():
                yield from peeled.peel(whole=False, named=False)
                peeled = Peeled(most)
    if now:
        peeled.add(now[0], now[1], [(len(now[1]), now[2], now[3], 0, 0, 0)], [now[4].hexdigest()])
    yield from peeled.peel(whole=False, named=False)


def peel_paths(batches: Iterable[pa.RecordBatch], most: int, whole: bool) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted paths with parts of nodes; ``whole`` if the task has all there are."""
    peeled = Peeled(most)
    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("words", "depths", "parts", "ends"))
        for path, words, depths, parts, ends in zip(paths(batch), *columns, strict=True):
            if peeled.full() and not whole:
                yield from peeled.peel(whole=False, named=True)
                peeled = Peeled(most)
            peeled.add(path, words, [(d, *p) for d, p in zip(depths, parts, strict=True)], ends)
    yield from peeled.peel(whole, named=True)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = ROWS) -> DataFrame:
    """The nodes of the trie of all conversations.

    ``turns`` has conv_id, turn, role and text. Turns are in the order of ``turn``, null first;
    of equal numbers, their contents decide. A null role or text is an empty one; turns without
    a conv_id belong to no conversation. ``conversations`` may add ids (conv_id) of
    conversations without turns. A node is a sequence of turns that at least one conversation
    begins with; the root, of depth 0, is the empty sequence. Without conversations there is none.

    Per node: conv_id (smallest member) and depth; parent_conv_id; n_convs (members),
    n_children, n_leaves (childless nodes below it, or itself), saved_tokens (words that the
    nodes from here down spare, as each holds its last turn once and not once per member) and
    ends_sha256 (of the ids that end here, ascending, with commas between them). A task peels
    ``most`` conversations at a time.
    """
    folded = materialize(fold_turns(turns, conversations), "conversations")
    joined = folded.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(
        join_ids, "conv_id bigint, path array<binary>, words array<bigint>, n bigint, ids string"
    )
    joined = materialize(joined, "conversation-runs")
    found = joined.repartitionByRange("path").sortWithinPartitions("path", "conv_id").mapInArrow(lambda batches: peel_conversations(batches, most), f"{NODE}, {PATH}")
    levels = [materialize(found, "trie")]
    while left := (rest := levels[-1].where("path is not null").select("path", "words", "depths", "parts", "ends")).count():
        whole = left <= most
        placed = rest.coalesce(1) if whole else rest.repartitionByRange(-(-left // most), "path")
        found = placed.sortWithinPartitions("path").mapInArrow(lambda batches, whole=whole: peel_paths(batches, most, whole), f"{NODE}, {PATH}")
        levels.append(materialize(found, "trie"))
    nodes = levels[0].where("path is null")
    for level in levels[1:]:
        nodes = nodes.unionByName(level.where("path is null"))
    # Only nodes of later rounds are parents elsewhere: a path's length of them for each batch.
    above = nodes.where("node is not null").select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    out = ["conv_id", "depth", "parent_conv_id", *COUNTS[1:], "ends_sha256"]
    inside = nodes.where("parent is null").select(*out)
    across = nodes.where("parent is not null").join(checked_broadcast(above), "parent").withColumn("parent_conv_id", F.col("above"))
    return inside.unionByName(across.select(*out))
