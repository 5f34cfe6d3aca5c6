"""Near copies of texts and vectors, and benchmark passages, against comparing everything."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from aeromarket.llm import near_copies, near_vectors
from aeromarket.llm.contamination import find_passages
from aeromarket.llm.groups import connected
from tests.llm.conftest import SCHEMA, sentence


def smallest_reachable(nodes, links):
    """The smallest node that links lead to, for each node."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def shingle_set(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_groups_of_long_chains(spark):
    links = [(i, i + 1) for i in range(90)] + [(200, 201), (203, 201), (7, 7)]
    found = connected(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {r.node: r.group for r in found.collect()} == {**{i: 0 for i in range(91)}, 200: 200, 201: 200, 203: 200}


@pytest.mark.parametrize("block", [512, 4])
def test_near_copies_equal_comparing_all(spark, odd_texts, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", block)
    rng = random.Random(3)
    texts = list(odd_texts)
    for _ in range(4):
        base = sentence(rng, 60).split()
        for _ in range(12):  # copies at and around the least similarity
            copy = list(base)
            for at in rng.sample(range(60), rng.randint(0, 6)):
                copy[at] = f"w{rng.random()}"
            texts.append(" ".join(copy))
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[-1], (None, texts[-1], None, None, None)], SCHEMA)
    sets = {i: shingle_set(t, 2) for i, t in enumerate(texts)}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = smallest_reachable(sets, links)
    found = near_copies.near_copies(docs, size=2).collect()
    assert len(found) == len(texts) + 2
    named = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found}
    assert named.pop(None)[1:] == (None, True)
    assert named == {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_near_vectors_equal_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 40)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 16))
    vectors = [(base[i % 60] + rng.normal(size=16) * 0.3 * (i >= 60)).tolist() for i in range(400)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(400, None, 0), (401, [0.0] * 16, 0), (402, [math.nan] * 16, 0), (403, [None] * 16, 0), (404, vectors[0], None), (405, vectors[0], 0), (406, vectors[0], 0)]
    points = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and v and None not in v and any(v) and not math.isnan(v[0])}
    labels = {i: label for i, _, label in rows}
    links = [(a, b) for a, b in combinations(points, 2) if labels[a] == labels[b] and points[a] @ points[b] >= 0.93]
    label, count = smallest_reachable([r[0] for r in rows], links), Counter(i for pair in links for i in pair)
    found = near_vectors.linked_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"))
    result = {r.vec_id: tuple(r)[1:] for r in found.collect()}
    held = sum(r[0] for r in result.values()) / (2 * len(links))
    assert held >= 0.99
    assert all(label[r[1]] == label[i] and r[2] == (r[1] == i) for i, r in result.items())
    assert sum(r != (count[i], label[i], label[i] == i) for i, r in result.items()) <= 4
    assert near_vectors.linked_vectors(found.sparkSession.createDataFrame([], "vec_id bigint, embedding array<double>, label int")).count() == 0


def test_passages_equal_comparing_all_windows(spark, odd_texts):
    rng = random.Random(11)
    items = [sentence(rng, n) for n in (1, 4, 15, 18, 25, 40, 59)] + [None, "", "..."]
    texts = list(odd_texts)
    for item in items[2:7]:
        words = item.split()
        for change in (lambda w: w, lambda w: ["new", *w[1:]], lambda w: [*w[:-3], "new", *w[-2:]], lambda w: w[: len(w) // 2], lambda w: [x.upper() + "," for x in w]):
            texts.append(" ".join([sentence(rng, 20), *change(words), sentence(rng, 20)]))

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))

    def bag(words):
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))

    wanted = {}
    for j, item in enumerate(items):
        words, own = split(item), bag(split(item))
        for i, text in enumerate(texts):
            all_words = split(text)
            if not words or len(all_words) > 5000:
                continue
            alike = [sum((b & own).values()) / sum((b | own).values()) for b in (bag(all_words[k : k + len(words)]) for k in range(len(all_words) - len(words) + 1))]
            if alike and max(alike) >= 0.8:
                wanted[i, j] = (alike.index(max(alike)), round(max(alike), 9))
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = find_passages(docs, spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")).collect()
    short = {i for i, t in enumerate(texts) if len(split(t)) <= 5000}
    assert {(r.doc_id, r.item_id): (r.first_word, round(r.similarity, 9)) for r in found if r.doc_id in short} == wanted
    assert find_passages(docs, spark.createDataFrame([], "item_id bigint, text string")).count() == 0


def test_links_across_cells_of_vectors_with_few_directions(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 50)
    rng = np.random.default_rng(0)
    directions, points = rng.normal(size=(6, 768)), rng.normal(size=(1250, 6))
    vectors = np.vstack([points, points + 0.3 * rng.normal(size=points.shape)]) @ directions
    columns = {"vec_id": np.arange(len(vectors)), "embedding": pa.array(list(vectors)), "label": np.ones(len(vectors), np.int64)}
    found = sum(r.n_links for r in near_vectors.linked_vectors(spark.createDataFrame(pa.table(columns))).select("n_links").collect())
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93).sum() - len(unit)
    assert 0.99 * linked <= found <= linked + 2


def test_vectors_that_only_visit_a_cell_are_not_compared_there():
    own, block = np.arange(40) % 8 == 0, np.arange(40) % 3
    pairs = Counter()
    for low, high in ((0, 0), (0, 1), (0, 2), (1, 1), (1, 2), (2, 2)):
        for a, b in near_vectors.meetings(own, block, low, high):
            pairs.update({tuple(sorted((int(i), int(j)))) for i in a for j in b if i != j})
    assert pairs == {(i, j): 1 for i, j in combinations(range(40), 2) if own[i] or own[j]}


def test_one_of_two_linked_vectors_visits_the_cell_of_the_other():
    rng = np.random.default_rng(4)

    def unit(rows):
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    centres, points, turn = (unit(rng.normal(size=(n, 64))) for n in (100, 20_000, 20_000))
    turn = unit(turn - (turn * points).sum(axis=1, keepdims=True) * points)
    others = 0.93 * points + math.sqrt(1 - 0.93**2) * turn  # at the least cosine of a link
    (home, near), (their_home, their_near) = (near_vectors.visited(p, centres, 0.93, 64) for p in (points, others))
    rows = np.arange(len(points))
    assert (near[rows, their_home] | their_near[rows, home]).all() and (home != their_home).sum() > 1000
    assert near.sum(axis=1).mean() < 20
