"""Ranked search, quality and conversation tries against plain versions on rows built here."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from aeromarket.llm import search
from aeromarket.llm.conversation_trie import prefix_trie
from aeromarket.llm.quality import SIZE, Moments, features, fit, good_share, score_quality
from aeromarket.llm.search import rank_documents
from tests.llm.conftest import SCHEMA, sentence

ITEMS = "item_id bigint, text string"
TURNS = "conv_id bigint, turn bigint, role string, text string"
LABELS = "doc_id bigint, quality int, toxic int"


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked(texts: dict[int, str | None], item: str | None, most: int) -> list[tuple[int, int]]:
    counts = {i: c for i, t in texts.items() if (c := Counter(terms(t)))}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    scores = {}
    for i, c in counts.items():
        norm = 75 + 25 * sum(c.values()) * n // total
        weigh = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(w in o for o in counts.values()) + 1)))
        scores[i] = sum(weigh(w) * (10**9 * c[w] // (1000 * c[w] + 12 * norm)) for w in terms(item) if w in c)
    return sorted(((s, i) for i, s in scores.items() if s > 0), key=lambda x: (-x[0], x[1]))[:most]


def test_ranks_equal_a_search_of_every_document(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(search, "MOST_DOCS", 50)  # several indexes for each task
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 3)
    rng = random.Random(3)
    texts = dict(enumerate([*odd_texts, *[sentence(rng, rng.randint(1, 60)) for _ in range(300)], *["same words here"] * 9]))
    items = {1: texts[60], 2: "the OF and the", 3: None, 4: "", 5: "same same words", 6: "nowhere-to-be-found", 7: texts[5], 8: sentence(rng, 90)}
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], SCHEMA)
    found = defaultdict(list)
    queries = spark.createDataFrame([*items.items(), (2, items[2])], ITEMS)
    for r in sorted(rank_documents(docs, queries, 7).collect(), key=lambda r: r.rank):
        found[r.item_id].append((r.score, r.doc_id))
        assert r.rank == len(found[r.item_id])
    assert dict(found) == {i: best for i, t in items.items() if (best := ranked(texts, t, 7))}


def test_search_of_odd_and_empty_tables(spark, odd_docs, no_docs):
    queries = spark.createDataFrame([(None, "word"), (None, "a b")], ITEMS)
    assert {r.item_id for r in rank_documents(odd_docs, queries).collect()} == {None}
    assert rank_documents(no_docs, queries).count() == 0
    assert rank_documents(odd_docs, queries.limit(0)).count() == 0


def plain_trie(sequences: dict[int, tuple]) -> set[tuple]:
    members, children, below = defaultdict(list), defaultdict(list), {}
    for c, turns in sequences.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for s in sorted(members, key=len, reverse=True):
        if s:
            children[s[:-1]].append(s)
        words = len(re.findall(r"[^\x20\x09-\x0D]+", s[-1][1])) if s else 0
        leaves = sum(below[c][0] for c in children[s]) or 1
        below[s] = leaves, (len(members[s]) - 1) * words + sum(below[c][1] for c in children[s])
    ended = {s: ",".join(str(c) for c in sorted(m) if len(sequences[c]) == len(s)) for s, m in members.items()}
    return {
        (min(m), len(s), min(members[s[:-1]]) if s else None, len(m), len(children[s]), *below[s], hashlib.sha256(ended[s].encode()).hexdigest())
        for s, m in members.items()
    }


@pytest.mark.parametrize("most", [16, 1 << 14])
def test_nodes_of_a_trie(spark, most):
    rng = random.Random(5)
    said = [("user", "hello there"), ("user", ""), ("assistant", "yes, of\x0bcourse"), ("", "é"), ("user", "x" * 5000)]  # made-up chat turns
    sequences = {c: tuple(rng.choices(said, weights=(9, 1, 2, 1, 1), k=rng.choice((1, 2, 2, 3, 6)))) for c in range(400)}
    sequences |= {c: (said[0],) * 3 for c in range(400, 500)}  # copies
    sequences |= {500: (said[0],) * 300, 501: (said[0],) * 299 + (said[3],), 502: ()}
    rows = [(c, t or None, role or None, text or None) for c, turns in sequences.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "of nobody")], TURNS)
    nodes = prefix_trie(turns, spark.createDataFrame([(502,), (None,)], "conv_id bigint"), most).collect()
    assert len(nodes) == len(set(nodes)) and {tuple(n) for n in nodes} == plain_trie(sequences)


def test_no_conversations_have_no_trie(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def bad(rng: random.Random, text: str) -> str:
    """The text as shouting, as one word over and over, or strewn with signs."""
    return rng.choice((text.upper(), " ".join(text.split()[:1] * 60), re.sub(" ", "### ", text)))


def test_quality_of_held_out_texts(spark, no_docs):
    rng = random.Random(6)
    good = {i: rng.random() < 0.8 for i in range(1500)}
    texts = {i: t if good[i] else bad(rng, t) for i in good for t in [sentence(rng, rng.randint(20, 90))]}
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()] + [(None, None, None, None, None)] * 2, SCHEMA)
    labels = spark.createDataFrame([(i, int(g), None) for i, g in good.items() if i % 2] + [(1, None, None), (None, 1, 1)], LABELS)
    found = score_quality(docs, labels).collect()
    assert len(found) == 1502
    held = [r for r in found if r.held_out and r.doc_id is not None]
    assert len(held) > 400 and np.mean([r.predicted == good[r.doc_id] for r in held]) > 0.97
    only_good = labels.where("quality = 1")  # bad examples aren't needed
    assert {(r.doc_id, r.score) for r in score_quality(docs, only_good).collect()} == {(r.doc_id, r.score) for r in found}
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.0}
    assert score_quality(no_docs, labels).count() == 0


def test_risk_on_bad_texts_stays_above_zero(odd_texts):
    import pyarrow as pa

    rng = random.Random(8)
    rows = features(pa.array([t or "" for t in odd_texts] + [sentence(rng, 30) for _ in range(40)], pa.string()))
    assert rows.shape[1] == SIZE and rows.min() >= 0
    every, few = (Moments(len(r), r.T @ r / len(r)) for r in (rows, rows[-5:]))
    share = good_share(few, every)
    weights = fit(few, every, share)
    on_bad = every.risk(weights, -1)[0] - share * few.risk(weights, -1)[0]
    assert 0 < share <= 1 and on_bad > -1e-3
