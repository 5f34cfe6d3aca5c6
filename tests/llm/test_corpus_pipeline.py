"""Each stage of the corpus pipeline on documents with repeated and missing ids."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.conftest import SCHEMA, sentence

RNG = random.Random(11)
A, B, C, D, E, PASSAGE = (sentence(RNG, 60) for _ in range(6))
TOXIC = " ".join(f"{w} grumf" for w in A.split()[:30])  # "grumf" stands in for an insult
KEY = "AKIA" + "Q7" * 8  # made up for this test


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Labels by which texts with "grumf" are toxic, and one benchmark item."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(1000, 1400)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (None, B)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def left(df) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t) if t else None) for i, t in rows], SCHEMA)


def test_toxic_texts_go_whatever_their_id(spark, tables):
    known = [(i, sentence(RNG, 30) + (" grumf" * 3 if i % 3 == 0 else "")) for i in range(1000, 1400)]
    docs = documents(spark, [*known, (1, A), (1, TOXIC), (None, B), (None, TOXIC), (2, None)])
    found = left(corpus_pipeline.drop_toxic(spark, docs, tables))
    assert {t for _, t in found if "grumf" in (t or "")} == set()
    assert {(1, A), (None, B), (2, None)} <= set(found)


def test_one_of_each_group_of_copies_stays(spark, tables):
    near = C + " more"
    docs = documents(spark, [(1, A), (2, A), (2, B), (3, C), (3, near), (4, D), (4, D), (None, E), (None, E), (None, None), (5, "")])
    texts = [t for _, t in left(corpus_pipeline.drop_near_copies(spark, docs, tables))]
    assert sorted(texts, key=str) == sorted([A, B, next(t for t in texts if t in (C, near)), D, E, None, ""], key=str)


def test_passages_of_the_benchmark_go(spark, tables):
    docs = documents(spark, [(1, A), (1, f"{C} {PASSAGE}"), (None, f"{PASSAGE} {D}"), (2, B), (None, None)])
    assert left(corpus_pipeline.drop_benchmark_passages(spark, docs, tables)) == sorted([(1, A), (2, B), (None, None)], key=str)


def test_all_stages_in_turn(spark, tables):
    docs = documents(spark, [(1, A), (2, A), (2, f"{B} {KEY}"), (3, PASSAGE), (None, C)])
    docs.write.parquet(f"{tables}/documents.parquet")
    masked = left(corpus_pipeline.hide_secrets(spark, docs, tables))
    assert (2, f"{B} [secret]") in masked and len(masked) == 5
    assert corpus_pipeline.run(spark, tables).count() == 3
