"""The keyed sink: latest row per key, snapshots, replays and reads as of an epoch."""

from __future__ import annotations

from pyspark.sql import types as T

from aeromarket.streaming.sink import KeyedSink

SCHEMA = T.StructType([
    T.StructField("k", T.StringType()),
    T.StructField("v", T.LongType()),
])


def _rows(spark, *kv):
    return spark.createDataFrame(list(kv), SCHEMA)


def _table(sink, before=None):
    return {r.k: r.v for r in sink.table(before).collect()}


def test_latest_epoch_wins_and_reads_as_of_an_epoch(spark, tmp_path):
    sink = KeyedSink(spark, str(tmp_path / "sink"), ["k"], SCHEMA, compact_every=2)
    sink.write(_rows(spark, ("a", 1), ("b", 1), (None, 1)), 0)
    sink.write(_rows(spark, ("a", 2)), 1)
    sink.write(_rows(spark, ("b", 3)), 2)  # also writes a snapshot of epochs 0 to 2
    sink.write(_rows(spark, ("c", 4), (None, 4)), 3)
    assert _table(sink) == {"a": 2, "b": 3, "c": 4, None: 4}
    # As of an epoch: the snapshot taken at epoch 2 must not leak into reads before it.
    assert _table(sink, before=2) == {"a": 2, "b": 1, None: 1}
    assert _table(sink, before=3) == {"a": 2, "b": 3, None: 1}
    assert _table(sink, before=0) == {}


def test_a_replayed_epoch_reads_the_same_table(spark, tmp_path):
    sink = KeyedSink(spark, str(tmp_path / "sink"), ["k"], SCHEMA)
    sink.write(_rows(spark, ("a", 1)), 0)
    first = _table(sink, before=1)
    sink.write(_rows(spark, ("a", 5)), 1)
    # The same epoch written again after a failure: a second attempt, same rows.
    assert _table(sink, before=1) == first
    sink.write(_rows(spark, ("a", 5)), 1)
    assert _table(sink) == {"a": 5}
