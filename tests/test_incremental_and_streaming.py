"""Resuming after a stop: incremental batch application and streaming monitors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aeromarket.plans import incremental
from aeromarket.sources.schemas import LOAD_BATCHES
from aeromarket.sources.tables import market_stream
from aeromarket import streaming
from tests.helpers import market


def _lines_and_batches(spark):
    rows = []
    batches = []
    for b in range(1, 8):
        loaded = dt.datetime(2022, 1, 1) + dt.timedelta(days=b)
        batches.append((b, 1, 2021, b, loaded, f"file{b}", None, None))
        for k in range(b):
            rows.append({"batch_id": b, "loaded_at": loaded, "month": 1 + (b % 12),
                         "quarter": 1 + (b % 12) // 3, "passengers": None if k == 0 and b == 3 else 10 * k,
                         "origin_airport_id": 10 + k % 2})
        rows.append(rows[-1])  # a repeated line counts twice
    batches.append((99, 1, 2021, 1, dt.datetime(2022, 3, 1), "empty", 0, 0))  # a batch with no lines
    return market(spark, rows), spark.createDataFrame(batches, LOAD_BATCHES)


def _expected_report(lines, batches):
    stats = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("passengers"), F.lit(0)).alias("p"))
    joined = batches.join(stats, "batch_id", "left")
    return {(r.batch_id, r.loaded_at, r.n or 0, r.p or 0) for r in joined.collect()}


def test_batches_resume_after_a_stop_without_loss_or_repeat(spark, tmp_path):
    lines, batches = _lines_and_batches(spark)
    state = str(tmp_path / "merge")
    incremental.apply_batches(spark, lines, batches, state, lambda tagged: tagged, group_size=2, max_groups=2)
    first = incremental.BatchLedger(spark, state).entries().count()
    assert first == 4
    ledger = incremental.apply_batches(spark, lines, batches, state, lambda tagged: tagged, group_size=2)
    report = {tuple(r) for r in incremental.batch_report(ledger, batches).collect()}
    assert report == _expected_report(lines, batches)
    curated = incremental.read_applied(ledger, lines.schema)
    assert sorted(map(tuple, curated.collect()), key=str) == sorted(map(tuple, lines.collect()), key=str)
    # Applying again finds nothing pending: no batch is applied twice.
    again = incremental.apply_batches(spark, lines, batches, state, lambda tagged: tagged, group_size=2)
    assert again.entries().count() == batches.count()


def test_route_refresh_equals_the_whole_table_aggregate(spark, tmp_path):
    lines, batches = _lines_and_batches(spark)
    state = str(tmp_path / "refresh")
    incremental.apply_batches(spark, lines, batches, state, incremental.route_volume_delta, group_size=3, max_groups=1)
    ledger = incremental.apply_batches(spark, lines, batches, state, incremental.route_volume_delta, group_size=3)
    deltas = incremental.read_applied(ledger, incremental.route_volume_delta(lines).schema)
    got = {tuple(r) for r in incremental.route_volume_table(deltas).collect()}
    whole = incremental.route_volume_table(incremental.route_volume_delta(lines))
    assert got == {tuple(r) for r in whole.collect()}


def _deliver(lines, folder, parts):
    """Write the lines as ``parts`` delivered files, later files holding lines of old quarters."""
    for i in range(parts):
        lines.where(F.col("batch_id") % parts == i).coalesce(1).write.parquet(f"{folder}/delivery{i}")


def test_streaming_totals_survive_a_restart_and_count_late_lines(spark, tmp_path):
    lines, _ = _lines_and_batches(spark)
    deliveries = str(tmp_path / "deliveries")
    state = str(tmp_path / "totals")
    _deliver(lines.where(F.col("batch_id") <= 4), deliveries + "/a", 2)
    streaming.carrier_totals(market_stream(spark, deliveries + "/*/*/*.parquet"), state)
    _deliver(lines.where(F.col("batch_id") > 4), deliveries + "/b", 2)
    got = streaming.carrier_totals(market_stream(spark, deliveries + "/*/*/*.parquet"), state)
    expected = lines.where(F.col("class") == "F").groupBy("year", "quarter", "airline_id").agg(
        F.coalesce(F.sum("passengers"), F.lit(0)).alias("passengers"), F.count(F.lit(1)).alias("lines"),
        F.max("loaded_at").alias("last_loaded_at"))
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in expected.collect()}


def test_streaming_route_hhi_revises_old_quarters(spark, tmp_path):
    first = market(spark, [
        {"airline_id": 1, "passengers": 30, "batch_id": 1},
        {"airline_id": 2, "passengers": 10, "batch_id": 1},
    ])
    late = market(spark, [
        {"airline_id": 2, "passengers": 20, "batch_id": 2, "loaded_at": dt.datetime(2024, 1, 1)},
        {"airline_id": 3, "passengers": None, "batch_id": 2, "loaded_at": dt.datetime(2024, 1, 1)},
    ])
    deliveries, state = str(tmp_path / "in"), str(tmp_path / "hhi")
    first.coalesce(1).write.parquet(deliveries + "/1")
    r1 = streaming.route_hhi(market_stream(spark, deliveries + "/*/*.parquet"), state).first()
    assert (r1.total_passengers, r1.hhi) == (40, 6250)
    late.coalesce(1).write.parquet(deliveries + "/2")
    r2 = streaming.route_hhi(market_stream(spark, deliveries + "/*/*.parquet"), state).first()
    assert (r2.total_passengers, r2.hhi) == (60, 5000)


def test_streaming_route_volume_matches_the_batch_refresh_after_a_restart(spark, tmp_path):
    lines, _ = _lines_and_batches(spark)
    # A line counts whether or not its batch is listed.
    stray = market(spark, [{"batch_id": 555, "passengers": 7}])
    deliveries, state = str(tmp_path / "deliveries"), str(tmp_path / "volume")
    _deliver(lines.where(F.col("batch_id") <= 4), deliveries + "/a", 2)
    stray.coalesce(1).write.parquet(deliveries + "/s/x")
    streaming.route_volume(market_stream(spark, deliveries + "/*/*/*.parquet"), state)
    _deliver(lines.where(F.col("batch_id") > 4), deliveries + "/b", 3)
    got = streaming.route_volume(market_stream(spark, deliveries + "/*/*/*.parquet"), state)
    whole = incremental.route_volume_table(incremental.route_volume_delta(lines.unionByName(stray)))
    assert got.columns == whole.columns
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in whole.collect()}


def test_compaction_keeps_the_route_table_and_bounds_the_folders_read(spark, tmp_path):
    lines, batches = _lines_and_batches(spark)
    state = str(tmp_path / "compacted")
    schema = incremental.route_volume_delta(lines).schema
    fold = incremental.route_volume_fold
    ledger = incremental.apply_batches(spark, lines, batches, state, incremental.route_volume_delta,
                                       group_size=1, max_groups=3)
    assert not incremental.compact(ledger, schema, fold, min_groups=4)
    assert incremental.compact(ledger, schema, fold, min_groups=3)
    assert ledger.latest_base()[0] == 2
    ledger = incremental.apply_batches(spark, lines, batches, state, incremental.route_volume_delta, group_size=1)
    assert len(ledger.data_paths(after=ledger.latest_base()[0])) == batches.count() - 3
    whole = {tuple(r) for r in incremental.route_volume_table(incremental.route_volume_delta(lines)).collect()}
    got = incremental.route_volume_table(incremental.read_applied(ledger, schema))
    assert {tuple(r) for r in got.collect()} == whole
    # A second compaction folds the first base and the later groups together.
    assert incremental.compact(ledger, schema, fold, min_groups=1)
    assert ledger.latest_base()[0] == batches.count() - 1
    assert ledger.data_paths(after=ledger.latest_base()[0]) == []
    again = incremental.route_volume_table(incremental.read_applied(ledger, schema))
    assert {tuple(r) for r in again.collect()} == whole


def test_a_group_of_batches_without_lines_reads_as_empty(spark, tmp_path):
    lines, batches = _lines_and_batches(spark)
    state = str(tmp_path / "empty-group")
    only_empty = batches.where(F.col("batch_id") == 99)
    ledger = incremental.apply_batches(spark, lines.limit(0), only_empty, state, lambda tagged: tagged)
    assert [tuple(r) for r in incremental.batch_report(ledger, only_empty).select("batch_id", "loaded_rows").collect()] == [(99, 0)]
    assert incremental.read_applied(ledger, lines.schema).count() == 0


def test_streaming_route_volume_counts_batches_spread_over_files(spark, tmp_path):
    lines, _ = _lines_and_batches(spark)
    deliveries, state = str(tmp_path / "deliveries"), str(tmp_path / "volume-files")
    # Every batch has lines in several files, some of which arrive in a later run.
    first = F.col("passengers") % 2 == 0
    lines.where(first).repartition(3).write.parquet(deliveries + "/a/x")
    streaming.route_volume(market_stream(spark, deliveries + "/*/*/*.parquet"), state)
    lines.where(F.coalesce(~first, F.lit(True))).repartition(3).write.parquet(deliveries + "/b/x")
    got = streaming.route_volume(market_stream(spark, deliveries + "/*/*/*.parquet"), state)
    whole = incremental.route_volume_table(incremental.route_volume_delta(lines))
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in whole.collect()}
