"""Tables that jobs keep across runs: resumed, replaced, upserted, closed and quarantined."""

from __future__ import annotations

import datetime as dt

import pytest

from aeromarket import streaming
from aeromarket.plans import jobs
from aeromarket.sources.schemas import CARRIERS, LOAD_BATCHES, MERGER_PROPOSALS
from aeromarket.sources.storage import versions
from aeromarket.sources.tables import market_stream
from tests.conftest import data_dir
from tests.helpers import market
from tests.test_plans import plan_text


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _batches(spark, *ids):
    return spark.createDataFrame(
        [(b, 1, 2021, 7, dt.datetime(2021, 8, b), f"file{b}", None, None) for b in ids], LOAD_BATCHES
    )


def _deliver(spark, folder, lines, batches):
    lines.write.mode("append").parquet(f"{folder}/domestic_market.parquet")
    batches.write.mode("append").parquet(f"{folder}/load_batches.parquet")


def test_lines_of_an_unlisted_batch_are_applied_once_even_if_it_is_listed_later(spark, tmp_path):
    folder, merged, volumes = (str(tmp_path / n) for n in ("data", "merged", "volumes"))
    _deliver(spark, folder, market(spark, [{"batch_id": 1}, {"batch_id": 7, "passengers": 5}]), _batches(spark, 1))
    assert [r.batch_id for r in jobs.incremental_batch_merge(spark, folder, merged).collect()] == [1]
    assert jobs.route_volume_refresh(spark, folder, volumes).first().passengers == 105
    # The next run goes on from the first: batch 7 is listed now, and batch 2 is new.
    _deliver(spark, folder, market(spark, [{"batch_id": 2, "passengers": 20}]), _batches(spark, 2, 7))
    report = jobs.incremental_batch_merge(spark, folder, merged)
    assert sorted((r.batch_id, r.loaded_rows) for r in report.collect()) == [(1, 1), (2, 1), (7, 1)]
    assert _rows(spark.table("market_curated_batches").select("batch_id")) == [(1,), (2,), (7,)]
    assert jobs.route_volume_refresh(spark, folder, volumes).first().passengers == 125


def test_the_stored_snapshot_replaces_lines_that_a_later_batch_restates(spark, tmp_path):
    folder, state = str(tmp_path / "data"), str(tmp_path / "snapshot")
    first = dt.datetime(2021, 8, 1)
    _deliver(spark, folder, market(spark, [
        {"batch_id": 1, "loaded_at": first}, {"batch_id": 1, "loaded_at": first, "airline_id": 2}]), _batches(spark, 1))
    assert jobs.current_market_snapshot(spark, folder, state).count() == 2
    _deliver(spark, folder, market(spark, [
        {"batch_id": 2, "loaded_at": dt.datetime(2021, 8, 2), "passengers": 90}]), _batches(spark, 2))
    stated = jobs.current_market_snapshot(spark, folder, state)
    assert _rows(stated.select("airline_id", "passengers")) == [(1, 90), (2, 100)]


def test_lines_without_a_batch_count_once(spark, tmp_path):
    folder, merged, volumes, snapshot = (str(tmp_path / n) for n in ("data", "merged", "volumes", "snapshot"))
    _deliver(spark, folder, market(spark, [{"batch_id": 1}, {"batch_id": None, "airline_id": 2, "passengers": 7}]), _batches(spark, 1))
    for _ in range(2):
        jobs.incremental_batch_merge(spark, folder, merged)
        assert spark.table("market_curated_batches").where("batch_id is null").count() == 1
        assert _rows(jobs.route_volume_refresh(spark, folder, volumes).select("passengers")) == [(100,), (7,)]
        stated = jobs.current_market_snapshot(spark, folder, snapshot)
        assert _rows(stated.select("airline_id", "passengers")) == [(1, 100), (2, 7)]


def test_a_first_refresh_stores_each_key_once_whatever_the_number_of_batches(spark, tmp_path):
    folder, state = str(tmp_path / "data"), str(tmp_path / "volumes")
    _deliver(spark, folder, market(spark, [{"batch_id": b, "quarter": b % 2 or None, "passengers": b} for b in range(1, 1102)]), _batches(spark, 1))
    first = jobs.route_volume_refresh(spark, folder, state)
    assert "Exchange" not in plan_text(first)
    assert _rows(first.select("quarter", "passengers", "lines", "last_batch_id")) == [(1, 551 * 551, 551, 1101), (None, 550 * 551, 550, 1100)]
    # A later run touches one key and adds to what is stored.
    _deliver(spark, folder, market(spark, [{"batch_id": 2000, "quarter": 1, "passengers": None}]), _batches(spark, 2))
    later = jobs.route_volume_refresh(spark, folder, state)
    assert _rows(later.select("quarter", "passengers", "lines", "last_batch_id")) == [(1, 551 * 551, 552, 2000), (None, 550 * 551, 550, 1100)]


def test_a_load_without_rejections_empties_the_quarantine(spark, tmp_path):
    bad, good = str(tmp_path / "bad"), str(tmp_path / "good")
    _deliver(spark, bad, market(spark, [{"month": 13}]), _batches(spark, 1))
    _deliver(spark, good, market(spark, [{}]), _batches(spark, 1))
    jobs.market_load(spark, bad)
    assert spark.table("market_quarantine").count() == 1
    jobs.market_load(spark, good)
    assert spark.table("market_quarantine").count() == 0 and "reason" in spark.table("market_quarantine").columns


def test_a_rerun_replaces_the_conformed_table(spark, tmp_path):
    target = str(tmp_path / "conformed")
    first = jobs.market_conformed(spark, data_dir("sf0.001"), target).count()
    jobs.market_conformed(spark, data_dir("sf0.001"), target)
    newest = versions(spark, target)[-1]
    assert len(versions(spark, target)) == 2
    assert spark.read.parquet(newest).count() == first
    assert (tmp_path / "conformed" / newest.rsplit("/", 1)[1] / "year=2021").is_dir()


def test_months_close_when_a_later_one_arrives(spark, tmp_path):
    deliveries, state = str(tmp_path / "in"), str(tmp_path / "months")
    for month in (1, 2, 3):
        line = {"batch_id": month, "loaded_at": dt.datetime(2022, month, 9), "passengers": month}
        market(spark, [line]).write.parquet(f"{deliveries}/{month}")
        streaming.load_month_totals(market_stream(spark, deliveries + "/*/*.parquet"), state)
    closed = spark.table("closed_load_months").select("load_month", "passengers")
    assert _rows(closed) == [(dt.date(2022, 1, 1), 1), (dt.date(2022, 2, 1), 2)]


def test_rejected_lines_go_to_quarantine_with_their_reason(spark, tmp_path):
    folder = str(tmp_path)
    market(spark, [{}, {"month": 13}, {"class": "f"}]).write.parquet(f"{folder}/domestic_market.parquet")
    assert jobs.market_load(spark, folder).count() == 1
    assert _rows(spark.table("market_quarantine").select("reason")) == [("month out of range",), ("unknown service class",)]


def _requests(spark, folder, *rows):
    filed = dt.datetime(2022, 1, 1)
    full = [(i, a, t, *period, cls, 2500, 200, filed) for i, (a, t, period, cls) in enumerate(rows)]
    spark.createDataFrame(full, MERGER_PROPOSALS).write.parquet(f"{folder}/merger_proposals.parquet")


def test_sound_requests_are_accepted_and_the_others_set_aside(spark, tmp_path):
    folder = str(tmp_path)
    year = (2021, 1, 2021, 4)
    _requests(
        spark, folder, (" alpha", "BETA ", year, "F"), ("Alpha", "Nobody", year, "F"), ("Alpha", "ALPHA", year, "F"),
        ("Alpha", "Beta", (2021, 4, 2021, 1), "F"), ("Alpha", "Beta", year, None),
    )
    names = [(1, "AA", "Alpha", 1, 2015, None), (2, "BB", "Beta", 1, 2015, None)]
    spark.createDataFrame(names, CARRIERS).write.parquet(f"{folder}/carriers.parquet")
    assert _rows(jobs.merger_request_intake(spark, folder)) == [
        (0, 1, 2, None), (1, 1, None, "unknown_carrier"), (2, 1, 1, "same_carrier"),
        (3, 1, 2, "bad_period"), (4, 1, 2, "bad_class"),
    ]
    assert _rows(spark.table("merger_requests_accepted").select("proposal_id", "target_id")) == [(0, 2)]
    assert spark.table("merger_requests_quarantine").count() == 4


@pytest.mark.parametrize("last, given_up", [((2021, 3), False), ((2021, 4), True), ((2022, 3), True), ((2022, 4), False)])
def test_a_route_is_given_up_within_four_quarters(spark, tmp_path, last, given_up):
    folder = str(tmp_path)
    _requests(spark, folder, ("Alpha", "Beta", (2021, 1, 2021, 4), "F"))
    market(spark, [
        {"year": 2021, "quarter": 2, "unique_carrier_name": "Beta", "passengers": 30},
        {"year": last[0], "quarter": last[1], "passengers": None},
        {"year": 2023, "quarter": 1, "unique_carrier_name": "Other"},
    ]).write.parquet(f"{folder}/domestic_market.parquet")
    expected = [(0, "AAA", "BBB", *last, 30)] if given_up else []
    assert _rows(jobs.carrier_exit_after_merger(spark, folder)) == expected
