
"""Reports on equal and restated lines move and hold no more of a line than they need."""

from __future__ import annotations

import datetime as dt
import re

from aeromarket.operators.curation import current_snapshot
from aeromarket.operators.quality import duplicate_line_report, quarter_revisions
from tests.helpers import market
from tests.test_plans import plan_text


def grouped_names(df) -> str:
    """The columns that the plan's aggregates group by."""
    return " ".join(re.findall(r"^Keys \[\d+\]: .*$", plan_text(df), re.MULTILINE))


def test_repeats_are_found_without_grouping_whole_lines(spark):
    rows = [{"origin": None, "dest": "X"}, {"origin": "X", "dest": None}, {"origin": "X", "dest": None}]
    report = duplicate_line_report(market(spark, rows))
    assert "origin_city_name" not in grouped_names(report)
    assert [tuple(r) for r in report.collect()] == [(1, 1, 100)]


def test_revisions_drop_copies_without_grouping_whole_lines(spark):
    rows = [{}, {}, {"origin": None}, {"batch_id": 2, "loaded_at": dt.datetime(2021, 9, 5), "passengers": 70}]
    report = quarter_revisions(market(spark, rows))
    assert "origin_city_name" not in grouped_names(report)
    assert [(r["stated_passengers"], r["change"]) for r in report.orderBy("load_month").collect()] == [(200, 200), (70, -130)]


def test_snapshot_shuffles_lines_once(spark):
    rows = [{}, {"batch_id": 2}, {"batch_id": 2}, {"batch_id": 2, "freight": 5}, {"class": None, "batch_id": None}, {"class": None, "batch_id": None, "loaded_at": None}]
    snapshot = current_snapshot(market(spark, rows))
    assert len(re.findall(r"^\(\d+\) Exchange", plan_text(snapshot), re.MULTILINE)) == 1
    assert sorted((r["class"] or "", r["batch_id"], r["freight"]) for r in snapshot.collect()) == [("", None, 0), ("F", 2, 0), ("F", 2, 5)]
