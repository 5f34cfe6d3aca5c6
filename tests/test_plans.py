"""Physical plan checks: pushdown, pruning, no joins in the screen, no Python in batch reports."""

from __future__ import annotations

import re

import pytest

from aeromarket.plans import jobs
from aeromarket.plans.reference_sql import available


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    utils = df.sparkSession.sparkContext._jvm.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("report", ["hhi_change", "route_hhi_host_rounding"])
def test_screens_read_once_with_no_join(spark, sf001, report):
    plan = plan_text(getattr(jobs, report)(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1
    assert "Join" not in plan


def test_screen_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_text(jobs.hhi_change(spark, sf001))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(class,F)" in pushed
    assert "GreaterThanOrEqual(year,2021)" in pushed and "LessThanOrEqual(year,2022)" in pushed
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("freight", "mail", "distance", "loaded_at", "batch_id"):
        assert unused not in read_schema


def test_ranking_keeps_only_the_top_rows_before_ranking(spark, sf001):
    plan = plan_text(jobs.carrier_ranking(spark, sf001))
    assert "TakeOrderedAndProject" in plan


NOT_BATCH = {name for name in available() if name.startswith("streaming_")} | {
    "incremental_batch_merge", "route_volume_refresh", "market_load", "market_conformed",
    "airport_departures", "airport_arrivals", "proposal_route_hhi_change",
    "airport_network_components", "hub_leg_distance",
}


@pytest.mark.parametrize("report", sorted(set(available()) - NOT_BATCH))
def test_batch_reports_stay_in_the_jvm(spark, sf001, report):
    plan = plan_text(getattr(jobs, report)(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
