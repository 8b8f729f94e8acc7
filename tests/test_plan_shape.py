"""The flagship plan: no Python, no cross products, filters and columns pushed to the scans."""

import re

import pytest

from curtailwatch import jobs
from rowcompare import diff_rows


@pytest.fixture(scope="module")
def plan_text(spark, sf001):
    df = jobs.curtailment_loss(spark, sf001)
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan_text, table):
    return [line for line in plan_text.splitlines()
            if "FileScan parquet" in line and f"/{table}.parquet" in line]


def test_no_python_and_no_cross_products(plan_text):
    for operator in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
        assert operator not in plan_text


def test_history_scan_is_pruned_and_filtered(plan_text):
    lines = scans(plan_text, "inverter_history")
    assert lines
    for line in lines:
        assert re.search(r"PushedFilters: \[[^\]]*report_date", line), line
        assert "ReadSchema" in line


def test_log_scan_reads_only_consumed_columns(plan_text):
    lines = scans(plan_text, "station_log")
    assert lines
    for line in lines:
        assert "remark" not in line.split("ReadSchema")[-1]


def test_history_is_read_by_two_subplans_at_most(plan_text):
    # One scan for daily station generation, one for the reference-day rows;
    # the rest of the plan reuses their exchanges.
    distinct = {re.sub(r"#\d+", "", line.split("FileScan")[1]) for line in scans(plan_text, "inverter_history")}
    assert len(distinct) <= 2


def test_per_station_tables_are_broadcast_behind_a_size_check(spark, sf001):
    from curtailwatch.plans.daily import DailyPlan
    from curtailwatch.sources.tables import DailyInputs, scheduled_run

    inputs, run = DailyInputs.from_folder(spark, sf001), scheduled_run(spark, sf001)
    small = DailyPlan(inputs, run).curtailment_loss._jdf.queryExecution().sparkPlan().toString()
    large = DailyPlan(inputs, run.with_options(broadcast_station_limit=0)).curtailment_loss
    large_plan = large._jdf.queryExecution().sparkPlan().toString()
    assert small.count("BroadcastHashJoin") > large_plan.count("BroadcastHashJoin")
    # The joins' order changes the order in which energy is added up, so last digits may differ.
    assert not diff_rows(*([tuple(r) for r in df.collect()] for df in (large, DailyPlan(inputs, run).curtailment_loss)))
