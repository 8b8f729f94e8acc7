"""Every step of the daily job against its reference SQL, run by DuckDB."""

import os

import pytest

from curtailwatch import jobs
from curtailwatch.operators.reference_sql import STEPS, reference_sql
from rowcompare import diff_rows, duckdb_over

WRITING_QUERIES = {
    "missing_history_dates": ("missing_history_dates",),
    "expire_history_store": ("expire_history_store",),
    "backfill_history_store": ("backfill_history_store",),
    "backfill_refresh_days": ("backfill_refresh_days",),
    "refresh_inputs": ("refresh_inputs",),
    "publish_daily_loss": ("publish_daily_loss",),
    "daily_curtailment_run": ("publish_daily_loss", "history_from_store"),
    "csv_snapshot_round_trip": ("csv_snapshot_round_trip",),
    "streaming_daily_irradiation": ("streaming_daily_irradiation",),
    "streaming_history_ingest": ("streaming_history_ingest",),
    "streaming_loss_updates": ("streaming_loss_updates",),
}

STEP_QUERIES = [name for name in STEPS if hasattr(jobs, name) and name not in WRITING_QUERIES]
OPTION_QUERIES = {
    "curtailment_loss_pooled_templates": "pool_templates",
    "curtailment_loss_sensor_agg": "sensor_agg",
    "curtailment_loss_skip_unpredicted": "skip_unpredicted",
    "curtailment_loss_capacity_fallback": "capacity_fallback",
}


def _check(spark, folder, name, sql):
    df = getattr(jobs, name)(spark, folder)
    con = duckdb_over(folder)
    rel = con.sql(sql)
    assert df.columns == list(rel.columns)
    problems = diff_rows([tuple(r) for r in df.collect()], rel.fetchall())
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", STEP_QUERIES)
def test_step_matches_sql(spark, sf001, name):
    _check(spark, sf001, name, reference_sql(name))


@pytest.mark.parametrize("name", sorted(OPTION_QUERIES))
def test_option_matches_sql(spark, sf001, name):
    _check(spark, sf001, name, reference_sql("curtailment_loss", OPTION_QUERIES[name]))


@pytest.mark.parametrize("name", STEP_QUERIES + sorted(OPTION_QUERIES))
def test_odd_tables_match_sql(spark, odd_dir, name):
    if name in OPTION_QUERIES:
        sql = reference_sql("curtailment_loss", OPTION_QUERIES[name])
    else:
        sql = reference_sql(name)
    _check(spark, odd_dir, name, sql)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_backtest_matches_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {name}")
    _check(spark, folder, "template_method_backtest", reference_sql("template_method_backtest", "held_out_days"))


@pytest.mark.parametrize("name", sorted(WRITING_QUERIES))
def test_writing_job_matches_sql(spark, sf001, name):
    _check(spark, sf001, name, reference_sql(*WRITING_QUERIES[name]))
