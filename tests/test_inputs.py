"""What a run reads: only the tables and rows it needs, and today's newest day."""

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from curtailwatch import jobs, schemas
from curtailwatch.config import RunConfig
from curtailwatch.operators.irradiation import weather_series
from curtailwatch.operators.reference_days import station_regression_fit
from curtailwatch.plans.daily import DailyPlan
from curtailwatch.sources.snapshots import read_dated_files
from curtailwatch.sources.tables import DailyInputs, latest_day, read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_step_needs_only_its_own_table(spark, sf001, tmp_path):
    shutil.copy(f"{sf001}/station_log.parquet", tmp_path / "station_log.parquet")
    alone = jobs.curtailed_stations(spark, str(tmp_path))
    assert sorted(alone.collect()) == sorted(jobs.curtailed_stations(spark, sf001).collect())


def test_a_new_feed_day_is_seen_in_the_same_session(spark, tmp_path):
    path = str(tmp_path / "inverter_today.parquet")
    for day in (date(2026, 5, 1), date(2026, 5, 2)):
        spark.range(1).select(F.lit(day).alias("data_date")).write.mode("append").parquet(path)
        assert latest_day(spark, str(tmp_path)) == day


def test_missing_and_mistyped_columns_are_refused(spark, sf001, tmp_path):
    log = spark.read.parquet(f"{sf001}/station_log.parquet").limit(5)
    log.drop("limit_power").write.parquet(str(tmp_path / "a" / "station_log.parquet"))
    log.withColumn("report_date", F.array("report_date")).write.parquet(str(tmp_path / "b" / "station_log.parquet"))
    for folder in "ab":
        with pytest.raises(schemas.SchemaMismatch):
            read_table(spark, str(tmp_path / folder), "station_log").count()


def test_flat_data_over_several_partitions_gives_the_exact_line(spark):
    rows = [(s, 0.1 * s if s % 2 else 0.1 * k, 1234.1 * s) for s in range(1, 41) for k in range(9)]
    points = (spark.createDataFrame(rows, "station_code long, resource_value double, inverter_actual_power double")
              .repartition(7))
    tiers = spark.createDataFrame([(s, 30) for s in range(1, 41)], "station_code long, tier int")
    for fit in station_regression_fit(points, tiers).collect():
        assert (fit.slope, fit.intercept, fit.r_square) == (0.0, 1234.1 * fit.station_code, 1.0)


def test_telemetry_window_reaches_the_scan(spark, sf001):
    run = RunConfig.scheduled(date(2026, 5, 20))
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = plan_text(weather_series(read_table(spark, sf001, "telemetry"), run))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(time,2026-05-19T12:00:00Z)" in plan


def test_history_is_not_shuffled_for_its_joins(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        inputs, run = DailyInputs.from_folder(spark, sf001), RunConfig.scheduled(date(2026, 5, 20))
        small, large = DailyPlan(inputs, run), DailyPlan(inputs, run.with_options(broadcast_station_limit=0))
        for step in ("reference_history_rows", "template_hours_all_days"):
            lines = plan_text(getattr(small, step)).splitlines()
            scan = next(k for k, line in enumerate(lines) if "inverter_history.parquet" in line)
            above = next(line for line in reversed(lines[:scan]) if "Join" in line or "Exchange" in line)
            assert "BroadcastHashJoin" in above
            assert getattr(small, step).count() == getattr(large, step).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_daily_files_are_read_by_column_name(spark, tmp_path):
    files = {"20260501": "station_code,device_code,device_capacity,inverter_actual_power\n1,a,10.0,55.5\n",
             "20260502": "station_code,device_code,inverter_actual_power,note,device_capacity\n1,a,66.5,x,20.0\n",
             "latest": "device_capacity\n1\n"}
    for name, text in files.items():
        (tmp_path / f"inverter_d_{name}.csv").write_text(text)
    found = read_dated_files(spark, str(tmp_path), schemas.INVERTER_HISTORY).orderBy("report_date").collect()
    assert [(r.report_date.day, r.device_capacity, r.inverter_actual_power) for r in found] == [(1, 10.0, 55.5), (2, 20.0, 66.5)]
