"""Counting curtailed days and assigning each station its reference-day rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curtailwatch.config import RunConfig


def curtailed_day_count(log_window: DataFrame) -> DataFrame:
    """Curtailed rows per station in the checked window.

    Rows are counted, not distinct dates: a day logged twice counts twice.
    """
    return (log_window
            .where(F.col("curtailed"))
            .groupBy("station_code")
            .agg(F.count(F.lit(1)).alias("days")))


def station_tiers(day_counts: DataFrame, run: RunConfig) -> DataFrame:
    """Tier 30 above ``tier_high`` days, tier 7 above ``tier_low``, tier 0 below.

    ``capacity_method`` marks stations curtailed on exactly ``lookback`` rows;
    they are in tier 30 as well.
    """
    days = F.col("days")
    tier = (F.when(days > run.tier_high, F.lit(30))
            .when(days > run.tier_low, F.lit(7))
            .when(days >= 1, F.lit(0)))
    return day_counts.select("station_code", "days", tier.cast("int").alias("tier"),
                             (days == run.lookback).alias("capacity_method"))


def stations_in_tier(tiers: DataFrame, tier: int) -> DataFrame:
    return tiers.where(F.col("tier") == tier).select("station_code")


def duplicate_station_days(station_log: DataFrame) -> DataFrame:
    """Station-days logged more than once, any date and review status.

    Repeated log rows inflate the curtailed-day count, which decides the
    station's rule, so they are worth reporting.
    """
    return (station_log
            .groupBy("station_code", "report_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("limit_power").isNotNull() & (F.col("limit_power") != 0), 1))
                 .alias("curtailed_rows"),
                 F.count(F.when(F.col("check_status") == 1, 1)).alias("checked_rows"))
            .where(F.col("rows") >= 2))
