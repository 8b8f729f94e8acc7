"""Capacity method: for stations curtailed on every day of the window there
is no uncurtailed day to calibrate on, so each template inverter's output is
scaled up to the station's total capacity.

``total_capacity`` is one row per station, joined back to that station's
rows; the per-row scaling keeps the order ``total / capacity * generation``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curtailwatch.config import RunConfig
from curtailwatch.functions import capacity_scaled_generation, energy_loss, equivalent_hours


def capacity_method_stations(tiers: DataFrame, reference_days: DataFrame, run: RunConfig) -> DataFrame:
    """Stations the capacity method covers.

    By default those curtailed on exactly ``lookback`` rows; with
    ``capacity_fallback`` also every counted station without a reference day.
    """
    exact = tiers.where(F.col("capacity_method")).select("station_code")
    if not run.capacity_fallback:
        return exact
    without_days = tiers.select("station_code").join(
        reference_days.select("station_code"), "station_code", "left_anti")
    return exact.unionByName(without_days).distinct()


def station_capacity_today(today: DataFrame, stations: DataFrame) -> DataFrame:
    """Total capacity of today's rows, whether or not the master knows the inverter.

    ``today`` comes from the join with the master, so an inverter whose master
    row is repeated counts as often.
    """
    return (today
            .join(stations, "station_code", "left_semi")
            .groupBy("station_code")
            .agg(F.coalesce(F.sum("device_capacity"), F.lit(0.0)).alias("total_capacity")))


def capacity_method_loss(today: DataFrame, capacity: DataFrame, run: RunConfig) -> DataFrame:
    """Per station: capacity-scaled template output minus actual output.

    Each template is scaled to the whole station on its own, so two
    templates roughly double the estimate; ``pool_templates`` scales the
    pooled template hours instead.
    """
    rows = today.join(capacity, "station_code", "inner")
    gen = F.coalesce("daily_gen", F.lit(0.0))
    is_template = F.col("template_machine") == 1
    actual = F.coalesce(F.sum(gen), F.lit(0.0)).alias("actual")
    if run.pool_templates:
        totals = rows.groupBy("station_code", "total_capacity").agg(
            actual,
            F.sum(F.when(is_template, F.col("daily_gen"))).alias("_template_gen"),
            F.sum(F.when(is_template, F.col("device_capacity"))).alias("_template_capacity"))
        expected = F.col("total_capacity") * equivalent_hours("_template_gen", "_template_capacity")
        totals = totals.withColumn("expected", expected)
    else:
        scaled = F.when(is_template, capacity_scaled_generation("total_capacity", "device_capacity", gen)) \
                  .otherwise(F.lit(0.0))
        totals = rows.groupBy("station_code").agg(
            actual, F.coalesce(F.sum(scaled), F.lit(0.0)).alias("expected"))
    return totals.select("station_code", F.lit(run.as_of).alias("report_date"), "actual", "expected",
                         energy_loss("expected", "actual").alias("limit_power"))
