"""Candidate reference days: uncurtailed logged days with their generation.

The per-station, per-day generation is an aggregate of the largest table
(inverter history); it is reduced with a partial aggregate before any
shuffle, so a station holding a large share of all inverters adds at most
one row per day to the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curtailwatch.functions import relative_deviation, scale_irradiation


def station_daily_generation(clean_history: DataFrame) -> DataFrame:
    """Generation summed per station and day; repeated rows count each time."""
    return (clean_history
            .groupBy("station_code", "report_date")
            .agg(F.sum("inverter_actual_power").alias("inverter_actual_power")))


def station_irradiation_per_sensor(irradiation: DataFrame) -> DataFrame:
    """Today's irradiation as joined by default: one row per series and sensor."""
    return irradiation.where(F.col("station_code").isNotNull()).select(
        "station_code", "deviceCode", "max_qx012")


def station_irradiation_mean(irradiation: DataFrame) -> DataFrame:
    """Today's irradiation reduced to one value per station (mean of sensors)."""
    return (irradiation
            .where(F.col("station_code").isNotNull())
            .groupBy("station_code")
            .agg(F.avg("max_qx012").alias("max_qx012"))
            .select("station_code", F.lit(None).cast("string").alias("deviceCode"), "max_qx012"))


def candidate_days(log_window: DataFrame, daily_generation: DataFrame,
                   station_irradiation: DataFrame) -> DataFrame:
    """Uncurtailed checked days with generation, today's irradiation and deviation.

    A day with no history has generation 0.  A station with no irradiation
    gets ``max_qx012 = 0`` and a NULL deviation; a station with several
    sensors gets one row per sensor.
    """
    uncurtailed = (log_window
                   .where(~F.col("curtailed"))
                   .select("station_code", "station_name", "report_date", "resource_value"))
    with_generation = (uncurtailed
                       .join(daily_generation, ["station_code", "report_date"], "left")
                       .withColumn("inverter_actual_power",
                                   F.coalesce("inverter_actual_power", F.lit(0.0))))
    return (with_generation
            .join(station_irradiation, "station_code", "left")
            .withColumn("max_qx012", F.coalesce(scale_irradiation("max_qx012"), F.lit(0.0)))
            .withColumn("qx_deviation", relative_deviation("resource_value", "max_qx012"))
            .select("station_code", "station_name", "report_date", "resource_value",
                    "inverter_actual_power", "deviceCode", "max_qx012", "qx_deviation"))
