"""Data-quality reports that explain a run's estimates.

Each report isolates one known weakness of the inputs (inverters missing
from the master, disagreeing capacities, stations without a benchmark
inverter) or summarises which rule chose each station's reference days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curtailwatch.config import RunConfig

DEVICE_KEYS = ["station_code", "device_full_code"]
RESOLUTION_PATHS = ("tier0_closest", "tier0_latest", "tier7_direct", "tier7_fallback",
                    "tier30_regression", "capacity", "no_reference")


def _master_inverters(devices: DataFrame, run: RunConfig) -> DataFrame:
    return devices.where(F.col("device_type_code").isin(*run.inverter_types))


def unregistered_inverters(snapshot: DataFrame, devices: DataFrame, run: RunConfig) -> DataFrame:
    """Inverters reporting today that the master lacks (exact code match)."""
    return (snapshot
            .join(_master_inverters(devices, run).select(*DEVICE_KEYS), DEVICE_KEYS, "left_anti")
            .groupBy(*DEVICE_KEYS)
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("daily_gen").alias("daily_gen")))


def stations_without_template(stations: DataFrame, inverter_devices: DataFrame) -> DataFrame:
    """Curtailed stations with no template inverter in the master."""
    per_station = (inverter_devices
                   .groupBy("station_code")
                   .agg(F.countDistinct("device_full_code").alias("inverters"),
                        F.max(F.coalesce(F.col("template_machine") == 1, F.lit(False))).alias("_has_template")))
    return (stations
            .join(per_station, "station_code", "left")
            .where(~F.coalesce("_has_template", F.lit(False)))
            .select("station_code", F.coalesce("inverters", F.lit(0)).cast("bigint").alias("inverters")))


def capacity_mismatches(snapshot: DataFrame, devices: DataFrame, run: RunConfig) -> DataFrame:
    """Inverters whose capacity today differs from the master's.

    NULL on one side only counts as a difference; NULL on both does not.
    """
    master = _master_inverters(devices, run).select(
        *DEVICE_KEYS, F.col("device_capacity").alias("master_capacity"))
    today = snapshot.select(*DEVICE_KEYS, F.col("device_capacity").alias("today_capacity"))
    return (today.join(master, DEVICE_KEYS, "inner")
            .where(~F.col("master_capacity").eqNullSafe(F.col("today_capacity")))
            .select(*DEVICE_KEYS, "master_capacity", "today_capacity")
            .distinct())


def tier_resolution_summary(tiers: DataFrame, choices: DataFrame) -> DataFrame:
    """Stations per rule path; all paths listed, 0 when empty.

    ``choices`` are the reference days with the rule path that chose each
    (``all_reference_days``); the capacity path and stations left without
    any reference day come from the tiers.
    """
    spark = tiers.sparkSession

    def path(df, name):
        return df.select(F.lit(name).alias("path"), "station_code")

    members = (choices.select("path", "station_code")
               .unionByName(path(tiers.where(F.col("capacity_method")), "capacity"))
               .unionByName(path(tiers.join(choices, "station_code", "left_anti"), "no_reference")))
    counts = members.groupBy("path").agg(F.countDistinct("station_code").alias("stations"))
    labels = spark.createDataFrame([(p,) for p in RESOLUTION_PATHS], "path string")
    return labels.join(counts, "path", "left").select(
        "path", F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"))
