"""Scoping the daily job: curtailed stations and the slices of each input.

Every later step works on stations curtailed at least once in the lookback
window.  The station set is small (one row per station), so restricting the
large tables to it is a semi join that Spark can broadcast once adaptive
execution has measured it; the filters on dates and flags are plain
predicates that reach the Parquet scan.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curtailwatch.config import RunConfig
from curtailwatch.functions import curtailed_flag

#: Inverter rows that one task groups or sorts at a time.
ROWS_A_TASK = 250_000


def curtailed_stations(station_log: DataFrame, run: RunConfig) -> DataFrame:
    """Distinct stations with a non-zero curtailment since D-lookback.

    The window has no upper bound; the review status does not matter here.
    """
    return (station_log
            .where((F.col("report_date") >= F.lit(run.window_start))
                   & F.col("limit_power").isNotNull() & (F.col("limit_power") != 0))
            .select("station_code")
            .distinct())


def station_log_window(station_log: DataFrame, stations: DataFrame, run: RunConfig) -> DataFrame:
    """Checked log rows of the given stations since D-lookback.

    Missing irradiation and curtailment read as 0, and ``curtailed`` flags the
    rows with a non-zero amount.  Repeated rows stay repeated.
    """
    return (station_log
            .where((F.col("check_status") == 1) & (F.col("report_date") >= F.lit(run.window_start)))
            .join(stations, "station_code", "left_semi")
            .select(
                "station_code", "station_name", "report_date",
                F.coalesce("resource_value", F.lit(0.0)).alias("resource_value"),
                F.coalesce("limit_power", F.lit(0.0)).alias("limit_power"),
                "check_status",
                curtailed_flag("limit_power").alias("curtailed")))


def inverter_devices(devices: DataFrame, stations: DataFrame, run: RunConfig) -> DataFrame:
    """Device-master rows of the inverter types at the given stations."""
    return (devices
            .where(F.col("device_type_code").isin(*run.inverter_types))
            .join(stations, "station_code", "left_semi"))


def inverter_today_snapshot(inverter_today: DataFrame, run: RunConfig) -> DataFrame:
    """Today's inverter rows for every station, ``data_date`` renamed."""
    return (inverter_today
            .where(F.col("data_date") == F.lit(run.as_of))
            .select(F.col("data_date").alias("report_date"), "station_code", "device_full_code",
                    "station_name", "device_name", "device_capacity", "daily_gen"))


def history_window(history: DataFrame, run: RunConfig) -> DataFrame:
    """Source history rows from D-lookback to D-1."""
    return history.where(F.col("report_date").between(F.lit(run.window_start), F.lit(run.window_end)))


def task_count(rows: DataFrame) -> int:
    """How many tasks ``rows`` should be dealt to, so that each holds some ``ROWS_A_TASK`` whatever the table's size.

    Inverter rows shrink to a few bytes each in files and shuffles, so tasks that
    Spark sizes by these bytes would hold many millions of rows.
    """
    return max(1, ceil(rows.count() / ROWS_A_TASK))


def clean_inverter_history(history: DataFrame, run: RunConfig) -> DataFrame:
    """Window rows with positive energy, ``device_code`` renamed for joining.

    Null, zero and negative energy is dropped; repeated rows stay.
    """
    return (history_window(history, run)
            .where((F.col("inverter_actual_power") > 0) & ~F.isnan("inverter_actual_power"))
            .select("station_code", F.col("device_code").alias("device_full_code"), "report_date",
                    "device_capacity", "inverter_actual_power"))


def history_rejected_rows(history: DataFrame, run: RunConfig) -> DataFrame:
    """Window rows that cleaning drops, each with the reason.

    Together with ``clean_inverter_history`` it covers every window row once.
    """
    energy = F.col("inverter_actual_power")
    missing = energy.isNull() | F.isnan(energy)
    return (history_window(history, run)
            .where(missing | (energy <= 0))
            .withColumn("reason", F.when(missing, "null")
                        .when(energy == 0, "zero").otherwise("negative")))
