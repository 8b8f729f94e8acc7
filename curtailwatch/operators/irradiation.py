"""Today's irradiation from exported weather-sensor readings.

Readings are one long table keyed by (database, measurement, time,
deviceCode).  The job needs the largest cumulative irradiation reading of
each sensor since local midnight of D.  The series catalog is a per-series
aggregate (a few rows per station), joined back to the readings; adaptive
execution broadcasts it once its size is measured, so the readings are
never shuffled for the join, only once for the final per-sensor maximum,
which runs as a partial (map-side) and final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curtailwatch.config import RunConfig
from curtailwatch.functions import local_date, local_time, parse_utc, station_from_measurement, wall_clock


def _in_text(moment) -> str:
    """``moment`` as readings write it; their fixed width makes text order time order."""
    return moment.strftime("%Y-%m-%dT%H:%M:%SZ")


def weather_series(telemetry: DataFrame, run: RunConfig) -> DataFrame:
    """Readings of ten-minute weather series outside the server's own database,
    within the telemetry window ``now - 24h < t <= now``, with ``time_utc``.

    The window also bounds the text of the time, which the scan can use to
    skip files and row groups.
    """
    return (telemetry
            .where(F.col("time").between(_in_text(run.telemetry_from), _in_text(run.now)))
            .where((F.col("database") != run.internal_database)
                   & F.col("measurement").endswith(run.weather_suffix))
            .withColumn("time_utc", parse_utc("time"))
            .where((F.col("time_utc") > wall_clock(run.telemetry_from)) & (F.col("time_utc") <= wall_clock(run.now))))


def weather_series_catalog(telemetry: DataFrame, run: RunConfig) -> DataFrame:
    """Series to read: those with at least one irradiation value in the window."""
    return (weather_series(telemetry, run)
            .where(F.col(run.irradiation_field).isNotNull())
            .select("database", "measurement")
            .distinct()
            .withColumn("station_code", station_from_measurement("measurement", run.weather_suffix)))


def weather_readings(telemetry: DataFrame, run: RunConfig, catalog: DataFrame | None = None) -> DataFrame:
    """Readings of catalogued series since local midnight of D, with local times."""
    catalog = catalog if catalog is not None else weather_series_catalog(telemetry, run)
    return (weather_series(telemetry, run)
            .where((F.col("time") >= _in_text(run.local_midnight_utc))
                   & (F.col("time_utc") >= wall_clock(run.local_midnight_utc)))
            .join(catalog, ["database", "measurement"], "inner")
            .select("database", "measurement", "station_code", "deviceCode", "time_utc",
                    local_time("time_utc", run.utc_offset_hours).alias("local_time"),
                    local_date("time_utc", run.utc_offset_hours).alias("local_date"),
                    F.col(run.irradiation_field).alias("QX012_Max")))


def daily_irradiation(readings: DataFrame) -> DataFrame:
    """Largest cumulative reading per series, sensor and local day (Wh/m²).

    Repeated readings change nothing; NULL when every reading is NULL.
    """
    return (readings
            .groupBy("database", "measurement", "station_code", "deviceCode", "local_date")
            .agg(F.max("QX012_Max").alias("max_qx012"))
            .select("database", "measurement", "station_code", "deviceCode",
                    F.col("local_date").alias("date"), "max_qx012"))


def multi_sensor_stations(irradiation: DataFrame) -> DataFrame:
    """Stations with two or more sensors in today's irradiation.

    Their candidate days are multiplied by the sensor count, which is worth
    watching because it weights the reference-day choice.
    """
    return (irradiation
            .where(F.col("station_code").isNotNull())
            .groupBy("station_code")
            .agg(F.countDistinct("deviceCode").alias("sensors"))
            .where(F.col("sensors") >= 2))
