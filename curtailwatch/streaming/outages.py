"""Watching the telemetry stream for weather sensors that fall silent.

A silent sensor understates the day's irradiation.  For each sensor, the stream
keeps the stretches of time that its readings cover without a long gap.  Merging
stretches gives the same result in any order and any number of times, so late and
repeated readings, and batches replayed after a restart, need no special care.  The
state grows with the number of gaps, not of readings.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curtailwatch import schemas
from curtailwatch.config import RunConfig
from curtailwatch.functions import local_time, parse_utc, station_from_measurement, wall_clock
from curtailwatch.sources.versioned import VersionedTable
from curtailwatch.streaming.ingest import read_stream

SENSOR = ["database", "measurement", "deviceCode"]
#: ``since`` and ``until`` (UTC) are null in the row that says that a sensor exists.
COVERED = T.StructType([T.StructField(c, T.StringType()) for c in SENSOR]
                       + [T.StructField("since", T.TimestampNTZType()), T.StructField("until", T.TimestampNTZType())])
LONGEST_GAP = timedelta(minutes=20)


def covered_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, COVERED)


def readings(telemetry: DataFrame, run: RunConfig) -> DataFrame:
    """The day's readings of ten-minute weather series as stretches of no length, and every sensor once."""
    at = parse_utc("time")
    counts = F.col(run.irradiation_field).isNotNull() & at.between(wall_clock(run.local_midnight_utc), wall_clock(run.now))
    series = telemetry.where((F.col("database") != run.internal_database) & F.col("measurement").endswith(run.weather_suffix))
    return (series.select(*SENSOR, F.explode(F.array(F.when(counts, at), F.lit(None))).alias("since")).distinct()
            .withColumn("until", F.col("since")))


def merged(stretches: DataFrame, longest_gap: timedelta = LONGEST_GAP) -> DataFrame:
    """Join stretches of a sensor that overlap or lie at most ``longest_gap`` apart."""
    order = Window.partitionBy(*SENSOR).orderBy("since", "until")
    before = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = before.isNull() | (F.col("since") > before + F.lit(longest_gap))
    return (stretches.withColumn("begins", begins.cast("int")).withColumn("part", F.sum("begins").over(order))
            .groupBy(*SENSOR, F.when(F.col("since").isNotNull(), F.col("part")).alias("part"))
            .agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("part"))


def outages(covered: DataFrame, run: RunConfig, longest_gap: timedelta = LONGEST_GAP) -> DataFrame:
    """The times from local midnight to the run at which a sensor was silent for more than ``longest_gap``.

    ``ongoing`` outages have no reading since.  A sensor without any reading has one
    outage for the whole time.
    """
    start, now = wall_clock(run.local_midnight_utc), wall_clock(run.now)
    stretches = covered.where("since is not null")
    order = Window.partitionBy(*SENSOR).orderBy("since")
    gaps = stretches.select(*SENSOR, F.coalesce(F.lag("until").over(order), start).alias("silent_from"),
                            F.col("since").alias("silent_until"), F.lit(False).alias("ongoing"))
    last = (covered.groupBy(*SENSOR).agg(F.max("until").alias("until"))
            .select(*SENSOR, F.coalesce("until", start).alias("silent_from"), now.alias("silent_until"), F.lit(True).alias("ongoing")))
    local = lambda c: local_time(c, run.utc_offset_hours).alias(c)
    return (gaps.unionByName(last).where(F.col("silent_until") - F.col("silent_from") > F.lit(longest_gap))
            .select(*SENSOR, station_from_measurement("measurement", run.weather_suffix).alias("station_code"),
                    local("silent_from"), local("silent_until"), "ongoing"))


def watch_sensors(spark: SparkSession, telemetry_path: str, covered: VersionedTable, checkpoint: str, run: RunConfig,
                  files_per_batch: int | None = None) -> DataFrame:
    """Read the telemetry that arrived since the last call, and return the outages as now known."""
    def merge(batch: DataFrame, _: int) -> None:
        covered.replace_all(merged(covered.read().unionByName(readings(batch, run))))

    query = (read_stream(spark, telemetry_path, schemas.TELEMETRY, files_per_batch).writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return outages(covered.read(), run)
