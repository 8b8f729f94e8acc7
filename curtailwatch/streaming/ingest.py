"""Streaming versions of the incremental parts of the daily job.

All three use Structured Streaming with ``foreachBatch`` into versioned
tables.  Each commit records the stream's batch id, so a batch replayed
after a restart (Spark re-runs the last uncommitted batch) is recognised
and skipped: nothing is lost, nothing is counted twice.

* ``daily_irradiation`` keeps the largest reading per sensor and local day.
  A maximum is idempotent and order-free, so each batch merges its partial
  maxima into only the days it touches; late and early readings count.
  State lives in the table, not in the stream, so it does not grow in
  memory with the number of days.
* ``history_ingest`` sets streamed daily inverter rows aside and brings each
  window day that no other writer holds into the history store whole.
* ``loss_updates`` keeps today's inverter rows and each sensor's largest reading
  as they arrive and republishes day D's loss after every batch, in one commit.
"""

from __future__ import annotations

from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curtailwatch import schemas
from curtailwatch.config import RunConfig
from curtailwatch.functions import local_date, parse_utc, station_from_measurement, wall_clock
from curtailwatch.operators.irradiation import weather_series
from curtailwatch.plans.daily import DailyPlan, checkpointed
from curtailwatch.sources import fs
from curtailwatch.sources.publish import replace_day
from curtailwatch.sources.tables import DailyInputs
from curtailwatch.sources.versioned import VersionedTable

STREAM_IRRADIATION = T.StructType([
    T.StructField("database", T.StringType()),
    T.StructField("measurement", T.StringType()),
    T.StructField("station_code", T.LongType()),
    T.StructField("deviceCode", T.StringType()),
    T.StructField("local_date", T.DateType()),
    T.StructField("max_qx012", T.DoubleType()),
])
IRRADIATION_KEYS = ["database", "measurement", "station_code", "deviceCode", "local_date"]


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None):
    """Parquet files arriving under ``path`` as a stream.

    ``path`` is a folder that receives new files, or a single file, which
    is then watched in its folder by name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not fs.is_directory(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Daily irradiation ------------------------------------------------------------

def irradiation_readings(telemetry: DataFrame, run: RunConfig) -> DataFrame:
    """Weather-series readings with a value, keyed by sensor and local day."""
    return (telemetry
            .where((F.col("database") != run.internal_database)
                   & F.col("measurement").endswith(run.weather_suffix)
                   & F.col(run.irradiation_field).isNotNull())
            .withColumn("time_utc", parse_utc("time"))
            .where(F.col("time_utc").isNotNull())
            .select("database", "measurement",
                    station_from_measurement("measurement", run.weather_suffix).alias("station_code"),
                    "deviceCode",
                    local_date("time_utc", run.utc_offset_hours).alias("local_date"),
                    F.col(run.irradiation_field).alias("max_qx012")))


def merge_irradiation_batch(table: VersionedTable, batch: DataFrame, batch_id: int,
                            stream: str = "daily_irradiation") -> None:
    """Merge one batch's maxima into the days it touches."""
    if batch_id <= table.last_stream_batch(stream):
        return
    maxima = batch.groupBy(*IRRADIATION_KEYS).agg(F.max("max_qx012").alias("max_qx012"))
    days = [r["local_date"] for r in maxima.select("local_date").distinct().collect()]
    current = table.read().where(F.col("local_date").isin(days)) if days else table.read().limit(0)
    merged = (current.unionByName(maxima)
              .groupBy(*IRRADIATION_KEYS).agg(F.max("max_qx012").alias("max_qx012")))
    table.replace_days(merged, days, stream_batch=(stream, batch_id))


def stream_daily_irradiation(spark: SparkSession, telemetry_path: str, table: VersionedTable,
                             checkpoint: str, run: RunConfig, files_per_batch: int | None = None,
                             until_caught_up: bool = True):
    """Start (or resume) the irradiation stream; with ``until_caught_up`` it stops when done."""
    readings = irradiation_readings(read_stream(spark, telemetry_path, schemas.TELEMETRY, files_per_batch), run)
    writer = (readings.writeStream
              .foreachBatch(lambda df, batch_id: merge_irradiation_batch(table, df, batch_id))
              .option("checkpointLocation", checkpoint))
    if until_caught_up:
        _run_to_end(writer.trigger(availableNow=True).start())
        return None
    return writer.start()


def irradiation_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, STREAM_IRRADIATION, day_column="local_date")


# History ingest ---------------------------------------------------------------

def ingest_history_batch(arrived: VersionedTable, batch: DataFrame, batch_id: int, run: RunConfig,
                         stream: str = "history_ingest") -> None:
    """Set one batch's window rows aside by day; a replayed batch is skipped."""
    if batch_id <= arrived.last_stream_batch(stream):
        return
    rows = batch.where(F.col("report_date").between(F.lit(run.window_start), F.lit(run.window_end)))
    arrived.append(rows, keep_from=run.window_start, stream_batch=(stream, batch_id))


def stream_history_ingest(spark: SparkSession, history_path: str, store: VersionedTable,
                          checkpoint: str, run: RunConfig, files_per_batch: int | None = None) -> None:
    """Stream daily inverter rows into the store until caught up.

    Rows are set aside as they arrive.  Once all have, each day that no other
    writer holds goes into the store whole, in one commit; if more of its rows
    come later, it is replaced whole again.
    """
    folder = checkpoint.rstrip("/")
    arrived = VersionedTable(spark, f"{folder}/arrived", store.schema, day_column=store.day_column)
    rows = read_stream(spark, history_path, schemas.INVERTER_HISTORY, files_per_batch)
    query = (rows.writeStream
             .foreachBatch(lambda df, batch_id: ingest_history_batch(arrived, df, batch_id, run))
             .option("checkpointLocation", f"{folder}/stream")
             .trigger(availableNow=True)
             .start())
    _run_to_end(query)
    days = [d for d in arrived.days() if run.window_start <= d <= run.window_end]
    if days:
        store.complete_streamed_days(arrived.read(), days, keep_from=run.window_start)
    else:
        store.retain_from(run.window_start)


# Loss updates -----------------------------------------------------------------

SENSORS = T.StructType([
    T.StructField("database", T.StringType()),
    T.StructField("measurement", T.StringType()),
    T.StructField("deviceCode", T.StringType()),
    T.StructField("has_value", T.BooleanType()),
    T.StructField("read_today", T.BooleanType()),
    T.StructField("max_qx012", T.DoubleType()),
])


def sensor_maxima(telemetry: DataFrame, run: RunConfig) -> DataFrame:
    """What the day's irradiation needs to know of a batch of readings: one row for each sensor."""
    value, today = F.col(run.irradiation_field), F.col("time_utc") >= wall_clock(run.local_midnight_utc)
    return (weather_series(telemetry, run).groupBy("database", "measurement", "deviceCode")
            .agg(F.max(value.isNotNull()).alias("has_value"), F.max(today).alias("read_today"),
                 F.max(F.when(today, value)).alias("max_qx012")))


def irradiation_so_far(sensors: DataFrame, run: RunConfig) -> DataFrame:
    """The daily irradiation from the ``sensor_maxima`` of all batches; repeated ones change nothing."""
    series = sensors.where("has_value").select("database", "measurement").distinct()
    return (sensors.where("read_today").join(series, ["database", "measurement"])
            .groupBy("database", "measurement", "deviceCode").agg(F.max("max_qx012").alias("max_qx012"))
            .select("database", "measurement", station_from_measurement("measurement", run.weather_suffix).alias("station_code"),
                    "deviceCode", F.lit(run.as_of).alias("date"), "max_qx012"))


class LossUpdates:
    """Republish day D's loss as today's inverter rows and telemetry arrive."""

    def __init__(self, spark: SparkSession, root: str, static: DailyInputs, loss: VersionedTable,
                 run: RunConfig):
        self.spark = spark
        self.root = root.rstrip("/")
        self.static = static
        self.loss = loss
        self.run = run
        self.today = VersionedTable(spark, f"{self.root}/arrived_today", schemas.INVERTER_TODAY)
        self.sensors = VersionedTable(spark, f"{self.root}/sensors", SENSORS)
        self.one_at_a_time = Lock()  # so that the last update has seen everything

    @cached_property
    def generation(self) -> DataFrame:
        """Generation by station and day of the window, summed once for all batches."""
        return checkpointed(DailyPlan(self.static, self.run).station_daily_generation)

    def republish(self) -> None:
        inputs = DailyInputs(self.static.station_log, self.static.devices, self.static.inverter_history,
                             self.today.read(), self.static.telemetry)
        plan = DailyPlan(inputs, self.run, precomputed={"station_daily_generation": self.generation,
                                                        "daily_irradiation": irradiation_so_far(self.sensors.read(), self.run)})
        replace_day(self.loss, plan.curtailment_loss, self.run.as_of)

    def _on_batch(self, table: VersionedTable, stream: str, relevant):
        def handle(batch: DataFrame, batch_id: int) -> None:
            with self.one_at_a_time:
                if batch_id > table.last_stream_batch(stream):
                    table.append(relevant(batch), stream_batch=(stream, batch_id))
                self.republish()
        return handle

    def run_until_caught_up(self, today_path: str, telemetry_path: str,
                            files_per_batch: int | None = None) -> None:
        """Read what has arrived since the last call, both streams side by side."""
        run, queries = self.run, []
        todays = lambda df: df.where(F.col("data_date") == F.lit(run.as_of))
        for stream, path, table, schema, relevant in (
                ("inverter_today", today_path, self.today, schemas.INVERTER_TODAY, todays),
                ("telemetry", telemetry_path, self.sensors, schemas.TELEMETRY, lambda df: sensor_maxima(df, run))):
            queries.append(read_stream(self.spark, path, schema, files_per_batch).writeStream
                           .foreachBatch(self._on_batch(table, stream, relevant))
                           .option("checkpointLocation", f"{self.root}/checkpoints/{stream}")
                           .trigger(availableNow=True)
                           .start())
        for query in queries:
            _run_to_end(query)
