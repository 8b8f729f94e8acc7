"""Reading the job's input tables.

Each table is a Parquet dataset named after the table inside one folder
(``<folder>/<name>.parquet``, a file or a directory of files).  Reads are
schema-checked at the boundary and prune to the columns the job consumes,
so the scan's ``ReadSchema`` carries only those columns and row filters
applied later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curtailwatch import schemas
from curtailwatch.config import RunConfig
from curtailwatch.sources import fs

TABLE_SCHEMAS = {
    "station_log": schemas.STATION_LOG,
    "devices": schemas.DEVICES,
    "inverter_history": schemas.INVERTER_HISTORY,
    "inverter_store": schemas.INVERTER_HISTORY,
    "inverter_today": schemas.INVERTER_TODAY,
    "telemetry": schemas.TELEMETRY,
    "limit_loss": schemas.LIMIT_LOSS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read table ``name`` from ``folder``, checked against its schema."""
    schema = schema or TABLE_SCHEMAS[name]
    return schemas.conform(spark.read.parquet(table_path(folder, name)), schema, name)


@dataclass(frozen=True)
class DailyInputs:
    """The five inputs of the daily estimate."""

    station_log: DataFrame
    devices: DataFrame
    inverter_history: DataFrame
    inverter_today: DataFrame
    telemetry: DataFrame

    NAMES = ("station_log", "devices", "inverter_history", "inverter_today", "telemetry")

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "FolderInputs":
        """The five inputs in ``folder``, each opened when a step first needs it."""
        return FolderInputs(spark, folder)

    def with_history(self, history: DataFrame) -> "DailyInputs":
        return DailyInputs(self.station_log, self.devices, history, self.inverter_today, self.telemetry)

    def map(self, fn) -> "DailyInputs":
        """Apply ``fn`` to every input (used to rescale or reorder in checks)."""
        return DailyInputs(*(fn(name, getattr(self, name)) for name in self.NAMES))


class FolderInputs:
    """Inputs read from a folder; a table that no step uses need not exist."""

    def __init__(self, spark: SparkSession, folder: str, **given: DataFrame):
        self.spark, self.folder = spark, folder
        self.__dict__.update(given)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in DailyInputs.NAMES:
            raise AttributeError(name)
        frame = read_table(self.spark, self.folder, name)
        self.__dict__[name] = frame
        return frame

    def with_history(self, history: DataFrame) -> "FolderInputs":
        opened = {n: self.__dict__[n] for n in DailyInputs.NAMES if n in self.__dict__}
        return FolderInputs(self.spark, self.folder, **{**opened, "inverter_history": history})

    def map(self, fn) -> DailyInputs:
        return DailyInputs(*(fn(name, getattr(self, name)) for name in DailyInputs.NAMES))


def latest_day(spark: SparkSession, folder: str) -> date:
    """The day a scheduled run covers: the newest of the today feed, read anew each time.

    A folder without that feed takes the newest day of the station log.
    """
    name, column = "inverter_today", "data_date"
    if not fs.exists(spark, table_path(folder, name)):
        name, column = "station_log", "report_date"
    day = spark.read.parquet(table_path(folder, name)).agg(F.max(column)).first()[0]
    if day is None:
        raise ValueError(f"{table_path(folder, name)} holds no day to run")
    return day


def scheduled_run(spark: SparkSession, folder: str, **options) -> RunConfig:
    """The scheduled run for the newest day found in ``folder``."""
    return RunConfig.scheduled(latest_day(spark, folder), **options)
