"""Fixed schemas of the job's tables, checked where data enters.

Sources are read by column name, never by position.  ``conform`` checks that
every required column is present with a type that can be widened safely to
the declared one, casts it, and drops every other column, so later steps can
rely on names and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATION_LOG = T.StructType([
    T.StructField("station_code", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("resource_value", T.DoubleType()),
    T.StructField("limit_power", T.DoubleType()),
    T.StructField("check_status", T.IntegerType()),
])

STATION_LOG_FULL = T.StructType(STATION_LOG.fields + [T.StructField("remark", T.StringType())])

DEVICES = T.StructType([
    T.StructField("station_code", T.LongType()),
    T.StructField("device_full_code", T.StringType()),
    T.StructField("device_name", T.StringType()),
    T.StructField("device_type_code", T.IntegerType()),
    T.StructField("template_machine", T.IntegerType()),
    T.StructField("device_capacity", T.DoubleType()),
])

INVERTER_HISTORY = T.StructType([
    T.StructField("station_code", T.LongType()),
    T.StructField("device_code", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("device_capacity", T.DoubleType()),
    T.StructField("inverter_actual_power", T.DoubleType()),
])

INVERTER_TODAY = T.StructType([
    T.StructField("data_date", T.DateType()),
    T.StructField("station_code", T.LongType()),
    T.StructField("device_full_code", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("device_name", T.StringType()),
    T.StructField("device_capacity", T.DoubleType()),
    T.StructField("daily_gen", T.DoubleType()),
])

TODAY_SNAPSHOT = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("station_code", T.LongType()),
    T.StructField("device_full_code", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("device_name", T.StringType()),
    T.StructField("device_capacity", T.DoubleType()),
    T.StructField("daily_gen", T.DoubleType()),
])

CLEAN_HISTORY = T.StructType([
    T.StructField("station_code", T.LongType()),
    T.StructField("device_full_code", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("device_capacity", T.DoubleType()),
    T.StructField("inverter_actual_power", T.DoubleType()),
])

REJECTED_HISTORY = T.StructType(INVERTER_HISTORY.fields + [T.StructField("reason", T.StringType())])

TELEMETRY = T.StructType([
    T.StructField("database", T.StringType()),
    T.StructField("measurement", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("deviceCode", T.StringType()),
    T.StructField("QX012_Max", T.DoubleType()),
])

IRRADIATION = T.StructType([
    T.StructField("database", T.StringType()),
    T.StructField("measurement", T.StringType()),
    T.StructField("station_code", T.LongType()),
    T.StructField("deviceCode", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("max_qx012", T.DoubleType()),
])

LIMIT_LOSS = T.StructType([
    T.StructField("station_code", T.LongType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("limit_power", T.DoubleType()),
    T.StructField("updatetime", T.TimestampNTZType()),
])

REFERENCE_DAYS = T.StructType([
    T.StructField("station_code", T.LongType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("type", T.IntegerType()),
])

# Source widenings accepted at the boundary: integers and decimals widen to
# the declared numeric type; a zone-aware timestamp is read as its wall clock.
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def _compatible(source: T.DataType, target: T.DataType) -> bool:
    if isinstance(source, type(target)):
        return True
    if isinstance(target, (T.LongType, T.IntegerType)):
        return isinstance(source, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    if isinstance(target, T.DoubleType):
        return isinstance(source, _NUMERIC)
    if isinstance(target, T.TimestampNTZType):
        return isinstance(source, (T.TimestampType, T.TimestampNTZType))
    return False


class SchemaMismatch(ValueError):
    """A source table lacks a required column or has an unusable type."""


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Check ``df`` against ``schema`` and return exactly its columns, cast.

    Raises ``SchemaMismatch`` naming the table and column when a required
    column is missing or has a type that cannot be widened safely.  Only the
    analysed schema is inspected; no data is read.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name}")
        elif not _compatible(present[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {present[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select([
        F.col(f.name) if present[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def empty(spark, schema: T.StructType) -> DataFrame:
    """A typed empty DataFrame."""
    return spark.createDataFrame([], schema)
