"""Scalar column expressions used by the daily job.

Division always goes through ``try_divide``: a zero or missing divisor gives
NULL instead of an error (ANSI mode) or an infinity, and NULL then fails every
threshold and drops out of every positive-loss filter.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def curtailed_flag(limit_power: ColumnOrName) -> Column:
    """A logged day is curtailed when its curtailment amount is not 0.

    Negative amounts (corrections) count as curtailed; a missing amount
    reads as 0 and does not.
    """
    return F.coalesce(_col(limit_power), F.lit(0.0)) != 0


def parse_utc(text: ColumnOrName) -> Column:
    """Parse whole-second ISO text such as ``2024-01-29T16:00:00Z``.

    The result is a zone-free timestamp holding the UTC wall clock, so the
    session time zone never changes it.  Malformed text gives NULL.
    """
    cleaned = F.regexp_replace(F.regexp_replace(_col(text), "T", " "), "Z$", "")
    return F.when(
        _col(text).rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"),
        cleaned.try_cast("timestamp_ntz"),
    )


def wall_clock(moment) -> Column:
    """A zone-free timestamp literal for a naive ``datetime``.

    Built from text, so neither the session nor the machine time zone can
    shift it (a plain ``lit(datetime)`` is a zone-aware instant).
    """
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def local_time(utc: ColumnOrName, offset_hours: int) -> Column:
    """Shift a zone-free UTC timestamp to the stations' local wall clock."""
    return _col(utc) + F.make_dt_interval(F.lit(0), F.lit(offset_hours))


def local_date(utc: ColumnOrName, offset_hours: int) -> Column:
    """Local calendar day of a zone-free UTC timestamp."""
    return F.to_date(local_time(utc, offset_hours))


def station_from_measurement(measurement: ColumnOrName, suffix: str = "203PT10M") -> Column:
    """Station code carried in a series name such as ``S1001M203PT10M``.

    Every ``S`` is removed, then ``M<suffix>``; the rest is read as a 64-bit
    integer, or NULL when it is not one.
    """
    no_s = F.replace(_col(measurement), F.lit("S"), F.lit(""))
    return F.replace(no_s, F.lit("M" + suffix), F.lit("")).try_cast("bigint")


def scale_irradiation(wh_per_m2: ColumnOrName) -> Column:
    """Wh/m² from the sensors to kWh/m² as logged."""
    return _col(wh_per_m2) / F.lit(1000.0)


def relative_deviation(value: ColumnOrName, base: ColumnOrName) -> Column:
    """``|(value - base) / base|``; NULL when the base is 0 or missing.

    The operation order is kept as written: thresholds compare the value
    exactly as computed, with no epsilon.
    """
    return F.abs(F.try_divide(_col(value) - _col(base), _col(base)))


def equivalent_hours(generation: ColumnOrName, capacity: ColumnOrName) -> Column:
    """Generation divided by capacity; NULL for a zero or missing capacity."""
    return F.try_divide(_col(generation), _col(capacity))


def expected_generation(own_hours: ColumnOrName, template_hours: ColumnOrName,
                        today_hours: ColumnOrName, capacity: ColumnOrName) -> Column:
    """``capacity * (own_hours / template_hours * today_hours)``."""
    return _col(capacity) * (F.try_divide(_col(own_hours), _col(template_hours)) * _col(today_hours))


def capacity_scaled_generation(total_capacity: ColumnOrName, capacity: ColumnOrName,
                               generation: ColumnOrName) -> Column:
    """``total_capacity / capacity * generation``; NULL for a zero capacity."""
    return F.try_divide(_col(total_capacity), _col(capacity)) * _col(generation)


def energy_loss(expected: ColumnOrName, actual: ColumnOrName) -> Column:
    """Expected minus actual generation; negative when the station beat the estimate."""
    return _col(expected) - _col(actual)


def file_date(file_name: ColumnOrName, prefix: str = "inverter_d_", suffix: str = ".csv") -> Column:
    """Date carried in a daily file name such as ``inverter_d_20240130.csv``.

    NULL when the name does not follow the pattern.
    """
    pattern = "^" + prefix.replace(".", r"\.") + r"(\d{8})" + suffix.replace(".", r"\.") + "$"
    digits = F.regexp_extract(_col(file_name), pattern, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def date_spine(spark, start: date, end: date, name: str = "report_date"):
    """One row per day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))
