"""Column-level building blocks of the job, all JVM-side built-ins.

Each helper returns a ``Column``; none is a Python UDF, so every expression
stays inside whole-stage code generation.
"""

from curtailwatch.functions.columns import (
    capacity_scaled_generation,
    curtailed_flag,
    date_spine,
    energy_loss,
    equivalent_hours,
    expected_generation,
    file_date,
    local_date,
    local_time,
    parse_utc,
    relative_deviation,
    scale_irradiation,
    station_from_measurement,
    wall_clock,
)

__all__ = [
    "capacity_scaled_generation",
    "curtailed_flag",
    "date_spine",
    "energy_loss",
    "equivalent_hours",
    "expected_generation",
    "file_date",
    "local_date",
    "local_time",
    "parse_utc",
    "relative_deviation",
    "scale_irradiation",
    "station_from_measurement",
    "wall_clock",
]
