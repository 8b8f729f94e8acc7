"""Run parameters of the daily curtailment job.

Every rule constant lives in one frozen object, so a run is fully described
by its ``RunConfig`` and no step reads a clock.  The named corrections at the
bottom are off by default: by default the job computes the standard daily
estimate, including its known weaknesses.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one daily run.

    ``as_of`` is the local day D whose loss is estimated.  ``now`` is the
    moment of the run in UTC (zone-free); telemetry later than ``now`` is
    ignored so that replaying a past day sees no later readings.
    ``run_stamp`` is the local wall-clock time written to ``updatetime``.
    """

    as_of: date
    now: datetime
    run_stamp: datetime
    utc_offset_hours: int = 8
    lookback: int = 60
    tier_low: int = 7
    tier_high: int = 30
    nearest_k: int = 7
    r2_min: float = 0.9
    tolerance: float = 0.05
    deviation_digits: int = 9
    inverter_types: tuple[int, ...] = (201, 206)
    weather_suffix: str = "203PT10M"
    internal_database: str = "_internal"
    irradiation_field: str = "QX012_Max"
    telemetry_hours: int = 24
    # Per-station tables are broadcast only when the curtailed stations,
    # which bound every one of them, number at most this many; beyond it
    # the join strategy is left to adaptive execution.
    broadcast_station_limit: int = 2_000_000
    # Corrections, off by default.
    pool_templates: bool = False
    sensor_agg: bool = False
    skip_unpredicted: bool = False
    capacity_fallback: bool = False

    @classmethod
    def scheduled(cls, as_of: date, run_hour_local: int = 20, **kwargs) -> "RunConfig":
        """The run of day ``as_of`` at its scheduled local hour.

        The daily job runs in the evening; a replay of a past day uses the
        same schedule, so ``now`` and the stamp depend only on the day.
        """
        offset = kwargs.get("utc_offset_hours", 8)
        local = datetime.combine(as_of, time(run_hour_local))
        return cls(as_of=as_of, now=local - timedelta(hours=offset), run_stamp=local, **kwargs)

    def on(self, day: date) -> "RunConfig":
        """The same run on another day: same hour, rules and options."""
        shift = self.as_of - day
        return replace(self, as_of=day, now=self.now - shift, run_stamp=self.run_stamp - shift)

    def with_options(self, **kwargs) -> "RunConfig":
        return replace(self, **kwargs)

    @property
    def utc_offset(self) -> timedelta:
        return timedelta(hours=self.utc_offset_hours)

    @property
    def window_start(self) -> date:
        """D minus the lookback: first day of the history window."""
        return self.as_of - timedelta(days=self.lookback)

    @property
    def window_end(self) -> date:
        """D-1: last day of the history window."""
        return self.as_of - timedelta(days=1)

    @property
    def telemetry_from(self) -> datetime:
        """Exclusive lower bound of the telemetry read, in UTC."""
        return self.now - timedelta(hours=self.telemetry_hours)

    @property
    def local_midnight_utc(self) -> datetime:
        """Local midnight of D, expressed in UTC."""
        return datetime.combine(self.as_of, time(0)) - self.utc_offset

    def window_days(self) -> list[date]:
        """Every day from D-lookback to D-1, oldest first."""
        return [self.window_start + timedelta(days=i) for i in range(self.lookback)]
