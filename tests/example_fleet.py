"""A small hand-built fleet with losses worked out by hand.

Run day D is 2024-01-30.  Every station has a template inverter T
(capacity 100) and two ordinary inverters A (100) and B (50) unless a
variation says otherwise; uncurtailed days log 3.0, 5.0 and 4.0 kWh/m² on
D-4, D-3 and D-2.  All names and values are made up for the tests.
"""

from __future__ import annotations

from datetime import date, timedelta

from curtailwatch import schemas
from curtailwatch.config import RunConfig
from curtailwatch.sources.tables import DailyInputs

D = date(2024, 1, 30)
RUN = RunConfig.scheduled(D)

INVERTERS = {"T": (1, 100.0), "A": (0, 100.0), "B": (0, 50.0)}
HISTORY = {"T": (300.0, 500.0, 400.0), "A": (240.0, 450.0, 320.0), "B": (150.0, 250.0, 200.0)}
TODAY = {"T": 400.0, "A": 200.0, "B": 100.0}
RESOURCE = {4: 3.0, 3: 5.0, 2: 4.0}


def day(n: int) -> date:
    return D - timedelta(days=n)


class Fleet:
    """Rows of the five inputs, built station by station."""

    def __init__(self):
        self.log, self.devices, self.history, self.today, self.telemetry = [], [], [], [], []

    def station(self, code: int, curtailed: range | list[int], uncurtailed: list[int],
                sensor: float | None = 4900.0, templates=("T",), today=None, no_history=(),
                log_resource=None):
        for n in curtailed:
            self.log.append((code, f"Station {code}", day(n), 4.0, 100.0, 1))
        for n in uncurtailed:
            value = (log_resource or RESOURCE)[n]
            self.log.append((code, f"Station {code}", day(n), value, 0.0, 1))
        today = {**TODAY, **(today or {})}
        for name, (_, capacity) in INVERTERS.items():
            device = f"{code}-{name}"
            flag = 1 if name in templates else 0
            self.devices.append((code, device, f"Inverter {name}", 201, flag, capacity))
            if name not in no_history:
                for n, gen in zip((4, 3, 2), HISTORY[name]):
                    self.history.append((code, device, day(n), capacity, gen))
            self.today.append((D, code, device, f"Station {code}", f"Inverter {name}", capacity, today[name]))
        if sensor is not None:
            for hour, value in ((2, sensor * 0.2), (6, sensor), (9, sensor * 0.9)):
                self.telemetry.append(("s0", f"S{code}M203PT10M", f"2024-01-30T{hour:02d}:00:00Z",
                                       f"{code}-W", value))
        return self

    def inputs(self, spark) -> DailyInputs:
        return DailyInputs(
            station_log=spark.createDataFrame(self.log, schemas.STATION_LOG),
            devices=spark.createDataFrame(self.devices, schemas.DEVICES),
            inverter_history=spark.createDataFrame(self.history, schemas.INVERTER_HISTORY),
            inverter_today=spark.createDataFrame(self.today, schemas.INVERTER_TODAY),
            telemetry=spark.createDataFrame(self.telemetry, schemas.TELEMETRY),
        )


def worked_fleet() -> Fleet:
    """The eleven example stations; expected results in ``EXPECTED``."""
    f = Fleet()
    f.station(1, [1], [3, 2])
    f.station(2, [1], [3, 2], sensor=8000.0)
    f.station(3, range(4, 12), [3, 2])
    f.station(4, range(5, 36), [4, 3, 2])
    f.station(5, range(5, 36), [4, 3, 2], sensor=8000.0)
    f.station(6, range(1, 61), [])
    f.station(7, range(1, 61), [], templates=("T", "A"))
    f.station(8, [1], [3, 2], no_history=("B",))
    f.station(9, [1], [3, 2], today={"A": 400.0, "B": 200.0})
    f.station(10, [1], [3, 2], sensor=None)
    f.station(11, range(0, 61), [])
    return f


# station -> (reference days as (days before D, type), loss or None)
EXPECTED = {
    1: ([(3, 0)], 260.0),
    2: ([(2, 0)], 220.0),
    3: ([(3, 7), (2, 7)], 242.2222222),
    4: ([(3, 30)], 260.0),
    5: ([(4, 7), (3, 7), (2, 7)], 236.6666667),
    6: ([], 300.0),
    7: ([], 800.0),
    8: ([(3, 0)], 60.0),
    9: ([(3, 0)], None),
    10: ([(2, 0)], 220.0),
    11: ([], None),
}
