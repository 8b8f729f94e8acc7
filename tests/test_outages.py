"""Silent sensors: batches, restarts and late readings give what plain Python finds over all readings."""

import os
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from curtailwatch import jobs, schemas
from curtailwatch.config import RunConfig
from curtailwatch.sources.tables import read_table
from curtailwatch.streaming.outages import covered_table, watch_sensors

D = date(2026, 5, 20)
RUN = RunConfig.scheduled(D)
MIDNIGHT, NOW, SHIFT = datetime(2026, 5, 19, 16), datetime(2026, 5, 20, 12), timedelta(hours=8)


def expected(rows):
    """Outages of all sensors; ``rows`` are (database, measurement, time, deviceCode, irradiation)."""
    times = defaultdict(set)
    for database, series, time, device, value in rows:
        if database != "_internal" and series.endswith("203PT10M"):
            own = times[database, series, device]
            at = datetime.strptime(time, "%Y-%m-%dT%H:%M:%SZ")
            if value is not None and MIDNIGHT <= at <= NOW:
                own.add(at)
    found = set()
    for (database, series, device), own in times.items():
        ends = [MIDNIGHT, *sorted(own), NOW]
        station = int(series.replace("S", "").replace("M203PT10M", ""))
        for k, (a, b) in enumerate(zip(ends, ends[1:])):
            if b - a > timedelta(minutes=20):
                found.add((database, series, device, station, a + SHIFT, b + SHIFT, k == len(own)))
    return found


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_outages_of_the_telemetry(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {name}")
    want = expected(map(tuple, read_table(spark, folder, "telemetry").select("database", "measurement", "time", "deviceCode", "QX012_Max").collect()))
    found = [tuple(r) for r in jobs.sensor_outages(spark, folder, RUN).collect()]
    assert want and len(found) == len(set(found)) and set(found) == want


def test_late_readings_restarts_and_replayed_batches(spark, tmp_path):
    # Made-up readings of three sensors; one never has a value, and one is heard only on an earlier day.
    rng = random.Random(1)
    text = lambda minutes: (MIDNIGHT + timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = [("s0", "S7M203PT10M", text(10 * k), "7-W", 1.0) for k in range(121) if rng.random() < 0.5]
    rows += [("s0", "S8M203PT10M", text(50), "8-W", None), ("s1", "S9M203PT10M", text(-5000), "9-W", 3.0),
             ("_internal", "S7M203PT10M", text(0), "7-W", 1.0), ("s0", "S7M203PT1H", text(0), "7-W", 1.0)]
    rng.shuffle(rows)
    source, covered = str(tmp_path / "telemetry"), covered_table(spark, str(tmp_path / "covered"))
    seen = []
    for at in range(0, len(rows), 25):  # each call is a restart; later files bring earlier readings, and some again
        arrived = rows[max(0, at - 3):at + 25]
        seen += arrived
        spark.createDataFrame(arrived, schemas.TELEMETRY).repartition(2).write.mode("append").parquet(source)
        found = watch_sensors(spark, source, covered, str(tmp_path / "checkpoint"), RUN, files_per_batch=1)
        assert {tuple(r) for r in found.collect()} == expected(seen)
    again = watch_sensors(spark, source, covered, str(tmp_path / "other"), RUN)  # a lost checkpoint replays everything
    assert {tuple(r) for r in again.collect()} == expected(rows)
