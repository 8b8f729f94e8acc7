"""Randomly generated small fleets: the Spark job against its SQL on the same tables.

Every fleet is made up for the test.  Generated rows include the awkward
cases on purpose: null and negative curtailment, days logged twice, stations
with no, one or two sensors, null and zero capacities, templates missing,
inverters unknown to the master and non-positive history.
"""

import random
from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from curtailwatch import jobs, schemas
from curtailwatch.operators.reference_sql import reference_sql
from rowcompare import diff_rows, duckdb_over

D = date(2024, 1, 30)


def maybe(rng, value, p_null=0.1):
    return None if rng.random() < p_null else value


def make_fleet(seed: int):
    rng = random.Random(seed)
    log, devices, history, today, telemetry = [], [], [], [], []
    for station in range(1, rng.randint(4, 9)):
        code = 500 + station
        curtailed_n = rng.choice([0, 1, 3, 7, 8, 15, 30, 31, 45, 60, 60, 60, 61])
        curtailed = set(rng.sample(range(0, 61), min(curtailed_n, 61)))
        all_checked = curtailed_n == 60 and rng.random() < 0.7
        if all_checked:
            curtailed = set(range(1, 61))
        for n in range(0, 61):
            if n not in curtailed and rng.random() < 0.3:
                continue
            limit = rng.choice([100.0, -20.0]) if n in curtailed else maybe(rng, 0.0, 0.15)
            row = (code, f"Station {code} ", D - timedelta(days=n), maybe(rng, round(rng.uniform(2, 7), 3)),
                   limit, 1 if all_checked else rng.choice([1, 1, 1, 1, 0, None]))
            log.append(row)
            if not all_checked and rng.random() < 0.05:
                log.append(row)
        inverters = rng.randint(1, 5)
        for k in range(inverters):
            device = f"{code}-{k:02d}"
            flag = rng.choice([1, 0, 0, 0, None]) if k else rng.choice([1, 1, 0])
            capacity = rng.choice([50.0, 100.0, 225.0, 0.0, None]) if rng.random() < 0.15 else rng.choice([50.0, 100.0, 225.0])
            devices.append((code, device, f"Inverter {k}", rng.choice([201, 206, 206, 203]), flag, capacity))
            if rng.random() < 0.05:
                devices.append(devices[-1])
            scale = rng.uniform(3.0, 5.0)
            for n in range(1, 62):
                if rng.random() < 0.1:
                    continue
                energy = maybe(rng, round(scale * (capacity or 100.0) * rng.uniform(0.7, 1.3), 2), 0.05)
                if energy is not None and rng.random() < 0.03:
                    energy = rng.choice([0.0, -5.0])
                history.append((code, device, D - timedelta(days=n), maybe(rng, capacity, 0.05), energy))
            for d in (D - timedelta(days=1), D):
                today.append((d, code, device, f"Station {code}", f"Inverter {k}", maybe(rng, capacity, 0.05),
                              maybe(rng, round(scale * 90 * rng.uniform(0.3, 1.2), 2), 0.05)))
        if rng.random() < 0.3:
            today.append((D, code, f"{code}-XX", None, None, 80.0, 300.0))
        for sensor in range(rng.choice([0, 1, 1, 2])):
            peak = rng.uniform(2000, 8000)
            for hour in range(0, 13, 2):
                telemetry.append((rng.choice(["s0", "s1"]) if sensor else "s0", f"S{code}M203PT10M",
                                  f"2024-01-{29 + (hour + 16) // 24:02d}T{(hour + 16) % 24:02d}:00:00Z",
                                  f"{code}-W{sensor}", maybe(rng, peak * (hour + 1) / 13, 0.1)))
    return log, devices, history, today, telemetry


@settings(max_examples=6, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(min_value=0, max_value=2**31))
def test_random_fleet_matches_sql(spark, tmp_path_factory, seed):
    folder = str(tmp_path_factory.mktemp("fleet"))
    log, devices, history, today, telemetry = make_fleet(seed)
    for name, rows, schema in (("station_log", log, schemas.STATION_LOG), ("devices", devices, schemas.DEVICES),
                               ("inverter_history", history, schemas.INVERTER_HISTORY),
                               ("inverter_today", today, schemas.INVERTER_TODAY),
                               ("telemetry", telemetry, schemas.TELEMETRY)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    con = duckdb_over(folder)
    for name in ("reference_days", "template_method_loss", "capacity_method_loss", "curtailment_loss"):
        df = getattr(jobs, name)(spark, folder)
        want = con.sql(reference_sql(name)).fetchall()
        problems = diff_rows([tuple(r) for r in df.collect()], want, rel=1e-9)
        assert not problems, (seed, name, problems)
