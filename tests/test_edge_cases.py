"""Thresholds, ties, missing values and degenerate inputs, on small made-up fleets."""

import math
from datetime import date

import pytest

from curtailwatch import schemas
from curtailwatch.plans.daily import DailyPlan
from example_fleet import D, RUN, Fleet, day


def plan_of(spark, fleet, run=RUN):
    return DailyPlan(fleet.inputs(spark), run)


def refs(plan):
    return sorted((r.station_code, r.report_date, r.type) for r in plan.reference_days.collect())


def test_tier_bounds(spark):
    f = Fleet()
    for code, n in ((1, 7), (2, 8), (3, 30), (4, 31)):
        f.station(code, range(5, 5 + n), [3, 2])
    tiers = {r.station_code: r.tier for r in plan_of(spark, f).station_tiers.collect()}
    assert tiers == {1: 0, 2: 7, 3: 7, 4: 30}


def test_null_and_negative_curtailment(spark):
    f = Fleet().station(1, [], [3, 2]).station(2, [], [3, 2])
    f.log.append((1, "Station 1", day(1), 4.0, None, 1))
    f.log.append((2, "Station 2", day(1), 4.0, -12.0, 1))
    plan = plan_of(spark, f)
    assert [r.station_code for r in plan.curtailed_stations.collect()] == [2]
    assert [(r.station_code, r.days) for r in plan.curtailed_day_count.collect()] == [(2, 1)]


def test_curtailed_only_on_unchecked_rows(spark):
    f = Fleet().station(1, [], [3, 2])
    f.log.append((1, "Station 1", day(1), 4.0, 50.0, 0))
    plan = plan_of(spark, f)
    assert [r.station_code for r in plan.curtailed_stations.collect()] == [1]
    assert plan.station_tiers.count() == 0
    assert plan.curtailment_loss.count() == 0


@pytest.mark.parametrize("logged,sensor,closest", [(5.25, 5000.0, True), (4.2, 4000.0, False)])
def test_tolerance_is_exact(spark, logged, sensor, closest):
    f = Fleet().station(1, [1], [3, 2], sensor=sensor, log_resource={3: logged, 2: 9.0})
    choice = plan_of(spark, f).simple_rule_choices.collect()[0]
    assert choice.closest is closest
    assert choice.report_date == (day(3) if closest else day(2))


def test_equal_deviations_break_ties_by_date(spark):
    f = Fleet()
    f.station(1, [1], [4, 3, 2], log_resource={4: 4.9, 3: 4.9, 2: 9.0})
    # Tier 7 with nine candidates: five exact days, then three tied for two slots.
    resource = {n: 4.9 for n in range(2, 7)} | {7: 5.0, 8: 5.0, 9: 5.0, 10: 8.0}
    f.station(2, range(11, 19), list(range(2, 11)), log_resource=resource)
    got = refs(plan_of(spark, f))
    assert [r for r in got if r[0] == 1] == [(1, day(4), 0)]
    assert [r[1] for r in got if r[0] == 2] == sorted(day(n) for n in range(2, 9))


def test_two_sensors_fill_two_slots(spark):
    f = Fleet().station(1, range(5, 13), [3])
    f.telemetry.append(("s0", "S1M203PT10M", "2024-01-30T06:00:00Z", "1-V", 4800.0))
    plan = plan_of(spark, f)
    assert refs(plan) == [(1, day(3), 7), (1, day(3), 7)]
    assert [(r.station_code, r.sensors) for r in plan.multi_sensor_stations.collect()] == [(1, 2)]


def test_days_logged_as_zero_rank_last_without_sensor(spark):
    f = Fleet().station(1, range(10, 18), [2, 3, 4], sensor=None, log_resource={2: 0.0, 3: 5.0, 4: 3.0})
    for n in range(5, 10):
        f.log.append((1, "Station 1", day(n), 2.0, 0.0, 1))
    days = [r.report_date for r in plan_of(spark, f).reference_days_nearest.collect()]
    assert len(days) == 7 and day(2) not in days


@pytest.mark.parametrize("uncurtailed,log_resource", [([3], None), ([4, 3, 2], {4: 4.0, 3: 4.0, 2: 4.0})])
def test_degenerate_regression_falls_back(spark, uncurtailed, log_resource):
    f = Fleet().station(1, range(5, 36), uncurtailed, log_resource=log_resource)
    plan = plan_of(spark, f)
    assert plan.reference_days_regression.count() == 0
    assert {r.type for r in plan.reference_days.collect()} == {7}


def test_two_identical_points_fit_perfectly(spark):
    f = Fleet().station(1, range(5, 36), [3])
    f.log.append((1, "Station 1", day(3), 5.0, 0.0, 1))
    fit = plan_of(spark, f).station_regression_fit.collect()[0]
    assert (fit.n, fit.slope, fit.r_square) == (2, 0.0, 1.0)
    assert fit.intercept == 1200.0


def test_station_without_template_gets_no_row(spark):
    f = Fleet().station(1, [1], [3, 2], templates=())
    plan = plan_of(spark, f)
    assert plan.curtailment_loss.count() == 0
    assert [r.station_code for r in plan.stations_without_template.collect()] == [1]


def test_unregistered_inverter_counts_for_capacity_only(spark):
    f = Fleet().station(6, range(1, 61), [])
    f.today.append((D, 6, "6-X", "Station 6", "Inverter X", 50.0, 100.0))
    plan = plan_of(spark, f)
    loss = {r.method: r.limit_power for r in plan.station_loss_by_method.collect()}
    # Total capacity 300: 300 / 100 * 400 - (700 + 100).
    assert math.isclose(loss["capacity"], 400.0)
    assert [(r.device_full_code, r.rows) for r in plan.unregistered_inverters.collect()] == [("6-X", 1)]


def test_zero_capacity_gives_null_not_error(spark):
    f = Fleet().station(6, range(1, 61), [])
    f.today = [(d, s, code, sn, dn, 0.0 if code.endswith("-T") else cap, gen)
               for d, s, code, sn, dn, cap, gen in f.today]
    plan = plan_of(spark, f)
    rows = plan.capacity_method_loss.collect()
    assert rows[0].expected == 0.0
    assert plan.curtailment_loss.count() == 0


def test_readings_around_local_midnight(spark):
    f = Fleet().station(1, [1], [3, 2], sensor=None)
    f.telemetry += [("s0", "S1M203PT10M", "2024-01-29T15:59:59Z", "1-W", 9000.0),
                    ("s0", "S1M203PT10M", "2024-01-29T16:00:00Z", "1-W", 100.0),
                    ("_internal", "S1M203PT10M", "2024-01-30T02:00:00Z", "1-W", 9000.0),
                    ("s0", "S1M203PT1H", "2024-01-30T02:00:00Z", "1-W", 9000.0),
                    ("s0", "S1M201PT10M", "2024-01-30T02:00:00Z", "1-W", 9000.0),
                    ("s1", "S1M203PT10M", "2024-01-30T02:00:00Z", "1-Z", None),
                    ("s0", "S1M203PT10M", "2024-01-30T12:00:01Z", "1-W", 9000.0)]
    plan = plan_of(spark, f)
    got = [(r.database, r.deviceCode, r.max_qx012) for r in plan.daily_irradiation.collect()]
    assert got == [("s0", "1-W", 100.0)]
    assert [(r.database, r.measurement) for r in plan.weather_series_catalog.collect()] == [("s0", "S1M203PT10M")]


def test_no_curtailed_station_gives_typed_empty_result(spark):
    f = Fleet().station(1, [], [3, 2])
    loss = plan_of(spark, f).curtailment_loss
    assert loss.count() == 0
    assert [(f.name, f.dataType) for f in loss.schema] == [(f.name, f.dataType) for f in schemas.LIMIT_LOSS]


def test_session_time_zone_does_not_matter(spark):
    f = Fleet().station(1, [1], [3, 2])
    base = sorted(map(tuple, plan_of(spark, f).curtailment_loss.collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("America/New_York", "Asia/Kathmandu"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert sorted(map(tuple, plan_of(spark, f).curtailment_loss.collect())) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_run_config_windows():
    assert RUN.window_start == date(2023, 12, 1) and RUN.window_end == date(2024, 1, 29)
    assert len(RUN.window_days()) == 60
    assert RUN.now.isoformat() == "2024-01-30T12:00:00"
    assert RUN.local_midnight_utc.isoformat() == "2024-01-29T16:00:00"
