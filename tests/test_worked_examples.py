"""The hand-worked example fleet: reference days and losses per station."""

import math

import pytest

from curtailwatch.plans.daily import DailyPlan
from example_fleet import EXPECTED, RUN, Fleet, day, worked_fleet


@pytest.fixture(scope="module")
def plan(spark):
    return DailyPlan(worked_fleet().inputs(spark), RUN)


def test_reference_days(plan):
    got = sorted((r.station_code, r.report_date, r.type) for r in plan.reference_days.collect())
    want = sorted((s, day(n), t) for s, (days, _) in EXPECTED.items() for n, t in days)
    assert got == want


def test_losses(plan):
    got = {r.station_code: r.limit_power for r in plan.curtailment_loss.collect()}
    want = {s: loss for s, (_, loss) in EXPECTED.items() if loss is not None}
    assert sorted(got) == sorted(want)
    for station, loss in want.items():
        assert math.isclose(got[station], loss, rel_tol=1e-7), station


def test_run_stamp_and_day(plan):
    rows = plan.curtailment_loss.collect()
    assert {r.report_date for r in rows} == {RUN.as_of}
    assert {r.updatetime for r in rows} == {RUN.run_stamp}


def test_regression_fit_of_station_4(plan):
    fit = {r.station_code: r for r in plan.station_regression_fit.collect()}
    assert math.isclose(fit[4].r_square, 0.996806, rel_tol=1e-5)
    scored = {(r.station_code, r.report_date): r for r in plan.scored_candidates.collect()}
    d3 = scored[(4, day(3))]
    assert math.isclose(d3.power_deviation, 0.006944, rel_tol=1e-3)
    assert math.isclose(d3.qx_deviation, 0.020408, rel_tol=1e-4)


def test_tiers(plan):
    tiers = {r.station_code: (r.days, r.tier, r.capacity_method) for r in plan.station_tiers.collect()}
    assert tiers[3] == (8, 7, False)
    assert tiers[4] == (31, 30, False)
    assert tiers[6] == (60, 30, True)
    assert tiers[11] == (61, 30, False)


@pytest.mark.parametrize("option,station,loss", [
    ("pool_templates", 7, 50.0),
    ("skip_unpredicted", 8, 160.0),
])
def test_corrections(spark, option, station, loss):
    plan = DailyPlan(worked_fleet().inputs(spark), RUN.with_options(**{option: True}))
    got = {r.station_code: r.limit_power for r in plan.curtailment_loss.collect()}
    assert math.isclose(got[station], loss, rel_tol=1e-9)


def test_station_curtailed_almost_every_day_gets_both_methods(spark):
    fleet = Fleet().station(1, [n for n in range(0, 61) if n != 3], [3])
    plan = DailyPlan(fleet.inputs(spark), RUN)
    rows = sorted((r.method, r.limit_power) for r in plan.station_loss_by_method.collect())
    assert [m for m, _ in rows] == ["capacity", "template"]
    assert math.isclose(rows[0][1], 300.0) and math.isclose(rows[1][1], 260.0)
