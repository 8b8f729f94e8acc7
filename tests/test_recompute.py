"""Recomputing published losses, from a table whose rows are wrong on purpose."""

from datetime import date, datetime, timedelta

from curtailwatch import schemas
from curtailwatch.config import RunConfig
from curtailwatch.plans import refresh
from curtailwatch.plans.daily import DailyPlan
from example_fleet import D, worked_fleet


def test_range_is_recomputed_and_other_days_are_kept(spark, tmp_path):
    fleet = worked_fleet()
    earlier = D - timedelta(days=1)
    fleet.today += [(earlier, *row[1:]) for row in fleet.today] + [(D - timedelta(days=2), *row[1:]) for row in fleet.today]
    inputs = fleet.inputs(spark)
    run = RunConfig.scheduled(D, run_hour_local=21)
    workspace = refresh.Workspace(spark, str(tmp_path / "w"))
    # Made up: a wrong loss for each of five days.
    days = [D - timedelta(days=n) for n in range(5)]
    wrong = [(99, d, 12345.0, datetime(2020, 1, 1)) for d in days]
    refresh.seed_table(workspace.loss, spark.createDataFrame(wrong, schemas.LIMIT_LOSS))
    table = refresh.loss_history_recompute(inputs, workspace, run, start=date(2000, 1, 1), end=earlier).collect()
    for d in days:
        found = {(r.station_code, round(r.limit_power, 6), r.updatetime) for r in table if r.report_date == d}
        if d in (earlier, D - timedelta(days=2)):
            own = DailyPlan(inputs, run.on(d)).curtailment_loss.collect()
            assert own and found == {(r.station_code, round(r.limit_power, 6), r.updatetime) for r in own}
            assert {r.updatetime for r in own} == {datetime(d.year, d.month, d.day, 21)}
        else:
            assert found == {(99, 12345.0, datetime(2020, 1, 1))}
