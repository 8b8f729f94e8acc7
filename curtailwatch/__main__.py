"""Command line: run the daily job against persistent storage.

    python -m curtailwatch daily  --tables DIR --workspace DIR [--day YYYY-MM-DD]
    python -m curtailwatch estimate --tables DIR [--day YYYY-MM-DD] [--show N]

``daily`` refreshes the snapshots and the history store under
``--workspace``, estimates the day's loss from the refreshed store and
replaces that day in the published table there.  ``estimate`` only computes
and prints the loss.  Without ``--day`` the newest day of the today feed is
used.  Options such as ``--pool-templates`` switch on the corrections.
"""

from __future__ import annotations

import argparse
from datetime import date

from curtailwatch.config import RunConfig
from curtailwatch.plans import refresh
from curtailwatch.plans.daily import DailyPlan
from curtailwatch.session import get_session
from curtailwatch.sources.tables import DailyInputs, latest_day

OPTIONS = ("pool_templates", "sensor_agg", "skip_unpredicted", "capacity_fallback")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="curtailwatch")
    parser.add_argument("command", choices=("daily", "estimate"))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--workspace", help="root of the store, snapshots and published table")
    parser.add_argument("--day", type=date.fromisoformat, help="run day (local); default: newest feed day")
    parser.add_argument("--run-hour", type=int, default=20, help="scheduled local hour of the run")
    parser.add_argument("--show", type=int, default=20)
    for option in OPTIONS:
        parser.add_argument("--" + option.replace("_", "-"), action="store_true")
    args = parser.parse_args(argv)

    spark = get_session()
    day = args.day or latest_day(spark, args.tables)
    run = RunConfig.scheduled(day, run_hour_local=args.run_hour,
                              **{o: getattr(args, o) for o in OPTIONS})
    inputs = DailyInputs.from_folder(spark, args.tables)
    if args.command == "estimate":
        DailyPlan(inputs, run).curtailment_loss.orderBy("station_code").show(args.show, truncate=False)
        return
    if not args.workspace:
        parser.error("daily needs --workspace")
    table = refresh.daily_curtailment_run(inputs, refresh.Workspace(spark, args.workspace), run)
    table.where(table.report_date == day).orderBy("station_code").show(args.show, truncate=False)


if __name__ == "__main__":
    main()
