"""The daily batch: refresh the inputs, estimate the loss, publish it.

``refresh_inputs`` scopes the stations, replaces the four snapshots (log,
devices, today's output, irradiation) and brings the history store up to
date.  ``daily_curtailment_run`` then estimates the day's loss with history
read from the refreshed store and replaces day D of the published table.
Every output is replaced by a single commit, so running either twice in a
row leaves every output as after the first run, and a run stopped part-way
can simply be started again.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curtailwatch import schemas
from curtailwatch.config import RunConfig
from curtailwatch.functions import curtailed_flag
from curtailwatch.plans.daily import DailyPlan, checkpointed
from curtailwatch.sources import history_store as hs
from curtailwatch.sources.publish import loss_table, replace_day, replace_days
from curtailwatch.sources.tables import DailyInputs
from curtailwatch.sources.versioned import VersionedTable


@dataclass
class Workspace:
    """The persistent outputs of the daily job under one root folder."""

    spark: SparkSession
    root: str

    @property
    def store(self) -> VersionedTable:
        return hs.history_store(self.spark, f"{self.root}/history_store")

    @property
    def loss(self) -> VersionedTable:
        return loss_table(self.spark, f"{self.root}/limit_loss")

    def snapshot(self, name: str, schema) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/snapshots/{name}", schema)

    @property
    def history_quarantine(self) -> tuple[VersionedTable, VersionedTable]:
        """The cleaned window history and the rows cleaning dropped, side by side."""
        return (VersionedTable(self.spark, f"{self.root}/history_clean", schemas.CLEAN_HISTORY,
                               day_column="report_date"),
                VersionedTable(self.spark, f"{self.root}/history_rejected", schemas.REJECTED_HISTORY,
                               day_column="report_date"))

    @property
    def snapshots(self) -> dict[str, VersionedTable]:
        return {
            "station_log": self.snapshot("station_log", schemas.STATION_LOG),
            "devices": self.snapshot("devices", schemas.DEVICES),
            "inverter_today": self.snapshot("inverter_today", schemas.TODAY_SNAPSHOT),
            "irradiation": self.snapshot("irradiation", schemas.IRRADIATION),
        }


def write_history_quarantine(plan: DailyPlan, workspace: Workspace) -> None:
    """Write the cleaned window history and, beside it, the rows cleaning dropped."""
    clean, rejected = workspace.history_quarantine
    run_together([partial(clean.replace_all, plan.clean_inverter_history),
                  partial(rejected.replace_all, plan.history_rejected_rows)])


def snapshot_writes(plan: DailyPlan, workspace: Workspace) -> list[Callable[[], int]]:
    """The four snapshot replacements of the run, each one commit."""
    snapshots = workspace.snapshots
    contents = {
        "station_log": plan.station_log_window.drop("curtailed"),
        "devices": plan.inverter_devices,
        "inverter_today": plan.inverter_today_snapshot,
        "irradiation": plan.daily_irradiation,
    }
    return [partial(snapshots[name].replace_all, df) for name, df in contents.items()]


def run_together(tasks: list[Callable[[], int]]) -> None:
    """Run independent writes as concurrent Spark jobs; re-raise the first failure.

    Each task commits its own table, so a failed task leaves the others'
    commits in place and its own table unchanged; rerunning is safe.
    """
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()


def refresh_inputs(inputs: DailyInputs, workspace: Workspace, run: RunConfig,
                   refresh_days: bool = False) -> DataFrame:
    """Snapshot the scoped inputs and backfill the history store; returns the store."""
    plan = DailyPlan(inputs, run)
    backfill = partial(hs.backfill_history, workspace.store, inputs.inverter_history, run,
                       refresh_days=refresh_days)
    run_together(snapshot_writes(plan, workspace) + [backfill])
    return workspace.store.read()


def estimate_from_store(inputs: DailyInputs, workspace: Workspace, run: RunConfig) -> DailyPlan:
    """The daily plan with history read from the store and the scoped inputs
    and irradiation read from the run's snapshots, instead of recomputing them."""
    snapshots = workspace.snapshots
    precomputed = {
        "station_log_window": snapshots["station_log"].read().withColumn("curtailed",
                                                                        curtailed_flag("limit_power")),
        "inverter_devices": snapshots["devices"].read(),
        "inverter_today_snapshot": snapshots["inverter_today"].read(),
        "daily_irradiation": snapshots["irradiation"].read(),
    }
    history = hs.store_history_for_run(workspace.store, run)
    return DailyPlan(inputs.with_history(history), run, precomputed=precomputed)


def daily_curtailment_run(inputs: DailyInputs, workspace: Workspace, run: RunConfig) -> DataFrame:
    """Refresh, estimate from the refreshed store, and replace day D; returns the table."""
    refresh_inputs(inputs, workspace, run)
    plan = estimate_from_store(inputs, workspace, run)
    replace_day(workspace.loss, plan.curtailment_loss, run.as_of)
    return workspace.loss.read()


def publish_daily_loss(inputs: DailyInputs, workspace: Workspace, run: RunConfig) -> DataFrame:
    """Estimate from the inputs and replace day D of the published table."""
    replace_day(workspace.loss, DailyPlan(inputs, run).curtailment_loss, run.as_of)
    return workspace.loss.read()


def window_generation(history: DataFrame, run: RunConfig) -> DataFrame:
    """The run's window of ``history``, a table of station generation by day."""
    return history.where(F.col("report_date").between(F.lit(run.window_start), F.lit(run.window_end)))


def loss_history_recompute(inputs: DailyInputs, workspace: Workspace, run: RunConfig, start: date | None = None,
                           end: date | None = None, days_per_commit: int = 7) -> DataFrame:
    """Recompute and republish the days from ``start`` to ``end``; returns the table.

    Each day is estimated as ``run`` on that day, with its own windows.  Days
    that the today feed no longer holds can't be recomputed and keep their
    published rows.  The history is summed by station and day once for all.
    Days are committed in chunks, so a restart simply redoes them.
    """
    days = [d for d in feed_days(inputs.inverter_today) if (start or d) <= d <= (end or d)]
    if days:
        whole = run.on(days[-1]).with_options(lookback=run.lookback + (days[-1] - days[0]).days)
        generation = checkpointed(DailyPlan(inputs, whole).station_daily_generation)
    for at in range(0, len(days), days_per_commit):
        runs = [run.on(d) for d in days[at:at + days_per_commit]]
        losses = [DailyPlan(inputs, r, precomputed={"station_daily_generation": window_generation(generation, r)})
                  .curtailment_loss for r in runs]
        replace_days(workspace.loss, reduce(DataFrame.unionByName, losses), [r.as_of for r in runs])
    return workspace.loss.read()


def feed_days(inverter_today: DataFrame) -> list[date]:
    """Days present in the today feed (one row per day reaches the driver)."""
    days = inverter_today.where("data_date is not null").select("data_date").distinct()
    return sorted(r["data_date"] for r in days.collect())


def seed_table(table: VersionedTable, rows: DataFrame) -> VersionedTable:
    """Start ``table`` with ``rows`` (an existing store or published table)."""
    table.append(rows)
    return table


def expire_only(workspace: Workspace, run: RunConfig) -> DataFrame:
    """Expire the store's old days; returns the store."""
    hs.expire_history(workspace.store, run)
    return workspace.store.read()
