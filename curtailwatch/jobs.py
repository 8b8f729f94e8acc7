"""Runnable jobs over a folder of input tables.

Every function here takes ``(spark, folder)``: ``folder`` holds the input
tables as ``<name>.parquet``.  The run day is the newest day of the today
feed and the run time is that day's scheduled evening run (see
``RunConfig.scheduled``); pass ``run=`` to choose another.  Each function
returns a lazy DataFrame; the caller decides when to act on it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curtailwatch.config import RunConfig
from curtailwatch.functions import curtailed_flag
from curtailwatch.operators import reports, trends
from curtailwatch.operators.like_weather import irradiation_cross_check as cross_check
from curtailwatch.operators.scope import inverter_today_snapshot as today_snapshot_of
from curtailwatch.plans import refresh
from curtailwatch.plans.daily import DailyPlan, checkpointed
from curtailwatch.sources import history_store as hs
from curtailwatch.sources.snapshots import CsvSnapshot
from curtailwatch.sources.tables import DailyInputs, read_table, scheduled_run, table_path
from curtailwatch.sources.workspace import fresh_folder
from curtailwatch.streaming import ingest as streams
from curtailwatch.streaming import outages
from curtailwatch import schemas


def daily_plan(spark: SparkSession, folder: str, run: RunConfig | None = None, **options) -> DailyPlan:
    """The daily plan over the tables in ``folder``."""
    run = run or scheduled_run(spark, folder)
    if options:
        run = run.with_options(**options)
    return DailyPlan(DailyInputs.from_folder(spark, folder), run)


def curtailment_loss(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Each station's energy lost to curtailment on the run day, by both methods."""
    return daily_plan(spark, folder, run).curtailment_loss


def curtailment_loss_pooled_templates(spark: SparkSession, folder: str) -> DataFrame:
    """The daily loss with the capacity method scaling pooled template hours."""
    return daily_plan(spark, folder, pool_templates=True).curtailment_loss


def curtailment_loss_sensor_agg(spark: SparkSession, folder: str) -> DataFrame:
    """The daily loss with today's irradiation reduced to one value per station."""
    return daily_plan(spark, folder, sensor_agg=True).curtailment_loss


def curtailment_loss_skip_unpredicted(spark: SparkSession, folder: str) -> DataFrame:
    """The daily loss leaving out ordinary inverters without an expected value."""
    return daily_plan(spark, folder, skip_unpredicted=True).curtailment_loss


def curtailment_loss_capacity_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """The daily loss where stations without a reference day also get the capacity method."""
    return daily_plan(spark, folder, capacity_fallback=True).curtailment_loss


def curtailed_stations(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Stations curtailed at least once in the lookback window."""
    return daily_plan(spark, folder, run).curtailed_stations


def station_log_window(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Checked log rows of curtailed stations, with a curtailed flag, written as the log snapshot."""
    plan = daily_plan(spark, folder, run)
    snapshot = _workspace(spark, folder, "station_log_window").snapshots["station_log"]
    snapshot.replace_all(plan.station_log_window.drop("curtailed"))
    return snapshot.read().withColumn("curtailed", curtailed_flag("limit_power"))


def inverter_devices(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Inverter rows of the device master at curtailed stations, written as the device snapshot."""
    plan = daily_plan(spark, folder, run)
    snapshot = _workspace(spark, folder, "inverter_devices").snapshots["devices"]
    snapshot.replace_all(plan.inverter_devices)
    return snapshot.read()


def inverter_today_snapshot(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Today's inverter rows for every station, written as today's snapshot."""
    plan = daily_plan(spark, folder, run)
    snapshot = _workspace(spark, folder, "inverter_today_snapshot").snapshots["inverter_today"]
    snapshot.replace_all(plan.inverter_today_snapshot)
    return snapshot.read()


def clean_inverter_history(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Window history rows with positive energy."""
    return daily_plan(spark, folder, run).clean_inverter_history


def history_rejected_rows(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Window history rows that cleaning drops, with the reason, written beside the cleaned rows."""
    plan = daily_plan(spark, folder, run)
    workspace = _workspace(spark, folder, "history_rejected_rows")
    refresh.write_history_quarantine(plan, workspace)
    return workspace.history_quarantine[1].read()


def weather_series_catalog(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Ten-minute irradiation series that carry data."""
    return daily_plan(spark, folder, run).weather_series_catalog


def weather_readings(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Readings of the selected series since local midnight."""
    return daily_plan(spark, folder, run).weather_readings


def daily_irradiation(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Largest cumulative irradiation per station, sensor and day, written as the irradiation snapshot."""
    plan = daily_plan(spark, folder, run)
    snapshot = _workspace(spark, folder, "daily_irradiation").snapshots["irradiation"]
    snapshot.replace_all(plan.daily_irradiation)
    return snapshot.read()


def curtailed_day_count(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Curtailed rows per station in the checked window."""
    return daily_plan(spark, folder, run).curtailed_day_count


def station_tiers(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Reference-day rule of each counted station."""
    return daily_plan(spark, folder, run).station_tiers


def station_daily_generation(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Generation per station and window day."""
    return daily_plan(spark, folder, run).station_daily_generation


def candidate_days(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Uncurtailed days with generation and irradiation deviation."""
    return daily_plan(spark, folder, run).candidate_days


def station_regression_fit(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Per tier-30 station, generation against irradiation."""
    return daily_plan(spark, folder, run).station_regression_fit


def scored_candidates(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Tier-30 candidates with fitted generation and deviation."""
    return daily_plan(spark, folder, run).scored_candidates


def qualified_candidates(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Tier-30 candidates passing the quality gates."""
    return daily_plan(spark, folder, run).qualified_candidates


def reference_days_regression(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Best-fitting qualified day per tier-30 station."""
    return daily_plan(spark, folder, run).reference_days_regression


def unresolved_tier30_stations(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Tier-30 stations without a regression day."""
    return daily_plan(spark, folder, run).unresolved_tier30_stations


def reference_days_nearest(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Seven days closest in irradiation, per station."""
    return daily_plan(spark, folder, run).reference_days_nearest


def reference_days_simple(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Closest day within tolerance, else the latest."""
    return daily_plan(spark, folder, run).reference_days_simple


def latest_uncurtailed_day(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Most recent uncurtailed day per station."""
    return daily_plan(spark, folder, run).latest_uncurtailed_day


def reference_days(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """All chosen reference days, repeats kept."""
    return daily_plan(spark, folder, run).reference_days


def template_hours_history(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Template hours on each reference day."""
    return daily_plan(spark, folder, run).template_hours_history


def template_hours_today(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Template hours today per station."""
    return daily_plan(spark, folder, run).template_hours_today


def ordinary_hours_history(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Ordinary inverters' hours beside template hours."""
    return daily_plan(spark, folder, run).ordinary_hours_history


def mean_reference_hours(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Mean own and template hours per ordinary inverter."""
    return daily_plan(spark, folder, run).mean_reference_hours


def expected_inverter_generation(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Expected generation per ordinary inverter."""
    return daily_plan(spark, folder, run).expected_inverter_generation


def template_method_loss(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Template-method loss per station."""
    return daily_plan(spark, folder, run).template_method_loss


def station_capacity_today(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Total capacity reporting today, capacity stations."""
    return daily_plan(spark, folder, run).station_capacity_today


def capacity_method_loss(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Capacity-method loss per station."""
    return daily_plan(spark, folder, run).capacity_method_loss


def station_loss_by_method(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Positive losses tagged with their method."""
    return daily_plan(spark, folder, run).station_loss_by_method


def inverter_loss_detail(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Actual and expected generation per ordinary inverter."""
    return daily_plan(spark, folder, run).inverter_loss_detail


def method_loss_totals(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Stations and total loss per method."""
    return daily_plan(spark, folder, run).method_loss_totals


def duplicate_station_days(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Station-days logged more than once."""
    return daily_plan(spark, folder, run).duplicate_station_days


def unregistered_inverters(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Inverters reporting today that the master lacks."""
    return daily_plan(spark, folder, run).unregistered_inverters


def stations_without_template(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Curtailed stations without a template inverter."""
    return daily_plan(spark, folder, run).stations_without_template


def capacity_mismatches(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Inverters whose capacity today differs from the master."""
    return daily_plan(spark, folder, run).capacity_mismatches


def multi_sensor_stations(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Stations with two or more sensors today."""
    return daily_plan(spark, folder, run).multi_sensor_stations


def tier_resolution_summary(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Stations per reference-day rule path."""
    return daily_plan(spark, folder, run).tier_resolution_summary


def template_hours_all_days(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Template hours for every station and window day."""
    return daily_plan(spark, folder, run).template_hours_all_days


# Jobs that write ------------------------------------------------------------
# Each starts a fresh workspace under the session's shared checkpoint folder,
# which takes over the store and published table found in ``folder`` as left by
# earlier runs, performs its writes, and returns what it reads back.


def _workspace(spark: SparkSession, folder: str, purpose: str, store: bool = False,
               loss: bool = False) -> refresh.Workspace:
    workspace = refresh.Workspace(spark, fresh_folder(spark, purpose))
    if store:
        workspace.store.take_over(table_path(folder, "inverter_store"))
    if loss:
        workspace.loss.take_over(table_path(folder, "limit_loss"))
    return workspace


def missing_history_dates(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Window days that the history store left in ``folder`` does not hold."""
    run = run or scheduled_run(spark, folder)
    return hs.missing_history_dates(spark, read_table(spark, folder, "inverter_store"), run)


def expire_history_store(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """The history store after dropping days before the window."""
    run = run or scheduled_run(spark, folder)
    workspace = _workspace(spark, folder, "expire_history_store", store=True)
    return refresh.expire_only(workspace, run)


def backfill_history_store(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """The history store after fetching its missing window days and expiring old ones."""
    run = run or scheduled_run(spark, folder)
    workspace = _workspace(spark, folder, "backfill_history_store", store=True)
    hs.backfill_history(workspace.store, read_table(spark, folder, "inverter_history"), run)
    return workspace.store.read()


def backfill_refresh_days(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """The history store after refetching every window day from the source."""
    run = run or scheduled_run(spark, folder)
    workspace = _workspace(spark, folder, "backfill_refresh_days", store=True)
    hs.backfill_history(workspace.store, read_table(spark, folder, "inverter_history"), run,
                        refresh_days=True)
    return workspace.store.read()


def stale_history_days(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Days of the history store that the source has corrected since, or that were stored in part."""
    return hs.stale_history_days(read_table(spark, folder, "inverter_store"), read_table(spark, folder, "inverter_history"),
                                 run or scheduled_run(spark, folder))


def reclaimable_store_folders(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Data folders that the history store no longer needs once it is up to date: expired and corrected days.

    The store is first written day by day, as earlier runs would have left it.
    """
    run = run or scheduled_run(spark, folder)
    store, source = _workspace(spark, folder, "reclaimable_store_folders").store, read_table(spark, folder, "inverter_history")
    refresh.seed_table(store, read_table(spark, folder, "inverter_store"))
    hs.backfill_history(store, source, run)
    hs.refetch_stale_days(store, source, run)
    return hs.reclaimable_folders(store)


def refresh_inputs(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Snapshot the day's scoped inputs and bring the history store up to date."""
    run = run or scheduled_run(spark, folder)
    workspace = _workspace(spark, folder, "refresh_inputs", store=True)
    return refresh.refresh_inputs(DailyInputs.from_folder(spark, folder), workspace, run)


def publish_daily_loss(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """The published loss table after replacing the run day with the new estimate."""
    run = run or scheduled_run(spark, folder)
    workspace = _workspace(spark, folder, "publish_daily_loss", loss=True)
    return refresh.publish_daily_loss(DailyInputs.from_folder(spark, folder), workspace, run)


def daily_curtailment_run(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Refresh the inputs, estimate from the refreshed store, and publish the day."""
    run = run or scheduled_run(spark, folder)
    workspace = _workspace(spark, folder, "daily_curtailment_run", store=True, loss=True)
    return refresh.daily_curtailment_run(DailyInputs.from_folder(spark, folder), workspace, run)


def loss_history_recompute(spark: SparkSession, folder: str, run: RunConfig | None = None,
                           start: date | None = None, end: date | None = None) -> DataFrame:
    """Recompute and republish the days from ``start`` to ``end`` that the today feed holds; all without them."""
    run = run or scheduled_run(spark, folder)
    workspace = _workspace(spark, folder, "loss_history_recompute", loss=True)
    return refresh.loss_history_recompute(DailyInputs.from_folder(spark, folder), workspace, run, start, end)


def csv_snapshot_round_trip(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Today's snapshot written as headed CSV (replacing an earlier copy) and read back."""
    run = run or scheduled_run(spark, folder)
    snapshot = today_snapshot_of(read_table(spark, folder, "inverter_today"), run)
    csv = CsvSnapshot(spark, fresh_folder(spark, "csv_snapshot"), schemas.TODAY_SNAPSHOT)
    csv.write(snapshot.limit(0))
    csv.write(snapshot)
    return csv.read()


# Streaming jobs ---------------------------------------------------------------
# The tables in ``folder`` are read as streams (each file arrives as data);
# results land in a fresh workspace and are read back once caught up.


def streaming_daily_irradiation(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Daily irradiation per sensor, kept current from the telemetry stream."""
    run = run or scheduled_run(spark, folder)
    root = fresh_folder(spark, "streaming_daily_irradiation")
    table = streams.irradiation_table(spark, f"{root}/irradiation")
    streams.stream_daily_irradiation(spark, table_path(folder, "telemetry"), table, f"{root}/checkpoint", run)
    return table.read()


def streaming_history_ingest(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """The history store after streaming the source's daily rows into it."""
    run = run or scheduled_run(spark, folder)
    workspace = _workspace(spark, folder, "streaming_history_ingest", store=True)
    streams.stream_history_ingest(spark, table_path(folder, "inverter_history"), workspace.store,
                                  f"{workspace.root}/checkpoint", run)
    return workspace.store.read()


def streaming_loss_updates(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """The published table after republishing the day as today's rows and telemetry stream in."""
    run = run or scheduled_run(spark, folder)
    workspace = _workspace(spark, folder, "streaming_loss_updates", loss=True)
    updates = streams.LossUpdates(spark, f"{workspace.root}/updates", DailyInputs.from_folder(spark, folder),
                                  workspace.loss, run)
    updates.run_until_caught_up(table_path(folder, "inverter_today"), table_path(folder, "telemetry"))
    return workspace.loss.read()


def sensor_outages(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """When each weather sensor was silent for more than 20 minutes today, from the telemetry stream."""
    root = fresh_folder(spark, "sensor_outages")
    return outages.watch_sensors(spark, table_path(folder, "telemetry"), outages.covered_table(spark, f"{root}/covered"),
                                 f"{root}/checkpoint", run or scheduled_run(spark, folder))


# Reports ----------------------------------------------------------------------


def published_loss_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's record in the published loss table."""
    return reports.published_loss_by_station(read_table(spark, folder, "limit_loss"))


def template_offline_days(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Window days on which a station's templates produced nothing but ordinary inverters did."""
    plan = daily_plan(spark, folder, run)
    return reports.template_offline_days(plan.clean_inverter_history, plan.inputs.devices, plan.run)


def template_method_backtest(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """The template method's error on each uncurtailed day of the window, held out and estimated."""
    inputs = DailyInputs.from_folder(spark, folder)
    return DailyPlan(inputs, run or scheduled_run(spark, folder), materialize=checkpointed).template_method_backtest


def loss_confidence(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Each station's template-method loss with a 90 percent range, by redrawing its reference days."""
    inputs = DailyInputs.from_folder(spark, folder)
    return DailyPlan(inputs, run or scheduled_run(spark, folder), materialize=checkpointed).loss_confidence


def loss_rerun_changes(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """What replacing the run day would change in the published table, per station."""
    plan = daily_plan(spark, folder, run)
    return reports.loss_rerun_changes(read_table(spark, folder, "limit_loss"), plan.curtailment_loss, plan.run)


def station_loss_trend(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Each station's published loss of the last 30 days beside its reference-day rule."""
    return trends.station_loss_trend(read_table(spark, folder, "limit_loss"), read_table(spark, folder, "station_log"),
                                     run or scheduled_run(spark, folder))


def logged_loss_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Logged curtailed energy against the published estimates, by station and day."""
    return trends.logged_loss_comparison(read_table(spark, folder, "limit_loss"), read_table(spark, folder, "station_log"))


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def inverter_health(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """How each ordinary inverter's output changed relative to its station's templates."""
    tables = _read(spark, folder, "inverter_history", "devices", "station_log")
    return trends.inverter_health(*tables, run or scheduled_run(spark, folder))


def inverter_decline_onset(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """The day from which on each ordinary inverter fell behind its station's templates."""
    tables = _read(spark, folder, "inverter_history", "devices", "station_log")
    return trends.inverter_decline_onset(*tables, run or scheduled_run(spark, folder))


def template_candidates(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Each station's inverters, ranked by how well they would serve as its template."""
    tables = _read(spark, folder, "inverter_history", "devices", "station_log")
    return trends.template_candidates(*tables, run or scheduled_run(spark, folder))


def fleet_hours_ranks(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """All inverters by output per capacity and sunlight, with the share of the fleet below each."""
    return trends.fleet_hours_ranks(*_read(spark, folder, "inverter_history", "station_log"), run or scheduled_run(spark, folder))


def curtailment_rate_report(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Monthly curtailment rates of every station and of the fleet."""
    return trends.curtailment_rates(*_read(spark, folder, "inverter_history", "limit_loss"), run or scheduled_run(spark, folder))


def irradiation_cross_check(spark: SparkSession, folder: str, run: RunConfig | None = None) -> DataFrame:
    """Today's irradiation of each curtailed station's sensors beside that of stations with like weather."""
    plan = daily_plan(spark, folder, run)
    return cross_check(plan.inputs.station_log, plan.daily_irradiation, plan.curtailed_stations, plan.run)
