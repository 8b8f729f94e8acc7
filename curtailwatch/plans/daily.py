"""The daily estimate as one lazy plan.

``DailyPlan`` exposes every intermediate result of the job as a property.
Each property is built once and reused, so a result used by several later
steps is the same logical sub-plan; Catalyst and adaptive execution then
reuse its exchanges instead of recomputing it.  Nothing runs until the
caller acts on a returned DataFrame.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curtailwatch.config import RunConfig
from curtailwatch.operators import (audit, backtest, candidates, capacity_method, confidence, irradiation, loss,
                                    reference_days, scope, template_method, tiers)
from curtailwatch.sources.tables import DailyInputs
from curtailwatch.sources.workspace import shared_folder


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    This cuts the lineage (a lost executor never forces the upstream scans
    to rerun), computes the result exactly once, and gives the planner the
    table's real size for its join choices.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/curtailwatch/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class DailyPlan:
    """All steps of one run over ``inputs`` with parameters ``run``.

    The reference days are chosen by one windowed pass over the candidate
    days (``all_reference_days``), so the plan reads the candidates once;
    the step-by-step rule results remain available as properties.
    ``materialize``, when given (for example ``checkpointed``), is applied
    to the reference days, the point where the estimate's two halves meet,
    so that a very long job can cut its lineage there.
    """

    SHAREABLE = ("station_log_window", "inverter_devices", "inverter_today_snapshot", "daily_irradiation",
                 "station_daily_generation")

    def __init__(self, inputs: DailyInputs, run: RunConfig,
                 materialize: Callable[[DataFrame], DataFrame] | None = None,
                 precomputed: dict[str, DataFrame] | None = None):
        self.inputs = inputs
        self.run = run
        self._materialize = materialize or (lambda df: df)
        # Results already materialised for this run (such as the snapshots the
        # refresh step wrote) stand in for their steps, so they are not
        # recomputed from the raw inputs.
        for name, df in (precomputed or {}).items():
            if name not in self.SHAREABLE:
                raise ValueError(f"{name} cannot be supplied to the plan")
            self.__dict__[name] = df

    # Broadcasting per-station tables --------------------------------------
    @cached_property
    def station_bound(self) -> int:
        """Number of curtailed stations: an upper bound on every per-station table."""
        return self.curtailed_stations.count()

    def per_station(self, df: DataFrame, rows: int = 1) -> DataFrame:
        """``df`` (at most ``rows`` rows per curtailed station) marked for broadcast when that is small."""
        if self.station_bound * rows <= self.run.broadcast_station_limit:
            return F.broadcast(df)
        return df

    # Scope -------------------------------------------------------------
    @cached_property
    def curtailed_stations(self) -> DataFrame:
        return scope.curtailed_stations(self.inputs.station_log, self.run)

    @cached_property
    def station_log_window(self) -> DataFrame:
        return scope.station_log_window(self.inputs.station_log, self.per_station(self.curtailed_stations),
                                        self.run)

    @cached_property
    def inverter_devices(self) -> DataFrame:
        return scope.inverter_devices(self.inputs.devices, self.per_station(self.curtailed_stations), self.run)

    @cached_property
    def inverter_today_snapshot(self) -> DataFrame:
        return scope.inverter_today_snapshot(self.inputs.inverter_today, self.run)

    @cached_property
    def clean_inverter_history(self) -> DataFrame:
        return scope.clean_inverter_history(self.inputs.inverter_history, self.run)

    @cached_property
    def history_rejected_rows(self) -> DataFrame:
        return scope.history_rejected_rows(self.inputs.inverter_history, self.run)

    # Irradiation -------------------------------------------------------
    @cached_property
    def weather_series_catalog(self) -> DataFrame:
        return irradiation.weather_series_catalog(self.inputs.telemetry, self.run)

    @cached_property
    def weather_readings(self) -> DataFrame:
        return irradiation.weather_readings(self.inputs.telemetry, self.run, self.weather_series_catalog)

    @cached_property
    def daily_irradiation(self) -> DataFrame:
        return irradiation.daily_irradiation(self.weather_readings)

    @cached_property
    def multi_sensor_stations(self) -> DataFrame:
        return irradiation.multi_sensor_stations(self.daily_irradiation)

    # Tiers and candidates ----------------------------------------------
    @cached_property
    def curtailed_day_count(self) -> DataFrame:
        return tiers.curtailed_day_count(self.station_log_window)

    @cached_property
    def station_tiers(self) -> DataFrame:
        return tiers.station_tiers(self.curtailed_day_count, self.run)

    @cached_property
    def station_daily_generation(self) -> DataFrame:
        return candidates.station_daily_generation(self.clean_inverter_history)

    @cached_property
    def station_irradiation(self) -> DataFrame:
        if self.run.sensor_agg:
            return candidates.station_irradiation_mean(self.daily_irradiation)
        return candidates.station_irradiation_per_sensor(self.daily_irradiation)

    @cached_property
    def candidate_days(self) -> DataFrame:
        return candidates.candidate_days(self.station_log_window, self.station_daily_generation,
                                         self.station_irradiation)

    # Reference days ----------------------------------------------------
    @cached_property
    def station_regression_fit(self) -> DataFrame:
        return reference_days.station_regression_fit(self.candidate_days, self.station_tiers)

    @cached_property
    def scored_candidates(self) -> DataFrame:
        return reference_days.scored_candidates(self.candidate_days, self.station_regression_fit)

    @cached_property
    def qualified_candidates(self) -> DataFrame:
        return reference_days.qualified_candidates(self.scored_candidates, self.run)

    @cached_property
    def reference_days_regression(self) -> DataFrame:
        return reference_days.reference_days_regression(self.qualified_candidates, self.run)

    @cached_property
    def unresolved_tier30_stations(self) -> DataFrame:
        return reference_days.unresolved_tier30_stations(self.station_tiers, self.reference_days_regression)

    @cached_property
    def reference_days_nearest(self) -> DataFrame:
        return reference_days.reference_days_nearest(self.candidate_days, self.station_tiers,
                                                     self.unresolved_tier30_stations, self.run)

    @cached_property
    def simple_rule_choices(self) -> DataFrame:
        return reference_days.simple_rule_choices(self.candidate_days, self.station_tiers, self.run)

    @cached_property
    def reference_days_simple(self) -> DataFrame:
        return reference_days.reference_days_simple(self.simple_rule_choices)

    @cached_property
    def latest_uncurtailed_day(self) -> DataFrame:
        return reference_days.latest_uncurtailed_day(self.candidate_days)

    @cached_property
    def reference_day_choices(self) -> DataFrame:
        return self._materialize(reference_days.all_reference_days(
            self.candidate_days, self.per_station(self.station_tiers), self.run))

    @cached_property
    def reference_days(self) -> DataFrame:
        return self.reference_day_choices.select("station_code", "report_date", "type")

    # Template method ---------------------------------------------------
    @cached_property
    def today_rows(self) -> DataFrame:
        return template_method.today_rows(self.inverter_today_snapshot, self.inverter_devices)

    @cached_property
    def reference_history_rows(self) -> DataFrame:
        return template_method.reference_history_rows(self.clean_inverter_history,
                                                      self.per_station(self.reference_days, self.run.nearest_k),
                                                      self.inverter_devices)

    @cached_property
    def template_hours_history(self) -> DataFrame:
        return template_method.template_hours_history(self.reference_history_rows)

    @cached_property
    def template_hours_today(self) -> DataFrame:
        return template_method.template_hours_today(self.today_rows)

    @cached_property
    def ordinary_hours_history(self) -> DataFrame:
        return template_method.ordinary_hours_history(self.reference_history_rows,
                                                      self.template_hours_history)

    @cached_property
    def mean_reference_hours(self) -> DataFrame:
        return template_method.mean_reference_hours(self.ordinary_hours_history)

    @cached_property
    def expected_inverter_generation(self) -> DataFrame:
        return template_method.expected_inverter_generation(self.mean_reference_hours, self.inverter_devices,
                                                            self.per_station(self.template_hours_today))

    @cached_property
    def template_method_rows(self) -> DataFrame:
        return template_method.template_method_rows(self.today_rows, self.expected_inverter_generation,
                                                    self.run)

    @cached_property
    def template_method_loss(self) -> DataFrame:
        return template_method.template_method_loss(self.template_method_rows, self.run)

    @cached_property
    def inverter_loss_detail(self) -> DataFrame:
        return template_method.inverter_loss_detail(self.template_method_rows)

    @cached_property
    def template_hours_all_days(self) -> DataFrame:
        templates = template_method.template_rows(self.inputs.devices, self.run)
        if templates.count() <= self.run.broadcast_station_limit:
            templates = F.broadcast(templates)
        return template_method.template_hours_all_days(self.clean_inverter_history, templates)

    # Capacity method ---------------------------------------------------
    @cached_property
    def capacity_method_stations(self) -> DataFrame:
        return capacity_method.capacity_method_stations(self.station_tiers, self.reference_days, self.run)

    @cached_property
    def station_capacity_today(self) -> DataFrame:
        return capacity_method.station_capacity_today(self.today_rows,
                                                      self.per_station(self.capacity_method_stations))

    @cached_property
    def capacity_method_loss(self) -> DataFrame:
        return capacity_method.capacity_method_loss(self.today_rows, self.per_station(self.station_capacity_today),
                                                    self.run)

    # Output ------------------------------------------------------------
    @cached_property
    def station_loss_by_method(self) -> DataFrame:
        return loss.station_loss_by_method(self.template_method_loss, self.capacity_method_loss)

    @cached_property
    def curtailment_loss(self) -> DataFrame:
        return loss.curtailment_loss(self.station_loss_by_method, self.run)

    @cached_property
    def method_loss_totals(self) -> DataFrame:
        return loss.method_loss_totals(self.station_loss_by_method)

    @cached_property
    def template_method_backtest(self) -> DataFrame:
        held_out = backtest.held_out_days(self.station_log_window, self.per_station(self.station_tiers), self.run)
        days = backtest.held_out_reference_days(self.station_log_window, self.station_daily_generation, held_out, self.run)
        return backtest.template_method_backtest(self.inputs.inverter_history, self.inverter_devices, held_out,
                                                 self._materialize(days), self.run, self.per_station)

    @cached_property
    def loss_confidence(self) -> DataFrame:
        patterns = confidence.day_patterns(self.clean_inverter_history, self.reference_days, self.inverter_devices, self.today_rows)
        return confidence.loss_confidence(self.station_loss_by_method, self.reference_days, patterns, self.template_hours_today,
                                          self.today_rows)

    # Audit -------------------------------------------------------------
    @cached_property
    def duplicate_station_days(self) -> DataFrame:
        return tiers.duplicate_station_days(self.inputs.station_log)

    @cached_property
    def unregistered_inverters(self) -> DataFrame:
        return audit.unregistered_inverters(self.inverter_today_snapshot, self.inputs.devices, self.run)

    @cached_property
    def stations_without_template(self) -> DataFrame:
        return audit.stations_without_template(self.curtailed_stations, self.inverter_devices)

    @cached_property
    def capacity_mismatches(self) -> DataFrame:
        return audit.capacity_mismatches(self.inverter_today_snapshot, self.inputs.devices, self.run)

    @cached_property
    def tier_resolution_summary(self) -> DataFrame:
        return audit.tier_resolution_summary(self.station_tiers, self.reference_day_choices)
