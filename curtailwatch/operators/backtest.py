"""Checking the template method on days whose true generation is known.

Each uncurtailed day of the window is held out in turn and estimated as the
run day is: reference days are chosen among the station's other uncurtailed
days, and the day's own history stands in for the today feed.  The error is
what the method would have reported as a loss although there was none.

The history is shuffled once, by inverter.  Reference days and template hours
hold a bounded number of rows per station and are joined to it there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curtailwatch.config import RunConfig
from curtailwatch.functions import equivalent_hours, expected_generation, relative_deviation
from curtailwatch.operators.reference_days import all_reference_days
from curtailwatch.operators.scope import clean_inverter_history, history_window
from curtailwatch.operators.template_method import DEVICE_KEYS, template_hours


def held_out_days(log_window: DataFrame, tiers: DataFrame, run: RunConfig) -> DataFrame:
    """``(station_code, held_out, irradiation, tier)`` for each day before D without a curtailed log row."""
    return (log_window
            .where(F.col("report_date") <= F.lit(run.window_end))
            .groupBy("station_code", F.col("report_date").alias("held_out"))
            .agg(F.max("resource_value").alias("irradiation"), F.max("curtailed").alias("_curtailed"))
            .where(~F.col("_curtailed")).drop("_curtailed")
            .join(tiers.select("station_code", "tier"), "station_code"))


def held_out_reference_days(log_window: DataFrame, daily_generation: DataFrame, held_out: DataFrame,
                            run: RunConfig) -> DataFrame:
    """``(station_code, held_out, report_date, type)``: the reference days of each held-out day.

    The rules see every held-out day as a station of its own, so their
    ``station_code`` is the pair of both.
    """
    case = F.struct("station_code", "held_out").alias("station_code")
    candidates = (log_window
                  .where(~F.col("curtailed") & (F.col("report_date") <= F.lit(run.window_end)))
                  .join(daily_generation, ["station_code", "report_date"], "left")
                  .join(held_out, "station_code")
                  .where(F.col("report_date") != F.col("held_out"))
                  .select(case, "report_date", "resource_value",
                          F.coalesce("inverter_actual_power", F.lit(0.0)).alias("inverter_actual_power"),
                          relative_deviation("resource_value", "irradiation").alias("qx_deviation")))
    return (all_reference_days(candidates, held_out.select(case, "tier"), run)
            .select("station_code.*", "report_date", "type"))


def template_method_backtest(history: DataFrame, devices: DataFrame, held_out: DataFrame, reference_days: DataFrame,
                             run: RunConfig, per_station: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """Estimated beside actual generation of every held-out day with ordinary inverters.

    ``type`` is the rule that chose the reference days, null where there are
    none; ``relative_error`` is null where nothing was produced.
    ``per_station`` marks a table of at most so many rows per station for
    broadcast while that is small.
    """
    flags = devices.select(*DEVICE_KEYS, "template_machine")
    station_day = ["station_code", "report_date"]
    case = ["station_code", "held_out"]

    past = clean_inverter_history(history, run).join(flags, DEVICE_KEYS)
    hours = template_hours(past, station_day, "inverter_actual_power", "template_hours")
    means = (past.where(F.col("template_machine") == 0)
             .join(per_station(hours, run.lookback), station_day, "left")
             .join(per_station(reference_days, run.lookback * run.nearest_k), station_day)
             .groupBy(*DEVICE_KEYS, "held_out")
             .agg(F.avg(equivalent_hours("inverter_actual_power", "device_capacity")).alias("own_hours"),
                  F.avg("template_hours").alias("template_hours")))

    then = (history_window(history, run)
            .select("station_code", F.col("device_code").alias("device_full_code"), F.col("report_date").alias("held_out"),
                    "device_capacity", F.col("inverter_actual_power").alias("daily_gen"))
            .join(per_station(held_out.select(*case), run.lookback), case, "left_semi")
            .join(flags, DEVICE_KEYS))
    then_hours = template_hours(then, case, "daily_gen", "then_hours", missing_generation_as_zero=True)
    expected = (means.join(devices.select(*DEVICE_KEYS, "device_capacity"), DEVICE_KEYS)
                .join(per_station(then_hours, run.lookback), case, "left")
                .select(*DEVICE_KEYS, "held_out",
                        expected_generation("own_hours", "template_hours", "then_hours", "device_capacity").alias("expected")))
    rules = reference_days.groupBy(*case).agg(F.max("type").alias("type"))
    error = F.col("expected") - F.col("actual")
    return (then.where(F.col("template_machine") == 0)
            .join(expected, [*DEVICE_KEYS, "held_out"], "left")
            .groupBy(*case)
            .agg(F.sum(F.coalesce("daily_gen", F.lit(0.0))).alias("actual"),
                 F.sum(F.coalesce("expected", F.lit(0.0))).alias("expected"))
            .join(rules, case, "left")
            .select("station_code", F.col("held_out").alias("report_date"), "type", "actual", "expected",
                    error.alias("error"), F.try_divide(error, F.col("actual")).alias("relative_error")))
