"""How far a station's estimated loss hangs on the few reference days behind it.

The estimate is repeated for many random draws of the station's reference days.
Draws differ only in how often each day counts, so inverters that have rows on the
same reference days are added up first.  A station is then left with a few rows, however
many inverters it has, and matrix products give all its draws at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curtailwatch.functions import equivalent_hours
from curtailwatch.operators.template_method import DEVICE_KEYS, template_hours

#: With so many draws, a share of 5 percent is met within about 0.2 percent.
DRAWS = 10_000


def day_patterns(history: DataFrame, reference_days: DataFrame, devices: DataFrame, today: DataFrame) -> DataFrame:
    """The ordinary inverters' part in the estimate, by station, ``pattern`` and reference ``day`` (from 0).

    Inverters with equal numbers of rows on each day share a pattern.  ``own`` adds
    up their equivalent hours times the capacity these are scaled to, ``template``
    their station's template hours; ``own_rows``, ``template_rows`` and ``rows``
    count the values of one inverter.  ``repeated`` is today's output that the
    estimate counts again where the master lists an inverter more than once.
    """
    station = Window.partitionBy("station_code")
    numbered = reference_days.select("station_code", "report_date", F.count(F.lit(1)).over(station).alias("n"),
                                     (F.row_number().over(station.orderBy("report_date", "type")) - 1).alias("day"))
    rows = (history.join(numbered.where("n > 1"), ["station_code", "report_date"])
            .join(devices.select(*DEVICE_KEYS, "template_machine"), DEVICE_KEYS))
    hours = template_hours(rows, ["station_code", "day"], "inverter_actual_power", "template_hours")
    own_hours = equivalent_hours("inverter_actual_power", "device_capacity")
    master = devices.groupBy(*DEVICE_KEYS).agg(F.sum("device_capacity").alias("capacity"), F.count(F.lit(1)).alias("times"))
    now = (today.where(F.col("template_machine") == 0).groupBy(*DEVICE_KEYS)
           .agg(F.count(F.lit(1)).alias("now"), F.sum(F.coalesce("daily_gen", F.lit(0.0))).alias("made")))
    shared = ["day", "own_rows", "template_rows", "rows", "template"]
    inverters = (rows.where(F.col("template_machine") == 0).join(hours, ["station_code", "day"], "left")
                 .groupBy(*DEVICE_KEYS, "n", "day")
                 .agg(F.sum(own_hours).alias("own"), F.count(own_hours).alias("own_rows"), F.count(F.lit(1)).alias("rows"),
                      F.sum("template_hours").alias("template"), F.count("template_hours").alias("template_rows"))
                 .groupBy(*DEVICE_KEYS, "n").agg(F.array_sort(F.collect_list(F.struct(*shared, "own"))).alias("days")))
    scaled = F.col("d.own") * F.col("capacity") * F.col("now")
    return (inverters.join(master, DEVICE_KEYS).join(now, DEVICE_KEYS)
            .withColumn("pattern", F.to_json(F.transform("days", lambda d: F.struct(*[d[c].alias(c) for c in shared]))))
            .withColumn("d", F.explode("days"))
            .groupBy("station_code", "n", "pattern", *[F.col(f"d.{c}").alias(c) for c in shared])
            .agg(F.sum(scaled).alias("own"), F.sum(F.col("made") * (F.col("times") - 1)).alias("repeated")))


def drawn_losses(rows: pd.DataFrame) -> np.ndarray:
    """The loss of one station for each draw, from its day patterns with ``today_hours`` and ``actual``."""
    n = int(rows["n"].iloc[0])
    draws = np.random.default_rng(n).multinomial(n, np.full(n, 1 / n), size=DRAWS)
    losses = np.full(DRAWS, -rows["actual"].iloc[0])
    for _, own in rows.groupby("pattern"):
        counts = ["own", "own_rows", "template", "template_rows", "rows"]
        hours, hour_rows, template, template_rows, present = (draws[:, own["day"]] @ own[counts].fillna(0).to_numpy(float)).T
        with np.errstate(divide="ignore", invalid="ignore"):
            expected = hours / hour_rows / (template / template_rows) * own["today_hours"].iloc[0]
        losses += np.where(np.isfinite(expected), expected, 0) - np.where(present > 0, own["repeated"].iloc[0], 0)
    return losses


def loss_confidence(by_method: DataFrame, reference_days: DataFrame, patterns: DataFrame, hours_today: DataFrame,
                    today: DataFrame) -> DataFrame:
    """Each template-method loss with the range that holds 90 percent of its draws.

    A draw takes as many reference days as the station has, each at random and
    perhaps more than once.  ``low`` and ``high`` are null for a station with a
    single reference day.  Draws depend only on the number of days, so a rerun gives
    the same range.
    """
    def spread(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = np.percentile(drawn_losses(rows), [5, 95])
        return pd.DataFrame({"station_code": rows["station_code"].iloc[:1], "low": low, "high": high})

    actual = (today.where(F.col("template_machine") == 0).groupBy("station_code")
              .agg(F.sum(F.coalesce("daily_gen", F.lit(0.0))).alias("actual")))
    ranges = (patterns.join(hours_today, "station_code").join(actual, "station_code")
              .groupBy("station_code").applyInPandas(spread, "station_code long, low double, high double"))
    days = reference_days.groupBy("station_code").agg(F.count(F.lit(1)).alias("reference_rows"))
    return (by_method.where("method = 'template'").select("station_code", F.col("limit_power").alias("loss"))
            .join(days, "station_code", "left").join(ranges, "station_code", "left")
            .select("station_code", "loss", F.coalesce("reference_rows", F.lit(0)).alias("reference_rows"), "low", "high"))
