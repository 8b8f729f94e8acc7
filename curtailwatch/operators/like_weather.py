"""Checking each station's irradiation today against stations that had like weather before.

Every asked station is compared with the whole fleet, block by block, on the irradiation
logged over the window.  A task holds two blocks of bounded size, and passes on only the
nearest stations that it found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curtailwatch.config import RunConfig
from curtailwatch.functions import scale_irradiation

#: Stations in a block, on average.
BLOCK = 1000
NEAREST = 5
#: Days that both stations must have logged.
LEAST_DAYS = 30


def logged_profiles(station_log: DataFrame, run: RunConfig) -> DataFrame:
    """Each station's mean logged irradiation on every day of the window, as an array with nulls for missing days."""
    days = (station_log.where((F.col("check_status") == 1)
                              & F.col("report_date").between(F.lit(run.window_start), F.lit(run.window_end)))
            .groupBy("station_code", F.date_diff("report_date", F.lit(run.window_start)).alias("day"))
            .agg(F.avg("resource_value").alias("value")))
    by_day = F.map_from_entries(F.collect_list(F.struct("day", "value")))
    return (days.groupBy("station_code").agg(by_day.alias("by_day"))
            .select("station_code", F.transform(F.sequence(F.lit(0), F.lit(run.lookback - 1)), lambda d: F.try_element_at("by_day", d)).alias("logged")))


def nearest_in_block(asked: pd.DataFrame, fleet: pd.DataFrame) -> pd.DataFrame:
    """The ``NEAREST`` stations of ``fleet`` for each of ``asked``, by mean difference over their common days."""
    kind = {"station_code": "int64", "distance": "float64", "other": "int64", "today": "float64"}
    if asked.empty or fleet.empty:
        return pd.DataFrame(columns=list(kind)).astype(kind)
    fleet = fleet.sort_values("station_code")  # of equally near stations, the first stays first
    ours, theirs = (np.stack(df["logged"]).astype(float) for df in (asked, fleet))
    total, days = np.zeros((2, len(asked), len(fleet)))
    for a, b in zip(ours.T, theirs.T):
        apart = np.abs(a[:, None] - b)
        both = ~np.isnan(apart)
        total += np.where(both, apart, 0)
        days += both
    others = fleet["station_code"].to_numpy()
    usable = (days >= LEAST_DAYS) & (asked["station_code"].to_numpy()[:, None] != others)
    distance = np.where(usable, total / np.maximum(days, 1), np.inf)
    near = np.argsort(distance, axis=1, kind="stable")[:, :NEAREST]
    rows = np.repeat(np.arange(len(asked)), near.shape[1])
    found = pd.DataFrame({"station_code": asked["station_code"].to_numpy()[rows], "distance": distance[rows, near.ravel()],
                          "other": others[near.ravel()], "today": fleet["today"].to_numpy()[near.ravel()]})
    return found[np.isfinite(found["distance"])]


def irradiation_cross_check(station_log: DataFrame, irradiation: DataFrame, stations: DataFrame, run: RunConfig) -> DataFrame:
    """Each sensor's value today (``measured``) beside the median of the stations with the most similar log.

    ``stations`` are those to check; one without a sensor gets a row without
    ``deviceCode``, whose ``estimated`` value can stand in.  Only stations with a value
    above 0 today can serve as neighbours.
    """
    sensors = (irradiation.groupBy("station_code", "deviceCode")
               .agg(scale_irradiation(F.max("max_qx012")).alias("measured")))
    fleet = sensors.groupBy("station_code").agg(F.avg("measured").alias("today")).where("today > 0")
    profiles = logged_profiles(station_log, run)
    blocks = -(-max(profiles.count(), 1) // BLOCK)
    own = F.pmod(F.xxhash64("station_code"), F.lit(blocks))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    asked = profiles.join(stations, "station_code", "left_semi").select("*", own.alias("a")).select("*", every.alias("b"))
    renamed = profiles.select(*[F.col(c).alias(c) for c in profiles.columns])  # tells the two sides' columns apart
    others = renamed.join(fleet, "station_code").select("*", own.alias("b")).select("*", every.alias("a"))
    near = (asked.groupBy("a", "b").cogroup(others.groupBy("a", "b"))
            .applyInPandas(nearest_in_block, "station_code long, distance double, other long, today double"))
    first = F.slice(F.array_sort(F.collect_list(F.struct("distance", "other", "today"))), 1, NEAREST)
    estimates = (near.groupBy("station_code").agg(first.alias("near"))
                 .select("station_code", F.explode("near.today").alias("today"))
                 .groupBy("station_code").agg(F.median("today").alias("estimated")))
    return (stations.select("station_code").join(sensors, "station_code", "left").join(estimates, "station_code", "left")
            .select("station_code", "deviceCode", "measured", "estimated"))
