"""Choosing reference days: three rules, by the station's curtailed-day count.

* tier 30 (many curtailed days): fit generation against logged irradiation
  per station, keep days that the line explains well and that resemble
  today, and take the best-fitting one;
* tier 7, and tier-30 stations the regression leaves unresolved: the seven
  days closest in irradiation to today;
* tier 0: the closest day if within the tolerance, else the latest day.

Every rule is a per-station aggregate or a per-station window.  A station's
window holds only its candidate days (about one per logged day and sensor),
so no window partition grows with the station's inverter count.  The step
functions below compute each rule on its own (the line as partial and final
``regr_*`` aggregates, joined back); ``all_reference_days`` computes all
three in one windowed pass for the daily job.  No Python runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curtailwatch.config import RunConfig
from curtailwatch.functions import relative_deviation
from curtailwatch.operators.tiers import stations_in_tier


def station_regression_fit(candidates: DataFrame, tiers: DataFrame) -> DataFrame:
    """Least-squares line of generation on logged irradiation per tier-30 station.

    Every candidate row is one point.  When all x are equal the slope is 0
    and the intercept is the mean of y; when all y are equal R² is 1; a
    single point has no R².  Otherwise R² is the in-sample
    ``1 - SSres / SStot``, which for a least-squares line with intercept
    equals the squared correlation.
    """
    moments = (candidates
               .join(stations_in_tier(tiers, 30), "station_code", "left_semi")
               .groupBy("station_code")
               .agg(*_fit_moments()))
    return moments.select("station_code", *_fit_columns())


def _fit_moments(window=None):
    """Per-station moments of generation (y) against logged irradiation (x)."""
    x, y = F.col("resource_value"), F.col("inverter_actual_power")
    aggregates = {
        "n": F.count(F.lit(1)),
        "_slope": F.regr_slope(y, x),
        "_intercept": F.regr_intercept(y, x),
        "_r2": F.regr_r2(y, x),
        "_low_x": F.min(x),
        "_high_x": F.max(x),
        "_low_y": F.min(y),
        "_high_y": F.max(y),
        "_mean_y": F.avg(y),
    }
    return [(agg.over(window) if window is not None else agg).alias(name) for name, agg in aggregates.items()]


def _fit_columns():
    """Line and R² from the moments, with the degenerate cases made explicit.

    Flat data is told by its extremes: a variance put together from several
    partitions is rarely exactly zero.
    """
    flat_x = F.col("_low_x") == F.col("_high_x")
    flat_y = F.col("_low_y") == F.col("_high_y")
    return [
        F.col("n"),
        F.when(flat_x | flat_y, F.lit(0.0)).otherwise(F.col("_slope")).alias("slope"),
        F.when(flat_y, F.col("_low_y")).when(flat_x, F.col("_mean_y")).otherwise(F.col("_intercept")).alias("intercept"),
        F.when(F.col("n") == 1, F.lit(None).cast("double"))
         .when(flat_y, F.lit(1.0))
         .when(flat_x, F.lit(0.0))
         .otherwise(F.col("_r2")).alias("r_square"),
    ]


def scored_candidates(candidates: DataFrame, fit: DataFrame) -> DataFrame:
    """Tier-30 candidate rows with fitted generation, R² and generation deviation."""
    return (candidates
            .join(fit.select("station_code", "slope", "intercept", "r_square"), "station_code", "inner")
            .withColumn("predict_power", F.col("intercept") + F.col("slope") * F.col("resource_value"))
            .withColumn("power_deviation", relative_deviation("predict_power", "inverter_actual_power"))
            .select(*candidates.columns, "predict_power", "r_square", "power_deviation"))


def qualified_candidates(scored: DataFrame, run: RunConfig) -> DataFrame:
    """Rows passing the model-quality and closeness gates; NULL fails."""
    return scored.where((F.col("r_square") > run.r2_min)
                        & (F.col("power_deviation") <= run.tolerance)
                        & (F.col("qx_deviation") <= run.tolerance))


def _first_per_station(df: DataFrame, *order) -> DataFrame:
    w = Window.partitionBy("station_code").orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def reference_days_regression(qualified: DataFrame, run: RunConfig) -> DataFrame:
    """Per station, the qualified day with the smallest generation deviation.

    Deviations are compared after rounding to ``deviation_digits`` places so
    that last-bit noise of the fit cannot reorder near-equal days; ties go
    to the earliest date.
    """
    best = _first_per_station(qualified, F.round("power_deviation", run.deviation_digits).asc(),
                              F.col("report_date").asc())
    return best.select("station_code", "report_date", F.lit(30).alias("type"))


def unresolved_tier30_stations(tiers: DataFrame, regression_days: DataFrame) -> DataFrame:
    """Tier-30 stations without a regression day; they fall back to tier 7."""
    return stations_in_tier(tiers, 30).join(regression_days, "station_code", "left_anti")


def reference_days_nearest(candidates: DataFrame, tiers: DataFrame, unresolved: DataFrame,
                           run: RunConfig) -> DataFrame:
    """Up to ``nearest_k`` days closest in irradiation, tagged ``type = 7``.

    Order: deviation ascending with NULL last; among NULL deviations, days
    with a logged irradiation before days logged as 0; then newest first.
    A date seen by two sensors can fill two slots.
    """
    stations = stations_in_tier(tiers, 7).unionByName(unresolved)
    w = Window.partitionBy("station_code").orderBy(
        F.col("qx_deviation").asc_nulls_last(),
        (F.col("qx_deviation").isNull() & (F.col("resource_value") == 0)).asc(),
        F.col("report_date").desc())
    return (candidates
            .join(stations, "station_code", "left_semi")
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= run.nearest_k)
            .select("station_code", "report_date", F.lit(7).alias("type")))


def simple_rule_choices(candidates: DataFrame, tiers: DataFrame, run: RunConfig) -> DataFrame:
    """Tier-0 choice per station, with ``closest`` telling which branch chose it."""
    w_all = Window.partitionBy("station_code")
    best = _first_per_station(
        candidates.join(stations_in_tier(tiers, 0), "station_code", "left_semi")
                  .withColumn("_latest", F.max("report_date").over(w_all)),
        F.col("qx_deviation").asc_nulls_last(), F.col("report_date").asc())
    closest = F.coalesce(F.col("qx_deviation") <= run.tolerance, F.lit(False))
    return best.select("station_code",
                       F.when(closest, F.col("report_date")).otherwise(F.col("_latest")).alias("report_date"),
                       closest.alias("closest"))


def reference_days_simple(choices: DataFrame) -> DataFrame:
    """Tier-0 days: closest within tolerance, else the latest; ``type = 0``."""
    return choices.select("station_code", "report_date", F.lit(0).alias("type"))


def latest_uncurtailed_day(candidates: DataFrame) -> DataFrame:
    """Most recent checked uncurtailed day per station."""
    return candidates.groupBy("station_code").agg(F.max("report_date").alias("report_date"))


def reference_days(simple: DataFrame, nearest: DataFrame, regression: DataFrame) -> DataFrame:
    """All chosen days stacked, repeats kept."""
    return simple.unionByName(nearest).unionByName(regression)


def all_reference_days(candidates: DataFrame, tiers: DataFrame, run: RunConfig) -> DataFrame:
    """All three rules in one pass over the candidate days.

    Equal to stacking ``reference_days_simple``, ``reference_days_nearest``
    and ``reference_days_regression``, but the candidates are shuffled once
    by station and each rule is a window over that partitioning: the line
    is fitted with window aggregates, and each rule's ordering is one sort
    within the station's partition.  The daily job uses this form so its
    plan reads the candidate days and tiers once.  ``path`` names the rule
    branch that chose each row (see ``audit.RESOLUTION_PATHS``).
    """
    station = Window.partitionBy("station_code")
    rows = (candidates
            .join(tiers.select("station_code", "tier"), "station_code", "inner")
            .select("*", *_fit_moments(station)))
    rows = rows.select("*", *[c.alias("_fit_" + name) for c, name in
                              zip(_fit_columns(), ("n", "slope", "intercept", "r_square"))])
    predict = F.col("_fit_intercept") + F.col("_fit_slope") * F.col("resource_value")
    deviation = relative_deviation(predict, "inverter_actual_power")
    qualified = F.coalesce((F.col("tier") == 30) & (F.col("_fit_r_square") > run.r2_min)
                           & (deviation <= run.tolerance) & (F.col("qx_deviation") <= run.tolerance),
                           F.lit(False))
    rows = rows.select("station_code", "report_date", "resource_value", "qx_deviation", "tier",
                       qualified.alias("_qualified"), deviation.alias("_power_deviation"))
    rows = rows.select(
        "*",
        F.row_number().over(station.orderBy(
            F.col("_qualified").desc(), F.round("_power_deviation", run.deviation_digits).asc(),
            F.col("report_date").asc())).alias("_regression_rank"),
        F.max(F.col("_qualified").cast("int")).over(station).alias("_resolved"),
        F.row_number().over(station.orderBy(
            F.col("qx_deviation").asc_nulls_last(),
            (F.col("qx_deviation").isNull() & (F.col("resource_value") == 0)).asc(),
            F.col("report_date").desc())).alias("_nearest_rank"),
        F.row_number().over(station.orderBy(
            F.col("qx_deviation").asc_nulls_last(), F.col("report_date").asc())).alias("_simple_rank"),
        F.max("report_date").over(station).alias("_latest"))
    tier = F.col("tier")
    regression = (tier == 30) & F.col("_qualified") & (F.col("_regression_rank") == 1)
    nearest = (((tier == 7) | ((tier == 30) & (F.col("_resolved") == 0)))
               & (F.col("_nearest_rank") <= run.nearest_k))
    simple = (tier == 0) & (F.col("_simple_rank") == 1)
    closest = F.coalesce(F.col("qx_deviation") <= run.tolerance, F.lit(False))
    path = (F.when(regression, F.lit("tier30_regression"))
            .when(nearest & (tier == 7), F.lit("tier7_direct"))
            .when(nearest, F.lit("tier7_fallback"))
            .when(closest, F.lit("tier0_closest"))
            .otherwise(F.lit("tier0_latest")))
    return (rows
            .where(regression | nearest | simple)
            .select("station_code",
                    F.when(simple & ~closest, F.col("_latest")).otherwise(F.col("report_date"))
                     .alias("report_date"),
                    F.when(regression, F.lit(30)).when(nearest, F.lit(7)).otherwise(F.lit(0))
                     .alias("type"),
                    path.alias("path")))
