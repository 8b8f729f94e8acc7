"""Reports that follow stations and inverters over time.

* ``station_loss_trend``: each station's published loss by day, beside the rule
  that chose its reference days, so that a jump caused by the rule stands out.
* ``logged_loss_comparison``: what operators logged against what was estimated.
* ``inverter_health`` and ``inverter_decline_onset``: inverters that fall behind their station's templates, and since when.
* ``template_candidates``: which inverters represent their station best.
* ``fleet_hours_ranks``: inverters compared across the whole fleet.
* ``curtailment_rates``: energy generated and lost, by month.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curtailwatch.config import RunConfig
from curtailwatch.operators.scope import clean_inverter_history, history_window, task_count

STATION_DAY = ["station_code", "report_date"]
INVERTER = ["station_code", "device_full_code"]


def station_loss_trend(limit_loss: DataFrame, station_log: DataFrame, run: RunConfig, days: int = 30) -> DataFrame:
    """One row for each of the last ``days`` days of every station with a published loss among them.

    Rows that a failed replace left twice count once.  ``loss_change`` and
    ``rule_changed`` compare with the station's latest earlier day that has a
    loss.  A station's log days are summed in one window of at most some 90 rows.
    """
    first = run.as_of - timedelta(days=days - 1)
    published = (limit_loss.where(F.col("report_date").between(F.lit(first), F.lit(run.as_of))).distinct()
                 .groupBy(*STATION_DAY).agg(F.count(F.lit(1)).alias("estimates"), F.sum("limit_power").alias("loss")))
    spine = (published.select("station_code").distinct()
             .select("station_code", F.explode(F.sequence(F.lit(first), F.lit(run.as_of))).alias("report_date")))
    curtailed = (station_log
                 .where((F.col("check_status") == 1) & (F.col("limit_power") != 0)
                        & F.col("report_date").between(F.lit(first - timedelta(days=run.lookback)), F.lit(run.as_of)))
                 .groupBy(*STATION_DAY).agg(F.count(F.lit(1)).alias("n")))
    window = (Window.partitionBy("station_code").orderBy(F.unix_date("report_date"))
              .rangeBetween(-run.lookback, Window.currentRow))
    counted = (spine.withColumn("asked", F.lit(True)).join(curtailed, STATION_DAY, "full")
               .withColumn("days", F.coalesce(F.sum("n").over(window), F.lit(0)))
               .where("asked").select(*STATION_DAY, "days"))
    rows = (counted.join(published, STATION_DAY, "left")
            .withColumn("estimates", F.coalesce("estimates", F.lit(0)))
            .withColumn("tier", F.when(F.col("days") > run.tier_high, 30).when(F.col("days") > run.tier_low, 7).when(F.col("days") > 0, 0))
            .withColumn("capacity_method", F.col("days") == run.lookback))
    earlier = (Window.partitionBy("station_code").orderBy("report_date")
               .rowsBetween(Window.unboundedPreceding, -1))
    state = F.when(F.col("loss").isNotNull(), F.struct("loss", "tier", "capacity_method"))
    changed = (~F.col("tier").eqNullSafe(F.col("before.tier"))
               | (F.col("capacity_method") != F.col("before.capacity_method")))
    return (rows.withColumn("before", F.last(state, ignorenulls=True).over(earlier))
            .select(*STATION_DAY, "estimates", "loss", "days", "tier", "capacity_method",
                    (F.col("loss") - F.col("before.loss")).alias("loss_change"),
                    F.when(F.col("loss").isNotNull() & F.col("before").isNotNull(), changed).alias("rule_changed")))


def logged_loss_comparison(limit_loss: DataFrame, station_log: DataFrame) -> DataFrame:
    """Station-days with a logged or an estimated loss, on the dates that have estimates.

    ``status`` is ``conflict`` when a day's log rows disagree, ``unlogged``
    without log rows, else ``both``, ``logged_only`` or ``estimated_only``.
    Smallest and largest values are compared, so repeated rows change nothing.
    """
    estimates = limit_loss.groupBy(*STATION_DAY).agg(F.min("limit_power").alias("low_estimate"),
                                                     F.max("limit_power").alias("high_estimate"))
    power = F.coalesce("limit_power", F.lit(0.0))
    log = (station_log.where("check_status = 1")
           .join(limit_loss.select("report_date").distinct(), "report_date", "left_semi")
           .groupBy(*STATION_DAY).agg(F.min(power).alias("low"), F.max(power).alias("high")))
    estimated, agreed = F.col("low_estimate").isNotNull(), F.col("low") == F.col("high")
    status = (F.when(F.col("low").isNull(), "unlogged").when(~agreed, "conflict")
              .when(~estimated, "logged_only").when(F.col("low") == 0, "estimated_only").otherwise("both"))
    return (estimates.join(log, STATION_DAY, "full")
            .where(estimated | (F.col("low") != 0) | (F.col("high") != 0))
            .select(*STATION_DAY, F.when(agreed, F.col("low")).alias("logged"), "low_estimate", "high_estimate",
                    status.alias("status")))


def free_days(station_log: DataFrame, run: RunConfig) -> DataFrame:
    """Station-days of the window that are checked and free of curtailment, with their mean logged ``sunlight``."""
    return (station_log.where((F.col("check_status") == 1)
                              & F.col("report_date").between(F.lit(run.window_start), F.lit(run.window_end)))
            .groupBy(*STATION_DAY)
            .agg(F.max(F.coalesce(F.col("limit_power") != 0, F.lit(False))).alias("curtailed"), F.avg("resource_value").alias("sunlight"))
            .where("not curtailed").drop("curtailed"))


def beside_templates(history: DataFrame, devices: DataFrame, station_log: DataFrame, run: RunConfig, tasks: int) -> DataFrame:
    """Each ordinary inverter's output on every free day, beside its station's ``template_hours``.

    ``hours`` adds up the equivalent hours of its ``n`` usable rows, and
    ``most`` is its largest energy.  An inverter with any row as template is one,
    and one without a flag is left out.  Inverter rows are dealt to ``tasks`` tasks.
    """
    flag = F.when(F.col("template_machine") == 1, 1).when(F.col("template_machine") == 0, 0)
    roles = (devices.where(F.col("device_type_code").isin(*run.inverter_types))
             .withColumnRenamed("device_full_code", "device_code").repartition(tasks, "station_code", "device_code")
             .groupBy("station_code", "device_code").agg(F.max(flag).alias("template")).where("template is not null"))
    energy, capacity = F.col("inverter_actual_power"), F.col("device_capacity")
    usable = (energy > 0) & (capacity > 0)
    daily = (history_window(history, run).repartition(tasks, "station_code", "device_code")
             .join(roles, ["station_code", "device_code"])
             .groupBy(*STATION_DAY, "device_code", "template")
             .agg(F.sum(F.when(usable, energy)).alias("energy"), F.sum(F.when(usable, capacity)).alias("capacity"),
                  F.sum(F.when(usable, energy / capacity)).alias("hours"), F.count(F.when(usable, 1)).alias("n"),
                  F.max(energy).alias("most")))
    days = (daily.where("template = 1").repartition(tasks, *STATION_DAY).groupBy(*STATION_DAY)
            .agg((F.sum("energy") / F.sum("capacity")).alias("template_hours")).where("template_hours is not null")
            .join(free_days(station_log.repartition(tasks, *STATION_DAY), run), STATION_DAY, "left_semi"))
    return (daily.where("template = 0").repartition(tasks, *STATION_DAY).join(days, STATION_DAY)
            .withColumnRenamed("device_code", "device_full_code"))


def inverter_health(history: DataFrame, devices: DataFrame, station_log: DataFrame, run: RunConfig) -> DataFrame:
    """Each ordinary inverter's output relative to its station's templates, in both halves of the window.

    Only days without curtailment count.  ``change`` is the later ratio over
    the earlier one, less 1; ``offline_days`` are days on which the inverter
    produced nothing.
    """
    late = F.col("report_date") >= F.lit(run.as_of - timedelta(days=run.lookback // 2))

    def ratio(half):
        return F.sum(F.when(half, F.col("hours"))) / F.sum(F.when(half & (F.col("n") > 0), F.col("n") * F.col("template_hours")))

    tasks = task_count(history_window(history, run))
    return (beside_templates(history, devices, station_log, run, tasks).repartition(tasks, *INVERTER).groupBy(*INVERTER)
            .agg(ratio(~late).alias("early_ratio"), ratio(late).alias("late_ratio"),
                 F.count(F.when(F.col("most") == 0, 1)).alias("offline_days"))
            .select(*INVERTER, "early_ratio", "late_ratio",
                    (F.col("late_ratio") / F.col("early_ratio") - 1).alias("change"), "offline_days"))


def inverter_decline_onset(history: DataFrame, devices: DataFrame, station_log: DataFrame, run: RunConfig,
                           least_days: int = 7) -> DataFrame:
    """The day from which on each ordinary inverter gave less, compared with its station's templates.

    Its daily output relative to the templates is split in two where the parts
    vary least about their own means (``before`` and ``after``), with at least
    ``least_days`` days in each.  ``explained`` is the share of its variation
    that the split accounts for; near 0 there was no real change.  Inverters that
    no split shows declining are left out.

    Running sums give the variation of every split at once.  They are taken of
    deviations from the inverter's mean, so that nothing is lost to rounding.
    """
    whole = Window.partitionBy(*INVERTER)
    earlier = whole.orderBy("report_date").rowsBetween(Window.unboundedPreceding, -1)
    off, n, k = F.col("off"), F.col("days"), F.col("days_before")
    tasks = task_count(history_window(history, run))
    values = (beside_templates(history, devices, station_log, run, tasks).where("n > 0")
              .select(*INVERTER, "report_date", (F.col("hours") / F.col("n") / F.col("template_hours")).alias("value"))
              .repartition(tasks, *INVERTER)
              .withColumn("mean", F.avg("value").over(whole)).withColumn("off", F.col("value") - F.col("mean"))
              .select(*INVERTER, "report_date", "mean", F.count(off).over(whole).alias("days"), F.sum(off).over(whole).alias("sum"),
                      F.sum(off * off).over(whole).alias("squares"), F.count(off).over(earlier).alias("days_before"),
                      F.sum(off).over(earlier).alias("sum_before"))
              .where((k >= least_days) & (n - k >= least_days))
              .withColumn("low", F.col("sum_before") / k).withColumn("high", (F.col("sum") - F.col("sum_before")) / (n - k)))
    rest = F.col("squares") - k * F.col("low") ** 2 - (n - k) * F.col("high") ** 2
    explained = 1 - F.try_divide(rest, F.col("squares") - F.col("sum") ** 2 / n)
    best = F.min(F.struct(F.round(rest, 9).alias("rest"), F.col("report_date").alias("onset"), (F.col("mean") + F.col("low")).alias("before"),
                          (F.col("mean") + F.col("high")).alias("after"), explained.alias("explained")))
    # Equal means may differ in their last digits.
    return (values.where(F.col("low") - F.col("high") > 1e-12).groupBy(*INVERTER).agg(best.alias("best"))
            .select(*INVERTER, "best.onset", "best.before", "best.after", "best.explained"))


def template_candidates(history: DataFrame, devices: DataFrame, station_log: DataFrame, run: RunConfig) -> DataFrame:
    """How well each inverter represents its station: its mean ``deviation`` from the day's median inverter.

    Only free days count on which some inverter of the station produced; a day
    without output of its own counts as a deviation of 1.  The inverter with
    ``rank`` 1 is the best template.
    """
    known = (devices.where(F.col("device_type_code").isin(*run.inverter_types)).groupBy(*INVERTER)
             .agg(F.coalesce(F.max(F.col("template_machine") == 1), F.lit(False)).alias("is_template")))
    energy, capacity = F.col("inverter_actual_power"), F.col("device_capacity")
    usable = history_window(history, run).where((energy > 0) & (capacity > 0)).withColumnRenamed("device_code", "device_full_code")
    tasks = task_count(usable)
    hours = (usable.repartition(tasks, *INVERTER).join(known.repartition(tasks, *INVERTER), INVERTER)
             .groupBy(*STATION_DAY, "device_full_code", "is_template").agg(F.avg(energy / capacity).alias("hours"))
             .repartition(tasks, *STATION_DAY)
             .join(free_days(station_log, run).repartition(tasks, *STATION_DAY), STATION_DAY, "left_semi"))
    medians = hours.groupBy(*STATION_DAY).agg(F.median("hours").alias("median"))
    days = medians.groupBy("station_code").agg(F.count(F.lit(1)).alias("days"))
    own = (hours.join(medians, STATION_DAY).groupBy(*INVERTER, "is_template")
           .agg(F.sum(F.abs(F.col("hours") / F.col("median") - 1)).alias("off"), F.count(F.lit(1)).alias("own_days"))
           .join(days, "station_code")
           .select(*INVERTER, "is_template", ((F.col("off") + F.col("days") - F.col("own_days")) / F.col("days")).alias("deviation")))
    order = Window.partitionBy("station_code").orderBy(F.round("deviation", 9), "device_full_code")
    return own.withColumn("rank", F.row_number().over(order).cast("long"))


def fleet_hours_ranks(history: DataFrame, station_log: DataFrame, run: RunConfig) -> DataFrame:
    """Each inverter's output per capacity and sunlight on free days, and the share of the fleet that does worse.

    Inverters are ranked within narrow ranges of ``performance``, and a table with
    one row for each range adds what lies below it; the fleet is never sorted in
    one task.  Values that agree to six decimals are ties.
    """
    energy, capacity = F.col("inverter_actual_power"), F.col("device_capacity")
    own = (history.where((energy > 0) & (capacity > 0))
           .join(free_days(station_log, run).where("sunlight > 0"), STATION_DAY)
           .groupBy("station_code", F.col("device_code").alias("device_full_code"))
           .agg(F.count_distinct("report_date").alias("days"), (F.sum(energy) / F.sum(capacity * F.col("sunlight"))).alias("performance"))
           .withColumn("value", F.round("performance", 6)).withColumn("range", F.floor(F.col("value") * 1000)))
    ranges = own.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    below = ranges.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("below"),
                          F.sum("n").over(Window.partitionBy()).alias("all"))
    place = F.rank().over(Window.partitionBy("range").orderBy("value")) - 1
    return (own.withColumn("place", place).join(below, "range")
            .select(*INVERTER, "days", "performance", ((F.col("below") + F.col("place")) / F.col("all")).alias("share_below")))


def curtailment_rates(history: DataFrame, limit_loss: DataFrame, run: RunConfig, days: int = 30) -> DataFrame:
    """Energy generated and lost to curtailment in the last ``days`` days, by month, for stations and the fleet.

    The two methods estimate the same energy, so a day's estimates give a low and
    a high loss instead of a sum.  The row without a station is the whole fleet,
    with rates from its own sums.
    """
    within = F.col("report_date").between(F.lit(run.as_of - timedelta(days=days)), F.lit(run.window_end))
    generated = (clean_inverter_history(history, run).where(within).groupBy(*STATION_DAY)
                 .agg(F.sum("inverter_actual_power").alias("generation")))
    lost = (limit_loss.where(within).groupBy(*STATION_DAY)
            .agg(F.min("limit_power").alias("low"), F.max("limit_power").alias("high")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    stations = (generated.join(lost, STATION_DAY, "full")
                .groupBy("station_code", F.trunc("report_date", "month").alias("month"))
                .agg(total("generation").alias("generation"), F.count("low").alias("loss_days"), total("low").alias("low_loss"),
                     total("high").alias("high_loss")))
    sums = ["generation", "loss_days", "low_loss", "high_loss"]
    fleet = (stations.groupBy("month").agg(*[F.sum(c).alias(c) for c in sums])
             .select(F.lit(None).cast("long").alias("station_code"), "month", *sums))
    rate = lambda loss: F.try_divide(F.col(loss), F.col("generation") + F.col(loss))
    return (stations.unionByName(fleet)
            .withColumn("low_rate", rate("low_loss")).withColumn("high_rate", rate("high_loss")))
