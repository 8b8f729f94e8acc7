"""Reports over the published loss and the benchmark inverters.

* ``published_loss_by_station``: each station's record in the published
  table, with the station-days that hold more than one row (both methods,
  or copies left by a failed replace).
* ``template_offline_days``: window days on which a station's template
  inverters produced nothing while ordinary ones did; on such days the
  template hours understate the station, which biases both methods.
* ``loss_rerun_changes``: what replacing day D would change in the
  published table, per station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curtailwatch.config import RunConfig
from curtailwatch.operators.scope import task_count

DEVICE_KEYS = ["station_code", "device_full_code"]


def published_loss_by_station(limit_loss: DataFrame) -> DataFrame:
    """Per station: days with a published loss, rows, total, mean per day, last day."""
    per_day = (limit_loss
               .groupBy("station_code", "report_date")
               .agg(F.count(F.lit(1)).alias("_rows"), F.sum("limit_power").alias("_loss")))
    return (per_day
            .groupBy("station_code")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.sum("_rows").alias("rows"),
                 F.count(F.when(F.col("_rows") > 1, 1)).alias("repeated_days"),
                 F.sum("_loss").alias("total_loss"),
                 F.max("report_date").alias("last_day"))
            .withColumn("mean_daily_loss", F.col("total_loss") / F.col("days")))


def template_offline_days(clean_history: DataFrame, devices: DataFrame, run: RunConfig) -> DataFrame:
    """Window days of stations with templates where no template produced but an ordinary inverter did.

    ``clean_history`` holds only positive energy, so an offline template is
    a missing row.  Stations whose master lists no template are left out.
    """
    master = devices.where(F.col("device_type_code").isin(*run.inverter_types))
    roles = (master.groupBy(*DEVICE_KEYS)
             .agg(F.coalesce(F.max(F.col("template_machine") == 1), F.lit(False)).alias("template"),
                  F.max(F.col("template_machine") == 0).alias("ordinary")))
    with_template = master.where(F.col("template_machine") == 1).select("station_code").distinct()
    tasks = task_count(clean_history)
    producing = clean_history.select(*DEVICE_KEYS, "report_date").repartition(tasks, *DEVICE_KEYS).distinct()
    per_day = (producing
               .join(roles.repartition(tasks, *DEVICE_KEYS), DEVICE_KEYS, "inner")
               .groupBy("station_code", "report_date")
               .agg(F.max("template").alias("template_producing"), F.count_if("ordinary").alias("ordinary_producing")))
    return (per_day
            .join(with_template, "station_code", "left_semi")
            .where(~F.col("template_producing") & (F.col("ordinary_producing") > 0))
            .select("station_code", "report_date", "ordinary_producing"))


def loss_rerun_changes(limit_loss: DataFrame, new_loss: DataFrame, run: RunConfig) -> DataFrame:
    """Per station with a row for D before or after: published and new totals, and the change."""
    def totals(df, name):
        return (df.where(F.col("report_date") == F.lit(run.as_of))
                .groupBy("station_code")
                .agg(F.count(F.lit(1)).alias(name + "_rows"), F.sum("limit_power").alias(name)))
    joined = totals(limit_loss, "published").join(totals(new_loss, "estimated"), "station_code", "full")
    return joined.select(
        "station_code",
        F.coalesce("published_rows", F.lit(0)).alias("published_rows"),
        F.coalesce("published", F.lit(0.0)).alias("published"),
        F.coalesce("estimated_rows", F.lit(0)).alias("estimated_rows"),
        F.coalesce("estimated", F.lit(0.0)).alias("estimated"),
        (F.coalesce("estimated", F.lit(0.0)) - F.coalesce("published", F.lit(0.0))).alias("change"))
