"""Combining the two estimates into the published daily loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curtailwatch.config import RunConfig
from curtailwatch.functions import wall_clock

METHODS = ("template", "capacity")


def positive(limit_power: str = "limit_power"):
    """Positive, finite losses; NULL, NaN, zero and negative ones are dropped."""
    return (F.col(limit_power) > 0) & ~F.isnan(limit_power)


def station_loss_by_method(template_loss: DataFrame, capacity_loss: DataFrame) -> DataFrame:
    """Positive losses of both methods, each row tagged with its method.

    Neither method takes precedence: a station can get one row from each.
    """
    def tagged(df, method):
        return df.select("station_code", "report_date", F.lit(method).alias("method"), "limit_power")
    return (tagged(template_loss, "template")
            .unionByName(tagged(capacity_loss, "capacity"))
            .where(positive()))


def curtailment_loss(by_method: DataFrame, run: RunConfig) -> DataFrame:
    """Published rows: the positive losses stamped with the run time."""
    return by_method.select("station_code", "report_date", "limit_power",
                            wall_clock(run.run_stamp).alias("updatetime"))


def method_loss_totals(by_method: DataFrame) -> DataFrame:
    """Stations with a positive loss and their total, per method; both always listed."""
    spark = by_method.sparkSession
    methods = spark.createDataFrame([(m,) for m in METHODS], "method string")
    totals = by_method.groupBy("method").agg(F.count(F.lit(1)).alias("stations"),
                                             F.sum("limit_power").alias("total_loss"))
    return (methods.join(totals, "method", "left")
            .select("method", F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"),
                    F.coalesce("total_loss", F.lit(0.0)).alias("total_loss")))
