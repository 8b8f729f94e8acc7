"""Template method: calibrate each ordinary inverter against the template
(benchmark) inverters on the reference days, then apply today's template
output.

For one station, with r a reference day and i an ordinary inverter::

    template_hours(r) = sum(template generation on r) / sum(template capacity on r)
    own_hours(i, r)   = generation(i, r) / capacity(i, r)
    today_hours       = sum(template generation today) / sum(template capacity today)
    expected(i)       = master_capacity(i) * mean(own_hours) / mean(template_hours) * today_hours
    loss              = sum(expected, missing as 0) - sum(generation today, missing as 0)

The history side joins the large history table to the reference days (a few
days per station, broadcast once measured) before touching the device
master, so only reference-day rows reach the (station, device) join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curtailwatch.config import RunConfig
from curtailwatch.functions import energy_loss, equivalent_hours, expected_generation

DEVICE_KEYS = ["station_code", "device_full_code"]


def _flags(devices: DataFrame) -> DataFrame:
    return devices.select("station_code", "device_full_code", "template_machine")


def today_rows(snapshot: DataFrame, devices: DataFrame) -> DataFrame:
    """Today's rows with the template flag; unmatched rows keep a NULL flag.

    Codes are compared exactly (trailing spaces and case matter); repeated
    master rows multiply rows, as a plain join does.
    """
    return snapshot.join(_flags(devices), DEVICE_KEYS, "left")


def reference_history_rows(clean_history: DataFrame, reference_days: DataFrame,
                           devices: DataFrame) -> DataFrame:
    """History rows on the reference days, with the template flag.

    An inner join, not a semi join: a date chosen twice counts its rows twice.
    """
    days = reference_days.select("station_code", "report_date")
    return (clean_history
            .join(days, ["station_code", "report_date"], "inner")
            .join(_flags(devices), DEVICE_KEYS, "left"))


def template_hours(rows: DataFrame, keys: list[str], generation: str, out: str,
                   missing_generation_as_zero: bool = False) -> DataFrame:
    """Pooled equivalent hours of the template rows per ``keys``.

    Each sum skips its own NULLs; the result is NULL when the capacity sum is
    0 or NULL.
    """
    total = F.sum(generation)
    if missing_generation_as_zero:
        total = F.coalesce(total, F.lit(0.0))
    return (rows
            .where(F.col("template_machine") == 1)
            .groupBy(*keys)
            .agg(equivalent_hours(total, F.sum("device_capacity")).alias(out)))


def template_hours_history(ref_rows: DataFrame) -> DataFrame:
    return template_hours(ref_rows, ["station_code", "report_date"], "inverter_actual_power",
                          "template_hours")


def template_hours_today(today: DataFrame) -> DataFrame:
    """Today's template hours per station; offline templates (0 output) count."""
    return template_hours(today, ["station_code"], "daily_gen", "today_hours",
                          missing_generation_as_zero=True)


def ordinary_hours_history(ref_rows: DataFrame, hours_history: DataFrame) -> DataFrame:
    """Ordinary inverters' own hours beside the same day's template hours."""
    return (ref_rows
            .where(F.col("template_machine") == 0)
            .withColumn("own_hours", equivalent_hours("inverter_actual_power", "device_capacity"))
            .join(hours_history, ["station_code", "report_date"], "left")
            .select("station_code", "device_full_code", "report_date", "own_hours", "template_hours"))


def mean_reference_hours(ordinary_hours: DataFrame) -> DataFrame:
    """Per ordinary inverter, mean own hours and mean template hours.

    The later ratio is a ratio of these means, not a mean of daily ratios.
    """
    return (ordinary_hours
            .groupBy(*DEVICE_KEYS)
            .agg(F.avg("own_hours").alias("mean_own_hours"),
                 F.avg("template_hours").alias("mean_template_hours")))


def expected_inverter_generation(means: DataFrame, devices: DataFrame,
                                 hours_today: DataFrame) -> DataFrame:
    """Expected generation today of each calibrated ordinary inverter."""
    return (means
            .join(devices.select(*DEVICE_KEYS, "device_capacity"), DEVICE_KEYS, "inner")
            .join(hours_today, "station_code", "left")
            .select(*DEVICE_KEYS,
                    expected_generation("mean_own_hours", "mean_template_hours", "today_hours",
                                        "device_capacity").alias("expected")))


def template_method_rows(today: DataFrame, expected: DataFrame, run: RunConfig) -> DataFrame:
    """Today's ordinary-inverter rows with their expected generation.

    By default an inverter without an expected value counts as expecting 0;
    with ``skip_unpredicted`` its rows are left out of both sums.
    """
    rows = (today
            .where(F.col("template_machine") == 0)
            .join(expected, DEVICE_KEYS, "left"))
    if run.skip_unpredicted:
        rows = rows.where(F.col("expected").isNotNull())
    return rows


def template_method_loss(rows: DataFrame, run: RunConfig) -> DataFrame:
    """Per station: expected minus actual generation today, all values kept."""
    return (rows
            .groupBy("station_code")
            .agg(F.sum(F.coalesce("daily_gen", F.lit(0.0))).alias("actual"),
                 F.sum(F.coalesce("expected", F.lit(0.0))).alias("expected"))
            .select("station_code", F.lit(run.as_of).alias("report_date"), "actual", "expected",
                    energy_loss("expected", "actual").alias("limit_power")))


def inverter_loss_detail(rows: DataFrame) -> DataFrame:
    """Per ordinary inverter, the actual and expected generation behind the loss."""
    return (rows
            .groupBy(*DEVICE_KEYS)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.coalesce("daily_gen", F.lit(0.0))).alias("actual"),
                 F.sum("expected").alias("expected"))
            .withColumn("loss", F.coalesce("expected", F.lit(0.0)) - F.col("actual")))


def template_rows(devices: DataFrame, run: RunConfig) -> DataFrame:
    """Master rows of all template inverters, a few per station."""
    return _flags(devices.where(F.col("device_type_code").isin(*run.inverter_types)
                                & (F.col("template_machine") == 1)))


def template_hours_all_days(clean_history: DataFrame, templates: DataFrame) -> DataFrame:
    """Template hours for every station and window day, not only reference days.

    Watching the benchmark inverters across the fleet shows when a template
    itself is offline or curtailed, which would bias every estimate.
    """
    # Only template rows count, so the history is joined to ``template_rows``
    # alone; repeated master rows still multiply rows, as in a left join.
    rows = clean_history.join(templates, DEVICE_KEYS, "inner")
    return template_hours_history(rows)
