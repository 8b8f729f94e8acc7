"""Laws of the daily estimate, checked on the smallest sample tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from curtailwatch.plans.daily import DailyPlan
from curtailwatch.sources.tables import DailyInputs, scheduled_run


@pytest.fixture(scope="module")
def sample(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    return DailyInputs.from_folder(spark, folder), scheduled_run(spark, folder)


def losses(inputs, run):
    return sorted((r.station_code, r.limit_power) for r in DailyPlan(inputs, run).curtailment_loss.collect())


def close(a, b, rel=1e-9):
    return len(a) == len(b) and all(x[0] == y[0] and math.isclose(x[1], y[1], rel_tol=rel) for x, y in zip(a, b))


def test_row_order_and_partitioning_do_not_matter(sample):
    inputs, run = sample
    base = losses(inputs, run)
    assert base
    shuffled = inputs.map(lambda name, df: df.repartition(5).orderBy(F.rand(seed=7)))
    assert close(losses(shuffled, run), base)


def test_scaling_generation_scales_every_loss(sample):
    inputs, run = sample
    c = 2.5
    base = losses(inputs, run)

    def scaled(name, df):
        for column in ("inverter_actual_power", "daily_gen"):
            if column in df.columns:
                df = df.withColumn(column, F.col(column) * c)
        return df

    got = losses(inputs.map(scaled), run)
    assert close(got, [(s, v * c) for s, v in base], rel=1e-7)


def test_stations_do_not_affect_each_other(sample):
    inputs, run = sample
    base = losses(inputs, run)
    keep = sorted({s for s, _ in base})[::2]

    def only(name, df):
        if name == "telemetry":
            code = F.regexp_replace(F.regexp_replace("measurement", "S", ""), "M203PT10M", "")
            return df.where(code.isin([str(k) for k in keep]))
        return df.where(F.col("station_code").isin(keep))

    got = losses(inputs.map(only), run)
    assert close(got, [row for row in base if row[0] in keep])
