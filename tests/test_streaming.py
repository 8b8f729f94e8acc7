"""Streaming jobs: arrival in several batches, restarts and replayed batches."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from curtailwatch import jobs
from curtailwatch import schemas
from curtailwatch.config import RunConfig
from curtailwatch.sources import history_store as hs
from curtailwatch.sources.publish import loss_table
from curtailwatch.sources.tables import DailyInputs, read_table, table_path
from curtailwatch.streaming import ingest

D = date(2024, 1, 30)
RUN = RunConfig.scheduled(D)


def _readings(spark, rows):
    # Made-up sensor readings: (database, measurement, time, deviceCode, QX012_Max).
    return spark.createDataFrame(rows, schemas.TELEMETRY)


def test_irradiation_across_batches_and_restart(spark, tmp_path):
    source = tmp_path / "telemetry"
    table = ingest.irradiation_table(spark, str(tmp_path / "irr"))
    checkpoint = str(tmp_path / "ckpt")
    first = [("s0", "S7M203PT10M", "2024-01-29T16:00:00Z", "7-W", 100.0),
             ("s0", "S7M203PT10M", "2024-01-30T04:00:00Z", "7-W", 900.0),
             ("s0", "S7M203PT10M", "2024-01-29T15:59:59Z", "7-W", 50.0),
             ("_internal", "S7M203PT10M", "2024-01-30T04:00:00Z", "7-W", 5000.0),
             ("s0", "S7M203PT1H", "2024-01-30T04:00:00Z", "7-W", 5000.0),
             ("s0", "S7M203PT10M", "2024-01-30T05:00:00Z", "7-W", None)]
    _readings(spark, first).coalesce(1).write.parquet(str(source / "batch1"))
    ingest.stream_daily_irradiation(spark, str(source / "batch1"), table, checkpoint, RUN)
    got = {(r.local_date, r.deviceCode): r.max_qx012 for r in table.read().collect()}
    assert got == {(date(2024, 1, 30), "7-W"): 900.0, (date(2024, 1, 29), "7-W"): 50.0}
    # New files arrive in the same folder, including a late reading and a repeat.
    late = [("s0", "S7M203PT10M", "2024-01-30T06:00:00Z", "7-W", 1200.0),
            ("s0", "S7M203PT10M", "2024-01-30T04:00:00Z", "7-W", 900.0),
            ("s0", "S7M203PT10M", "2024-01-27T04:00:00Z", "7-W", 10.0)]
    _readings(spark, late).coalesce(1).write.mode("append").parquet(str(source / "batch1"))
    ingest.stream_daily_irradiation(spark, str(source / "batch1"), table, checkpoint, RUN)
    got = {(r.local_date, r.deviceCode): r.max_qx012 for r in table.read().collect()}
    assert got[(date(2024, 1, 30), "7-W")] == 1200.0
    assert got[(date(2024, 1, 27), "7-W")] == 10.0
    assert table.read().where(F.col("station_code") == 7).count() == 3


def test_replayed_irradiation_batch_changes_nothing(spark, tmp_path):
    table = ingest.irradiation_table(spark, str(tmp_path / "irr"))
    batch = ingest.irradiation_readings(_readings(spark, [
        ("s1", "S8M203PT10M", "2024-01-30T03:00:00Z", "8-W", 700.0)]), RUN)
    ingest.merge_irradiation_batch(table, batch, 0)
    version = table.version()
    ingest.merge_irradiation_batch(table, batch, 0)
    assert table.version() == version
    assert [r.max_qx012 for r in table.read().collect()] == [700.0]


def test_history_ingest_adds_only_days_the_store_lacked(spark, tmp_path):
    store = hs.history_store(spark, str(tmp_path / "store"))
    held = [D - timedelta(days=n) for n in (61, 40, 9)]
    store.append(spark.createDataFrame([(1, "1-A", d, 100.0, 1.0) for d in held], schemas.INVERTER_HISTORY))
    source = tmp_path / "history"
    days = [D - timedelta(days=n) for n in range(1, 63)]
    rows = [(1, "1-A", d, 100.0, 2.0) for d in days] + [(1, "1-A", D - timedelta(days=20), 100.0, 3.0)]
    spark.createDataFrame(rows, schemas.INVERTER_HISTORY).repartition(4).write.parquet(str(source))
    checkpoint = str(tmp_path / "ckpt")
    ingest.stream_history_ingest(spark, str(source), store, checkpoint, RUN, files_per_batch=1)
    result = store.read().collect()
    by_day = {}
    for r in result:
        by_day.setdefault(r.report_date, []).append(r.inverter_actual_power)
    assert D - timedelta(days=61) not in by_day
    assert by_day[D - timedelta(days=40)] == [1.0] and by_day[D - timedelta(days=9)] == [1.0]
    assert sorted(by_day[D - timedelta(days=20)]) == [2.0, 3.0]
    assert set(by_day) == set(RUN.window_days())
    # Restarting finds nothing new and leaves the store as it is.
    ingest.stream_history_ingest(spark, str(source), store, checkpoint, RUN, files_per_batch=1)
    assert sorted(map(tuple, store.read().collect())) == sorted(map(tuple, result))


def test_a_day_in_two_arrivals_and_a_backfill_between_them(spark, tmp_path):
    store = hs.history_store(spark, str(tmp_path / "store"))
    source, checkpoint = str(tmp_path / "history"), str(tmp_path / "ckpt")
    first, second = D - timedelta(days=2), D - timedelta(days=1)

    def arrive(rows):
        spark.createDataFrame(rows, schemas.INVERTER_HISTORY).coalesce(1).write.mode("append").parquet(source)

    def held():
        return sorted((r.report_date, r.device_code) for r in store.read().collect())

    arrive([(1, "a", first, 9.0, 1.0), (1, "a", second, 9.0, 1.0)])
    ingest.stream_history_ingest(spark, source, store, checkpoint, RUN)
    arrive([(1, "b", first, 9.0, 1.0)])
    ingest.stream_history_ingest(spark, source, store, checkpoint, RUN)
    assert held() == [(first, "a"), (first, "b"), (second, "a")]
    # The backfill completes a streamed day while the stream is stopped; the stream then leaves it alone.
    arrive([(1, "b", second, 9.0, 1.0)])
    hs.backfill_history(store, spark.read.schema(schemas.INVERTER_HISTORY).parquet(source), RUN)
    whole = [(first, "a"), (first, "b"), (second, "a"), (second, "b")]
    assert held() == whole and store.streamed_days() == []
    ingest.stream_history_ingest(spark, source, store, checkpoint, RUN)
    assert held() == whole


def test_losses_after_several_batches_and_a_restart(spark, data_root, tmp_path):
    folder, run = f"{data_root}/sf0.001", RunConfig.scheduled(date(2026, 5, 20))
    loss, feeds = loss_table(spark, str(tmp_path / "loss")), ("inverter_today", "telemetry")
    loss.take_over(table_path(folder, "limit_loss"))
    for part in range(2):  # the second half arrives while nothing runs, telemetry in two files
        for name in feeds:
            rows = spark.read.parquet(table_path(folder, name))
            (rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == part).repartition(2 if name == "telemetry" else 1)
             .write.mode("append").parquet(str(tmp_path / name)))
        updates = ingest.LossUpdates(spark, str(tmp_path / "updates"), DailyInputs.from_folder(spark, folder), loss, run)
        updates.run_until_caught_up(*(str(tmp_path / name) for name in feeds), files_per_batch=1)
    found = sorted((r.station_code, r.report_date, round(r.limit_power, 6)) for r in loss.read().collect())
    want = sorted((r.station_code, r.report_date, round(r.limit_power, 6)) for r in jobs.publish_daily_loss(spark, folder, run).collect())
    assert found == want and len(want) > read_table(spark, folder, "limit_loss").where("report_date < '2026-05-20'").count()
