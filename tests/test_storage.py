"""Versioned tables, the history store, publishing, snapshots and dated files."""

import os
from datetime import date, datetime, timedelta

import pytest

from curtailwatch import schemas
from curtailwatch.config import RunConfig
from curtailwatch.sources import history_store as hs
from curtailwatch.sources.jdbc import date_bounds, slice_predicates
from curtailwatch.sources.publish import loss_table, replace_day
from curtailwatch.sources.snapshots import CsvSnapshot, read_dated_files

D = date(2024, 1, 30)
RUN = RunConfig.scheduled(D)


def day(n):
    return D - timedelta(days=n)


def history_rows(days, devices=("S1-A", "S1-B"), energy=10.0):
    return [(1, dev, d, 100.0, energy) for d in days for dev in devices]


def test_replace_day_clears_and_keeps_other_days(spark, tmp_path):
    table = loss_table(spark, str(tmp_path / "loss"))
    stamp = datetime(2024, 1, 29, 20)
    rows = [(1, day(1), 5.0, stamp), (1, D, 7.0, stamp), (1, D, 7.0, stamp), (2, day(2), 1.0, stamp)]
    table.append(spark.createDataFrame(rows, schemas.LIMIT_LOSS))
    before = table.version()
    empty = spark.createDataFrame([], schemas.LIMIT_LOSS)
    replace_day(table, empty, D)
    assert sorted(tuple(r) for r in table.read().collect()) == sorted([rows[0], rows[3]])
    # The earlier version is still readable, unchanged.
    assert len(table.read(before).collect()) == 4
    replace_day(table, spark.createDataFrame([(3, D, 9.0, stamp)], schemas.LIMIT_LOSS), D)
    first = sorted(tuple(r) for r in table.read().collect())
    replace_day(table, spark.createDataFrame([(3, D, 9.0, stamp)], schemas.LIMIT_LOSS), D)
    assert sorted(tuple(r) for r in table.read().collect()) == first


def test_uncommitted_write_is_invisible(spark, tmp_path):
    table = loss_table(spark, str(tmp_path / "loss"))
    stamp = datetime(2024, 1, 29, 20)
    table.append(spark.createDataFrame([(1, day(1), 5.0, stamp)], schemas.LIMIT_LOSS))
    # A job stopped after writing its data folder but before committing.
    table._write(spark.createDataFrame([(9, D, 1.0, stamp)], schemas.LIMIT_LOSS))
    assert [tuple(r) for r in table.read().collect()] == [(1, day(1), 5.0, stamp)]


def test_backfill_fills_gap_keeps_stored_and_expires(spark, tmp_path):
    store = hs.history_store(spark, str(tmp_path / "store"))
    stored_days = [day(61), day(60)] + [day(n) for n in range(1, 59) if n != 30]
    store.append(spark.createDataFrame(history_rows(stored_days, energy=1.0), schemas.INVERTER_HISTORY))
    source = spark.createDataFrame(history_rows([day(n) for n in range(1, 62)], energy=2.0),
                                   schemas.INVERTER_HISTORY)
    assert hs.missing_days(store, RUN) == [day(59), day(30)]
    hs.backfill_history(store, source, RUN)
    energy = {(r.report_date): r.inverter_actual_power for r in store.read().collect()}
    assert day(61) not in energy
    assert energy[day(60)] == 1.0 and energy[day(1)] == 1.0
    assert energy[day(59)] == 2.0 and energy[day(30)] == 2.0
    rows = store.read().count()
    hs.backfill_history(store, source, RUN)
    assert store.read().count() == rows


def test_backfill_retries_a_day_the_source_lacks(spark, tmp_path):
    store = hs.history_store(spark, str(tmp_path / "store"))
    source = spark.createDataFrame(history_rows([day(n) for n in range(2, 61)]), schemas.INVERTER_HISTORY)
    hs.backfill_history(store, source, RUN)
    assert hs.missing_days(store, RUN) == [day(1)]
    later = source.unionByName(spark.createDataFrame(history_rows([day(1)]), schemas.INVERTER_HISTORY))
    hs.backfill_history(store, later, RUN)
    assert hs.missing_days(store, RUN) == []


def test_missing_dates_from_a_plain_table(spark):
    stored = spark.createDataFrame(history_rows([day(5), day(5), day(70)]), schemas.INVERTER_HISTORY)
    got = [r.report_date for r in hs.missing_history_dates(spark, stored, RUN).collect()]
    assert sorted(got) == [d for d in RUN.window_days() if d != day(5)]


def test_csv_snapshot_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up rows with commas, quotes, line breaks, padding, Unicode and nulls.
    rows = [
        (D, 1, "1-A  ", 'Name, with "quotes"', "line one\nline two", 100.0, 12.5),
        (D, 1, "1-B", "逆变器 光伏", "", None, None),
        (D, 2, " 2-C", None, "trailing   ", 1e-300, -0.0),
    ]
    df = spark.createDataFrame(rows, schemas.TODAY_SNAPSHOT)
    snap = CsvSnapshot(spark, str(tmp_path / "snap"), schemas.TODAY_SNAPSHOT)
    snap.write(df.limit(1))
    snap.write(df)
    got = sorted((tuple(r) for r in snap.read().collect()), key=str)
    # CSV cannot tell an empty string from a missing one; only that may change.
    want = [tuple(None if v == "" else v for v in row) for row in rows]
    assert got == sorted(want, key=str)
    header = open(next(p for p in (tmp_path / "snap").rglob("*.csv"))).readline()
    assert header.startswith('"",')


def test_dated_files_take_the_day_from_the_name(spark, tmp_path):
    folder = tmp_path / "daily"
    folder.mkdir()
    header = "station_code,device_code,device_capacity,inverter_actual_power\n"
    (folder / "inverter_d_20240128.csv").write_text(header + "1,1-A,100.0,5.5\n1,1-B,,\n")
    (folder / "inverter_d_20240129.csv").write_text(header + "2,2-A,50.0,-1.0\n")
    (folder / "inverter_d_latest.csv").write_text(header + "9,9-A,1.0,1.0\n")
    (folder / "notes.txt").write_text("not data\n")
    got = sorted(tuple(r) for r in read_dated_files(spark, str(folder), schemas.INVERTER_HISTORY).collect())
    assert got == [(1, "1-A", date(2024, 1, 28), 100.0, 5.5), (1, "1-B", date(2024, 1, 28), None, None),
                   (2, "2-A", date(2024, 1, 29), 50.0, -1.0)]


@pytest.mark.parametrize("slices", [1, 2, 7, 60, 500])
def test_jdbc_slices_cover_each_day_once(slices):
    bounds = date_bounds(day(60), day(1), slices)
    predicates = slice_predicates("report_date", bounds)
    assert predicates[-1] == "report_date IS NULL"

    def matches(predicate, d):
        # Evaluate the generated comparisons for one date.
        clauses = predicate.split(" AND ")
        for clause in clauses:
            _, op, value = clause.split(" ", 2)
            edge = date.fromisoformat(value.split("'")[1])
            if (op == "<" and not d < edge) or (op == ">=" and not d >= edge):
                return False
        return True

    for n in range(-5, 70):
        d = day(n)
        hits = [p for p in predicates[:-1] if "IS NOT NULL" in p or matches(p, d)]
        assert len(hits) == 1, (d, hits)


def test_refresh_twice_leaves_outputs_unchanged(spark, tmp_path, data_root):
    from curtailwatch.plans import refresh
    from curtailwatch.sources.tables import DailyInputs, read_table, scheduled_run

    folder = os.path.join(data_root, "sf0.001")
    run = scheduled_run(spark, folder)
    inputs = DailyInputs.from_folder(spark, folder)
    workspace = refresh.Workspace(spark, str(tmp_path / "ws"))
    refresh.seed_table(workspace.store, read_table(spark, folder, "inverter_store"))
    first = sorted(tuple(r) for r in refresh.refresh_inputs(inputs, workspace, run).collect())
    snaps = {k: sorted(map(tuple, t.read().collect())) for k, t in workspace.snapshots.items()}
    second = sorted(tuple(r) for r in refresh.refresh_inputs(inputs, workspace, run).collect())
    assert first == second
    assert snaps == {k: sorted(map(tuple, t.read().collect())) for k, t in workspace.snapshots.items()}
    assert min(r[2] for r in first) >= run.window_start


def test_many_writes_read_as_one_scan_with_day_pruning(spark, tmp_path):
    store = hs.history_store(spark, str(tmp_path / "store"))
    for n in range(1, 6):
        store.append(spark.createDataFrame(history_rows([day(n)]), schemas.INVERTER_HISTORY))
    df = store.read().where("report_date = DATE'2024-01-28'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "PartitionFilters" in plan
    assert df.count() == 2


def test_concurrent_appends_both_land(spark, tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    store = hs.history_store(spark, str(tmp_path / "store"))
    frames = [spark.createDataFrame(history_rows([day(n)]), schemas.INVERTER_HISTORY) for n in range(1, 5)]
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(store.append, frames))
    assert sorted(store.days()) == sorted(day(n) for n in range(1, 5))
    assert store.read().count() == 8


def test_quarantine_and_clean_history_cover_the_window_once(spark, tmp_path, data_root):
    from curtailwatch.plans import refresh
    from curtailwatch.plans.daily import DailyPlan
    from curtailwatch.sources.tables import DailyInputs, read_table, scheduled_run

    folder = os.path.join(data_root, "sf0.001")
    run = scheduled_run(spark, folder)
    workspace = refresh.Workspace(spark, str(tmp_path / "ws"))
    refresh.write_history_quarantine(DailyPlan(DailyInputs.from_folder(spark, folder), run), workspace)
    clean, rejected = workspace.history_quarantine
    window = read_table(spark, folder, "inverter_history").where(
        f"report_date BETWEEN DATE'{run.window_start}' AND DATE'{run.window_end}'")
    stacked = (clean.read().withColumnRenamed("device_full_code", "device_code")
               .unionByName(rejected.read().drop("reason")))
    assert sorted(map(tuple, stacked.collect()), key=str) == sorted(map(tuple, window.collect()), key=str)
    assert {r.reason for r in rejected.read().collect()} <= {"null", "zero", "negative"}
