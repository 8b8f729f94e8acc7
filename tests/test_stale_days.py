"""Stale days of the history store, refetching them, and the folders this frees."""

import os
from collections import Counter
from datetime import date, timedelta

import pytest

from curtailwatch import jobs, schemas
from curtailwatch.config import RunConfig
from curtailwatch.sources import history_store as hs
from curtailwatch.sources.tables import read_table

D = date(2026, 5, 20)
RUN = RunConfig.scheduled(D)


def files(table):
    return {os.path.join(folder, n) for folder, _, names in os.walk(f"{table.root}/data") for n in names if n.endswith(".parquet")}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stale_days_match_plain_python(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {name}")
    rows = {t: Counter(map(tuple, read_table(spark, folder, t).collect())) for t in ("inverter_store", "inverter_history")}
    want = {}
    for day in RUN.window_days():
        stored, source = (Counter({r: n for r, n in rows[t].items() if r[2] == day}) for t in rows)
        if stored and stored != source:
            left, right = stored - source, source - stored
            want[day] = (left.total(), right.total(), len({r[0] for r in (*left, *right)}))
    assert want and {r[0]: tuple(r[1:]) for r in jobs.stale_history_days(spark, folder, RUN).collect()} == want


def day_rows(spark, days, energy):
    return spark.createDataFrame([(s, "a", d, None, energy) for d in days for s in (1, 1, 2)], schemas.INVERTER_HISTORY)


def test_a_store_taken_over_is_not_copied(spark, tmp_path):
    left = str(tmp_path / "left")
    old, kept, stale, gone = (D - timedelta(days=n) for n in (61, 60, 9, 8))
    day_rows(spark, [old, kept, stale, gone], 1.0).write.parquet(left)
    source = day_rows(spark, [kept], 1.0).unionByName(day_rows(spark, [stale, D - timedelta(days=1)], 2.0))
    store = hs.history_store(spark, str(tmp_path / "store"))
    store.take_over(left)
    assert store.days() == [old, kept, stale, gone] and store.read().count() == 12
    hs.expire_history(store, RUN)
    assert store.days() == [kept, stale, gone] and store.read().count() == 9 and not files(store)
    hs.backfill_history(store, source, RUN)
    assert {f.split("report_date=")[1][:10] for f in files(store)} == {str(D - timedelta(days=1))}
    found = {r.report_date: tuple(r[1:]) for r in hs.stale_history_days(store.read(), source, RUN).collect()}
    assert found == {stale: (3, 3, 2), gone: (3, 0, 2)}
    # A day that the source no longer holds must not be lost.
    assert hs.refetch_stale_days(store, source, RUN) == [stale]
    assert Counter((r.report_date, r.inverter_actual_power) for r in store.read().collect()) == {
        (kept, 1.0): 3, (stale, 2.0): 3, (gone, 1.0): 3, (D - timedelta(days=1), 2.0): 3}
    assert hs.reclaimable_folders(store).count() == 0
    hs.backfill_history(store, source, RUN, refresh_days=True)
    assert {r.report_date for r in hs.reclaimable_folders(store).collect()} == {stale, D - timedelta(days=1)}
    assert store.days() == [kept, stale, D - timedelta(days=1)]


def test_refreshed_store_has_no_stale_days(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    fresh = jobs.backfill_refresh_days(spark, folder, RUN)
    assert hs.stale_history_days(fresh, read_table(spark, folder, "inverter_history"), RUN).count() == 0


def test_freed_folders_are_the_expired_and_corrected_days(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = jobs.reclaimable_store_folders(spark, folder, RUN).collect()
    stale = {r.report_date for r in jobs.stale_history_days(spark, folder, RUN).collect()}
    expired = {r.report_date for r in read_table(spark, folder, "inverter_store").collect() if r.report_date < RUN.window_start}
    assert {r.report_date for r in rows} == stale | expired
    assert all(r.files > 0 and r.bytes > 0 and os.path.isdir(r.path.removeprefix("file:")) for r in rows)
