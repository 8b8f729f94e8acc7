"""The rolling history store of daily inverter output.

The store keeps the lookback window of daily inverter rows, one part per
day, so the daily job reads history locally instead of from the source
database.  Each run fetches only the days the store lacks and drops days
that fell out of the window, in one commit: every day comes wholly from the
store or wholly from the source, and a run stopped part-way leaves the
store as it was.

Only the list of missing dates (at most ``lookback`` of them) reaches the
driver; it comes from the store's manifest, and it turns into a pushed-down
``report_date IN (...)`` filter on the source scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curtailwatch import schemas
from curtailwatch.config import RunConfig
from curtailwatch.functions import date_spine
from curtailwatch.operators.scope import history_window
from curtailwatch.sources import fs
from curtailwatch.sources.versioned import VersionedTable


def history_store(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, schemas.INVERTER_HISTORY, day_column="report_date")


def missing_history_dates(spark: SparkSession, stored: DataFrame, run: RunConfig) -> DataFrame:
    """Window days (D-lookback to D-1) without any stored row."""
    spine = date_spine(spark, run.window_start, run.window_end)
    return spine.join(stored.select("report_date").distinct(), "report_date", "left_anti")


def missing_days(store: VersionedTable, run: RunConfig) -> list[date]:
    stored = set(store.days())
    return [d for d in run.window_days() if d not in stored]


def backfill_history(store: VersionedTable, source: DataFrame, run: RunConfig,
                     refresh_days: bool = False) -> int:
    """Fetch the window days the store lacks and expire older days, in one commit.

    Stored days are kept as they are, even when stale or partly written;
    with ``refresh_days`` every window day is fetched again and replaced.
    A day the source does not have stays missing and is retried next run.
    Days that a stream has brought so far are fetched as well if the source has
    them, since the stream may not have completed them.
    """
    days = run.window_days() if refresh_days else missing_days(store, run)
    streamed = [d for d in store.streamed_days() if d in set(run.window_days()) - set(days)]
    if streamed:
        found = source.where(F.col("report_date").isin(streamed)).select("report_date").distinct()
        days = sorted({*days, *(r.report_date for r in found.collect())})
    fetched = source.where(F.col("report_date").isin(days)) if days else source.limit(0)
    return store.replace_days(fetched, days, keep_from=run.window_start)


def expire_history(store: VersionedTable, run: RunConfig) -> int:
    """Drop store days before D-lookback; later days, even after D-1, stay."""
    return store.retain_from(run.window_start)


def store_history_for_run(store: VersionedTable, run: RunConfig) -> DataFrame:
    """Store rows of the window, in the source's shape, for the daily estimate."""
    return store.read().where(F.col("report_date").between(F.lit(run.window_start), F.lit(run.window_end)))


def stale_history_days(stored: DataFrame, source: DataFrame, run: RunConfig) -> DataFrame:
    """Stored window days whose rows no longer agree with the source, and by how many rows.

    Rows are compared as a whole and with their number of repeats.  A day that
    the source no longer holds is stale with all its rows; a day without stored
    rows is missing, not stale.  Both sides are first summed up by station and
    day, so that only those that differ are shuffled row by row.
    """
    columns, station_day = schemas.INVERTER_HISTORY.names, ["station_code", "report_date"]
    held = history_window(stored, run)
    days = held.select("report_date").distinct()  # at most one row for each day of the window
    both = (held.select(*columns, F.lit(1).alias("side"))
            .unionByName(history_window(source, run).join(F.broadcast(days), "report_date", "left_semi")
                         .select(*columns, F.lit(-1).alias("side"))))
    digest = lambda *seed: F.sum(F.col("side") * F.xxhash64(*seed, *columns).cast("decimal(20,0)"))
    differing = (both.groupBy(*station_day).agg(F.sum("side").alias("n"), digest().alias("a"), digest(F.lit("b")).alias("b"))
                 .where("n != 0 OR a != 0 OR b != 0"))
    return (both.join(differing, station_day, "left_semi")
            .groupBy(*columns).agg(F.sum("side").alias("over")).where("over != 0")
            .groupBy(*station_day).agg(F.sum(F.greatest("over", F.lit(0))).alias("stored_only"),
                                       F.sum(F.greatest(-F.col("over"), F.lit(0))).alias("source_only"))
            .groupBy("report_date").agg(F.sum("stored_only").alias("stored_only"), F.sum("source_only").alias("source_only"),
                                        F.count("station_code").alias("stations")))


def refetch_stale_days(store: VersionedTable, source: DataFrame, run: RunConfig) -> list[date]:
    """Replace the stale days of the store by the source's rows, in one commit; returns them.

    Days that the source no longer holds stay as they are stored.
    """
    stale = [r.report_date for r in stale_history_days(store.read(), source, run).collect()]
    rows = source.where(F.col("report_date").isin(stale))
    days = sorted(r.report_date for r in rows.select("report_date").distinct().collect()) if stale else []
    if days:
        store.replace_days(rows, days)
    return days


def reclaimable_folders(store: VersionedTable, keep_versions: int = 1) -> DataFrame:
    """The store's data folders that its newest versions don't need, with their day and size.

    Nothing is deleted here.  Jobs that still read an older version need its
    folders, so keep as many versions as may be in use.
    """
    rows = [(f"{store.root}/{path}", part.day, version, *fs.size(store.spark, f"{store.root}/{path}"))
            for path, (version, part) in store.freed_folders(keep_versions).items()]
    return store.spark.createDataFrame(rows, "path string, report_date date, last_version long, files long, bytes long")
