"""Publishing the daily loss: replace day D's rows in one step.

The published table is day-partitioned and versioned, so replacing a day is
one manifest commit: readers see the old or the new rows of D, never a
mix, an empty result clears D, and a rerun gives the same table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curtailwatch import schemas
from curtailwatch.sources.versioned import VersionedTable


def loss_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, schemas.LIMIT_LOSS, day_column="report_date")


def replace_day(table: VersionedTable, result: DataFrame, as_of: date) -> int:
    """Replace day ``as_of`` of ``table`` with ``result``; other days stay untouched."""
    return table.replace_days(result, [as_of])


def replace_days(table: VersionedTable, result: DataFrame, days) -> int:
    """Replace several days at once, e.g. after recomputing a range."""
    return table.replace_days(result, days)
