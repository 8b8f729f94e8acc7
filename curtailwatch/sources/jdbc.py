"""Relational sources and the relational copy of the published table.

Reading: ``read_sliced`` reads a table through Spark's JDBC source in
parallel slices of a date column.  The slices are half-open ranges that
together cover every value exactly once, plus one slice for NULL, so no row
is missed or read twice whatever the number of slices.

Publishing: Spark's JDBC writer appends or overwrites whole tables but cannot
delete by predicate.  ``publish_day`` therefore writes the new rows in
parallel to a staging table created for this run, then, in one transaction
on the driver, deletes day D's rows from the target and inserts the staged
ones.  Readers see the old or the new day, never a mix; a run stopped before
the commit changes nothing, and a rerun gives the same table.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession


def date_bounds(start: date, end: date, slices: int) -> list[date]:
    """``slices - 1`` inner boundaries spreading ``start..end`` evenly."""
    span = (end - start).days + 1
    slices = max(1, min(slices, span))
    return [start + timedelta(days=(span * i) // slices) for i in range(1, slices)]


def slice_predicates(column: str, bounds: list[date]) -> list[str]:
    """WHERE clauses that split every value of ``column`` into disjoint slices."""
    edges = [f"DATE '{b.isoformat()}'" for b in bounds]
    if not edges:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    predicates = [f"{column} < {edges[0]}"]
    predicates += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(edges, edges[1:])]
    predicates += [f"{column} >= {edges[-1]}", f"{column} IS NULL"]
    return predicates


def read_sliced(spark: SparkSession, url: str, table: str, column: str, start: date, end: date,
                slices: int, properties: dict) -> DataFrame:
    """Read ``table`` in parallel slices of the date ``column``.

    ``start`` and ``end`` only shape the slices; rows outside them are read
    by the two open-ended slices.
    """
    predicates = slice_predicates(column, date_bounds(start, end, slices))
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties)


def publish_day(df: DataFrame, url: str, table: str, day: date, properties: dict,
                day_column: str = "report_date") -> None:
    """Replace ``day``'s rows of ``table`` with ``df`` in one transaction."""
    spark = df.sparkSession
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    df.write.jdbc(url, staging, mode="errorifexists", properties=properties)
    columns = ", ".join(df.columns)
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, str(value))
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        connection.setAutoCommit(False)
        try:
            delete = connection.prepareStatement(f"DELETE FROM {table} WHERE {day_column} = ?")
            delete.setDate(1, jvm.java.sql.Date.valueOf(day.isoformat()))
            delete.executeUpdate()
            connection.createStatement().executeUpdate(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}")
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.setAutoCommit(True)
            connection.createStatement().executeUpdate(f"DROP TABLE {staging}")
    finally:
        connection.close()
