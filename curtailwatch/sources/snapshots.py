"""Headed CSV snapshots and folders of one CSV file per day.

Snapshots of the extracted inputs are kept as headed CSV, the format other
tools of the team read, with a leading unnamed row-index column.  Reading
goes by column name against a fixed schema, never by position, so a column
added or moved by another writer cannot shift values.  Text survives the
round trip exactly: fields are quoted, quotes doubled, line breaks allowed,
and surrounding spaces kept.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curtailwatch.functions import file_date
from curtailwatch.sources import fs
from curtailwatch.sources.versioned import VersionedTable

INDEX_COLUMN = ""

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def with_row_index(df: DataFrame) -> DataFrame:
    """Prepend the unnamed row-index column (unique, not consecutive)."""
    return df.select(F.monotonically_increasing_id().alias(INDEX_COLUMN), *df.columns)


def cast_by_name(raw: DataFrame, schema: T.StructType, source: str) -> DataFrame:
    """Select ``schema``'s columns by header name from all-text rows and cast them."""
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{source}: header lacks {', '.join(missing)}")
    return raw.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


class CsvSnapshot:
    """A whole-table snapshot replaced atomically on every write."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.schema = schema
        text_schema = T.StructType([T.StructField(INDEX_COLUMN, T.StringType())]
                                   + [T.StructField(f.name, T.StringType()) for f in schema.fields])
        self.table = VersionedTable(spark, root, text_schema, fmt="csv",
                                    options={**CSV_WRITE_OPTIONS, **CSV_READ_OPTIONS})

    def write(self, df: DataFrame) -> int:
        indexed = with_row_index(df.select(*self.schema.names))
        as_text = indexed.select([F.col(f"`{c}`").cast("string").alias(c) for c in indexed.columns])
        return self.table.replace_all(as_text)

    def read(self) -> DataFrame:
        parts = self.table.parts()
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        raw = (self.spark.read.options(**CSV_READ_OPTIONS)
               .csv([f"{self.table.root}/{p.path}" for p in parts]))
        return cast_by_name(raw, self.schema, self.table.root)


def read_dated_files(spark: SparkSession, folder: str, schema: T.StructType,
                     day_column: str = "report_date", prefix: str = "inverter_d_") -> DataFrame:
    """Read a folder of headed daily CSV files as one table.

    Each file is named ``<prefix>YYYYMMDD.csv`` and lacks the day column;
    the day comes from the file name.  Other files are ignored.  Columns are
    matched by name: files with the same header are scanned together, whatever
    the order of their columns, and further columns are left out.
    """
    spelled = re.compile(re.escape(prefix) + r"\d{8}\.csv")
    names = [n for n in fs.list_names(spark, folder, directories=False) if spelled.fullmatch(n)]
    with ThreadPoolExecutor(max_workers=16) as pool:
        headers = list(pool.map(lambda n: fs.first_line(spark, f"{folder}/{n}"), names))
    scans = []
    for header in sorted(set(headers)):
        own = [f"{folder}/{n}" for n, h in zip(names, headers) if h == header]
        raw = (spark.read.options(**CSV_READ_OPTIONS).csv(own)
               .withColumn(day_column, file_date(F.col("_metadata.file_name"), prefix=prefix)))
        missing = [f.name for f in schema.fields if f.name not in raw.columns]
        if missing:
            raise ValueError(f"{own[0]}: header lacks {', '.join(missing)}")
        scans.append(raw.where(F.col(day_column).isNotNull()).select(
            [F.col(day_column) if f.name == day_column
             else F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]))
    return reduce(DataFrame.unionByName, scans) if scans else spark.createDataFrame([], schema)
