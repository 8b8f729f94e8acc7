"""Sharding by extendible hashing: only shards that are too large are split.

A directory names each shard by the leading bits of its rows' hashes.  A shard
above the byte limit is split on the next bit, until every one fits.  All steps
are DataFrame expressions, and the directory stays a table.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from curtailwatch.llm.columns import row_of
from curtailwatch.llm.storage import saved

#: Bits read beyond those that even shards would need; unevenness is settled in them.
SPARE_BITS = 3


def _directory(cells: DataFrame, bits: int, limit: int) -> DataFrame:
    """``(path, cell, depth, bytes, rows)``: the shallowest prefix of each cell that fits.

    Cells that alone exceed the limit keep all their bits.
    """
    depths = F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")
    deep = cells.select("path", "cell", "bytes", "rows", depths).withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {bits} - depth)"))
    sizes = deep.groupBy("path", "depth", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    usable = sizes.filter((F.col("bytes") <= limit) | (F.col("depth") == bits))
    return (deep.select("path", "cell", "depth", "prefix").join(usable, ["path", "depth", "prefix"])
            .groupBy("path", "cell").agg(F.min(F.struct("depth", "bytes", "rows")).alias("own"))
            .select("path", "cell", "own.*"))


def assign_shards(docs: DataFrame, limit: int, carry: list[str], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The shard of every row of ``docs``, with the row's columns ``carry`` in struct ``doc``.

    Columns ``bytes`` (of the text in UTF-8), ``shard`` (its hash bits as a
    string of 0 and 1; empty if one shard holds everything), ``shard_bytes``
    and ``shard_rows``.  Every shard has at most ``limit`` bytes, except where
    a single row is larger, which gets a shard of its own.

    Rows are spread by the hash of their id.  Where many rows share an id, or
    large texts fall together, further bits come from the rows' places in a
    saved copy of these rows, so repeated rows are split as well.  A null text has
    no bytes; null ids are hashed like any other.
    """
    pending = docs.select(row_of(carry).alias("doc"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes"),
                       F.xxhash64(id_col).alias("code"), F.lit("").alias("path"))
    done = None
    while True:
        largest = pending.groupBy("path").agg(F.sum("bytes").alias("n")).agg(F.max("n")).first()[0] or 0
        bits = max(0, ceil(log2(max(largest, 1) / limit))) + SPARE_BITS
        placed = pending.withColumn("cell", F.shiftrightunsigned("code", 64 - bits))
        cells = placed.groupBy("path", "cell").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
        # Saved, so that its size is known and a small one is broadcast: the rows are not shuffled to join it.
        own = saved(_directory(cells, bits, limit)
                    .withColumnsRenamed({"bytes": "shard_bytes", "rows": "shard_rows"}), "shard_directory")
        name = F.concat("path", F.expr(f"left(lpad(bin(cell), {bits}, '0'), depth)"))
        found = placed.join(own, ["path", "cell"]).withColumn("shard", name)
        over = (F.col("shard_bytes") > limit) & (F.col("shard_rows") > 1)
        fitting = found.filter(~over).select("doc", "bytes", "shard", "shard_bytes", "shard_rows")
        done = fitting if done is None else done.union(fitting)
        if own.filter(over).isEmpty():
            return done
        crowded = found.filter(over).select("doc", "bytes", "code", F.col("shard").alias("path"))
        pending = (saved(crowded.withColumn("place", F.monotonically_increasing_id()), "shard_rows")
                   .withColumn("code", F.xxhash64("code", "place")).drop("place"))


def shard_column(names: list[str]) -> str:
    """The name under which shards are told apart among columns ``names``."""
    name = "_shard"
    while name in names:
        name = "_" + name
    return name


def write_shards(docs: DataFrame, path: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write all rows and columns of ``docs`` as Parquet, one folder ``_shard=b<bits>`` for each shard.

    If ``docs`` has a column of that name, the folders' begins with more underscores.

    Large shards may be written by several tasks, each adding a file.
    """
    placed = assign_shards(docs, limit, docs.columns, id_col, text_col)
    name = shard_column(docs.columns)
    (placed.select("doc.*", F.concat(F.lit("b"), "shard").alias(name)).hint("rebalance", name)
     .write.partitionBy(name).parquet(path))


def shard_index(spark: SparkSession, path: str, schema: StructType, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``(id_col, bytes, shard, shard_bytes, shard_rows)`` for every row in the shards at ``path``.

    ``schema`` is that of the written rows.
    """
    name = shard_column(schema.names)
    written = spark.read.schema(StructType([schema[id_col], schema[text_col], StructField(name, StringType())])).parquet(path)
    rows = written.select(id_col, F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes"),
                          F.expr(f"substring({name}, 2)").alias("shard"))
    sizes = rows.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.count("*").alias("shard_rows"))
    return rows.join(sizes, "shard").select(id_col, "bytes", "shard", "shard_bytes", "shard_rows")
