"""Token ids in ORC files, in ascending document order.

Each row holds a document's id and its token ids.  ORC writes the ids with
integer run-length encoding, in stripes that tasks read in parallel.  The
files are sorted by document id and carry row indexes and Bloom filters on it,
so a lookup of a few documents skips the stripes and row groups of others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curtailwatch.llm.encoding import TEXTS, word_ids
from curtailwatch.llm.storage import saved

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
    "compression": "none",  # packed integers hardly shrink further
}


def encoded(docs: DataFrame, tokenizer: str, end_id: int | None = None,
            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)`` per document, with ``end_id`` after its last token if given.

    A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer).encode
        end = b"" if end_id is None else np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                ids = [x + end for x in encode([t or "" for t in part.column(1).to_pylist()])]
                offsets = np.zeros(len(ids) + 1, dtype=np.int32)
                np.cumsum([len(x) // 4 for x in ids], out=offsets[1:])
                values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)], ["doc_id", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {id_type}, ids array<int>")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document and write the ids to ORC files under ``path``.

    Texts are put in order before they are encoded, since they are smaller
    than their ids.  File n holds smaller ids than file n + 1; documents with
    equal ids are ordered by their text, and null ids come first.
    """
    ordered = (docs.select(id_col, text_col)
               .repartitionByRange(F.col(id_col).asc_nulls_first(), F.xxhash64(text_col))
               .sortWithinPartitions(F.col(id_col).asc_nulls_first(), F.xxhash64(text_col), text_col))
    encoded(ordered, tokenizer, end_id, id_col, text_col).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, ids)`` from the files under ``path``; filters on ``doc_id`` skip stripes."""
    return spark.read.orc(path)


def _checksums(ids: pa.ListArray) -> np.ndarray:
    values = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
    ends = ids.offsets.to_numpy().tolist()
    return np.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], dtype=np.int64)


def with_checksums(tokens: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Replace a column of ids by ``n_ids`` and ``ids_crc32``.

    The checksum is the unsigned CRC-32 of the ids as little-endian unsigned
    32-bit integers.
    """
    kept = [c for c in tokens.columns if c != ids_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(len(kept))
            n = pa.array(np.diff(ids.offsets.to_numpy()).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], n, pa.array(_checksums(ids))], [*kept, "n_ids", "ids_crc32"])

    types = [f"`{c}` {tokens.schema[c].dataType.simpleString()}" for c in kept]
    return tokens.select(*kept, ids_col).mapInArrow(run, ", ".join([*types, "n_ids long", "ids_crc32 long"]))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids start in the whole sequence of ids under ``path``.

    Columns ``doc_id``, ``start``, ``n_ids`` and ``ids_crc32``.  Starts are
    counted within each file, and the totals of the files before it are added;
    only those totals, one row a file, are put in one order.
    """
    tokens = read_token_files(spark, path).select("doc_id", F.input_file_name().alias("file"),
                                                  F.monotonically_increasing_id().alias("row"), "ids")
    rows = saved(with_checksums(tokens), "token_index")
    in_file = Window.partitionBy("file").orderBy(F.col("doc_id").asc_nulls_first(), "row")
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    files = (rows.groupBy("file").agg(F.sum("n_ids").alias("n"))
             .withColumn("before", F.sum("n").over(Window.orderBy(number)) - F.col("n")))
    return (rows.withColumn("start", F.sum("n_ids").over(in_file) - F.col("n_ids"))
            .join(files, "file")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_ids", "ids_crc32"))
