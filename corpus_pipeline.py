"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with their columns; the last returns the pieces of the packed sequences.
``run`` writes each stage's result and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curtailwatch.llm.columns import row_of
from curtailwatch.llm.jobs import packed_pieces, rated, table
from curtailwatch.llm.line_rules import line_verdicts, without_lines
from curtailwatch.llm.near_duplicates import near_duplicate_groups
from curtailwatch.llm.storage import saved


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier expects to be good and harmless."""
    return rated(docs, table(spark, folder, "labels")).filter("rating.top_probability >= 0.5").select("doc.*")


def apply_line_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without boilerplate lines; repetitive and depleted ones are left out."""
    text = without_lines(F.col("doc.text"), F.col("doc.source"), F.col("removed"))
    changed = {"text": text, "n_chars": F.when(F.col("removed").isNull(), F.col("doc.n_chars")).otherwise(F.length(text))}
    return line_verdicts(docs, docs.columns).filter("kept").select(
        *[changed.get(c, F.col(f"doc.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id; one without an id only if none has one.

    Ids may be missing or repeated, so rows are told apart by their places in a saved copy.
    """
    rows = saved(docs.select(row_of(docs.columns).alias("doc"),
                             F.monotonically_increasing_id().alias("place")), "placed_documents")
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "place")
    groups = near_duplicate_groups(rows.select(key.alias("key"), "doc.text"), "key")
    first = groups.filter("key.place = component_id.place").select("key.place")
    return rows.join(first, "place", "left_semi").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents, cut and packed into sequences of 1024 tokens."""
    return packed_pieces(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("quality rules", apply_line_rules),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
