"""Text jobs over a folder of tables.

Every function takes ``(spark, folder)``, where ``folder`` holds the tables
as ``<name>.parquet``, works on whole tables and returns one row for each
document, piece or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curtailwatch.llm.best_fit import packed_whole
from curtailwatch.llm.bpe import bpe_encoded
from curtailwatch.llm.columns import row_of
from curtailwatch.llm.fill_in_middle import restored, with_middle_last
from curtailwatch.llm.filter_audit import filter_interactions, later_copies, text_facts
from curtailwatch.llm.licences import licence_scan
from curtailwatch.llm.line_rules import line_verdicts
from curtailwatch.llm.near_duplicates import near_duplicate_groups
from curtailwatch.llm.packing import packed
from curtailwatch.llm.quality import fit_ratings, quality_rating
from curtailwatch.llm.shards import shard_index, write_shards
from curtailwatch.llm.token_files import token_index, write_token_files
from curtailwatch.sources.workspace import fresh_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint (hex) and the group of near copies it belongs to."""
    groups = near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as ORC and return where each document lies in them."""
    path = fresh_folder(spark, "token_files")
    write_token_files(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_index(spark, path).withColumnRenamed("n_ids", "n_tokens")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; one row for each piece."""
    return packed_pieces(table(spark, folder, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of ``docs`` lies in sequences of 1024 tokens, with a checksum of its ids."""
    return packed(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, with_ids=False)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's repetition measures, and whether the quality rules keep it."""
    return (line_verdicts(table(spark, folder, "documents"), ["doc_id"])
            .select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", F.coalesce("removed_words", F.lit(0)).alias("removed_words")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in shards of at most 64 MB of text and return where each document lies in them."""
    docs, path = table(spark, folder, "documents"), fresh_folder(spark, "shards")
    write_shards(docs, path, 64 << 20)
    return shard_index(spark, path, docs.schema)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, and where."""
    joined = lambda c: F.array_join(c, ",")
    return licence_scan(table(spark, folder, "documents"), ["doc_id"]).select(
        "doc.doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        joined("phrase_labels").alias("base_labels"), joined("labels").alias("labels"), "score")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents by the multilingual ranks and decode them again; digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return bpe_encoded(table(spark, folder, "documents"), ranks, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))


def rated(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every row of ``docs`` in struct ``doc``, with struct ``rating`` by a model fitted on ``labels``.

    A label's grade is 2 for good text, 1 for poor but harmless text and 0 for
    toxic text, however well written.
    """
    grades = labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, F.col("quality") + 1).alias("grade"))
    return docs.select(row_of(docs.columns).alias("doc"), quality_rating(fit_ratings(docs, grades), F.col("text")).alias("rating"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's expected grade and its chance of the highest one; kept from one half on."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return (rated(docs, table(spark, folder, "labels")).select("doc.doc_id", "rating.*")
            .withColumn("kept", F.col("top_probability") >= 0.5))


def middles_last(spark: SparkSession, folder: str) -> DataFrame:
    """Move the middle of all documents to their end and back; where they were cut, and digests of both texts."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return with_middle_last(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from all documents, by source, in each of their 120 orders."""
    facts = text_facts(table(spark, folder, "documents"))
    failing = {
        "A": facts.filter("words < 50"),
        "B": facts.filter("100 * distinct_words < 65 * words"),
        "C": facts.filter("100 * capitals > 5 * chars"),
        "D": facts.filter("symbols > 0"),
        "E": later_copies(facts),
    }
    labels = table(spark, folder, "labels").selectExpr("doc_id AS id", "quality = 1 AS good", "toxic = 1 AS toxic")
    return filter_interactions(facts, failing, labels)


def whole_documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into few sequences of 4096 tokens and cut only longer ones; one row for each piece."""
    return packed_whole(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1, with_ids=False)
