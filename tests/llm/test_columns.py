"""Every text operator and stage on tables with columns of clashing and odd names, and on empty tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from curtailwatch.llm import jobs
from curtailwatch.llm.best_fit import packed_whole
from curtailwatch.llm.bpe import bpe_encoded
from curtailwatch.llm.fill_in_middle import with_middle_last
from curtailwatch.llm.filter_audit import text_facts
from curtailwatch.llm.imatch import band_lexicon, with_fingerprints
from curtailwatch.llm.licences import licence_scan
from curtailwatch.llm.line_rules import line_verdicts
from curtailwatch.llm.near_duplicates import near_duplicate_groups
from curtailwatch.llm.packing import packed
from curtailwatch.llm.shards import shard_index, write_shards
from curtailwatch.llm.token_files import token_index, write_token_files

NAMES = ["rating", "_shard", "shard", "a.b", "doc", "bytes", "removed", "kept", "own", "path", "place", "n", "form", "output", "row",
         "part", "words", "host", "copy", "measured", "code", "key", "ids", "simhash", "component_id"]


@pytest.fixture(scope="module", params=["rows", "empty"])
def docs(request, spark):
    text = lambda k: " ".join(f"word{k}x{j}" for j in range(60)) if k % 5 else None
    rows = [(k if k % 7 else None, text(k), "en", "site", 1) for k in range(40 if request.param == "rows" else 0)]
    return (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
            .select("*", *[F.lit(k).alias(n) for k, n in enumerate(NAMES)]))


@pytest.fixture(scope="module")
def labels(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("labels")
    spark.createDataFrame([(k, k % 2, 0) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_operators_keep_their_rows(spark, docs, labels, tokenizer_dir, tmp_path):
    tokenizer = lambda name: os.path.join(tokenizer_dir, name)
    write_shards(docs, str(tmp_path / "shards"), 2000)
    write_token_files(docs, str(tmp_path / "tokens"), tokenizer("byte_bpe_50k.json"), end_id=2)
    found = {
        "near duplicates": near_duplicate_groups(docs),
        "fingerprints": with_fingerprints(docs, band_lexicon(docs, "text", (0.01, 0.5)), {"text": "print"}),
        "ratings": jobs.rated(docs, jobs.table(spark, labels, "labels")),
        "shards": shard_index(spark, str(tmp_path / "shards"), docs.schema),
        "token files": token_index(spark, str(tmp_path / "tokens")),
        "line rules": line_verdicts(docs, docs.columns),
        "packing": packed(docs, tokenizer("byte_bpe_50k.json"), end_id=0, window=1 << 15).where("start = 0"),
        "byte pairs": bpe_encoded(docs, tokenizer("byte_bpe_multi_50k.tiktoken")),
        "licences": licence_scan(docs, docs.columns),
        "facts": text_facts(docs),
        "middles": with_middle_last(docs),
        "whole documents": packed_whole(docs, tokenizer("word_bpe_49k.json"), end_id=1),
    }
    # Rows without an id may be one group to the duplicate search, but none is lost.
    assert {name: df.count() for name, df in found.items()} == dict.fromkeys(found, docs.count())
    for name in ("ratings", "line rules", "licences", "middles"):
        assert found[name].select("doc.*").columns == docs.columns
    if docs.count():
        assert spark.read.parquet(str(tmp_path / "shards")).drop("__shard").columns == docs.columns


def test_stages_return_the_columns_they_get(spark, docs, labels):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, labels)
        assert kept.columns == docs.columns, name
        assert kept.count() <= docs.count()
        assert all(r["a.b"] == NAMES.index("a.b") and r["rating"] == 0 for r in kept.collect())
    assert corpus_pipeline.STAGES[-1][1](spark, docs, labels).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
