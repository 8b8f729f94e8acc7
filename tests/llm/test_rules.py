"""Quality rules, licences, shards and the classifier on small made-up rows."""

import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from curtailwatch.llm.jobs import document_shards, rated, table
from curtailwatch.llm.licences import licence_scan
from curtailwatch.llm.line_rules import LineRules, frequent_lines, line_verdicts, text_measures, without_lines
from curtailwatch.llm.quality import features, fit, fit_ratings, quality_rating
from curtailwatch.llm.shards import assign_shards, shard_index, write_shards


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    often = Counter(runs)
    covered = {k + j for k, r in enumerate(runs) if often[r] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_match_plain_python(spark):
    rng = random.Random(5)
    texts = [None, "", " \n ", "a b c d e f g h a b c d e f g h", "x " * 40, "é|#\r\n\x0bq\n\nq"]
    texts += [" ".join(rng.choices("abc\n", k=rng.randint(1, 120))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "k long, text string")
    for row in text_measures(docs, "text").collect():
        assert tuple(row[1:6]) == measures(texts[row.k]), texts[row.k]


def test_frequent_lines_go_and_depleted_documents_are_rejected(spark):
    rules = LineRules(least_words=2, least_documents=5, line_share=0.1)
    letters = "abcdefghijklmnopqrstuvwxyz"  # digits do not tell lines apart
    own = lambda k: " ".join(letters[k // 26] + letters[k % 26] + x for x in letters[:9])
    rows = [(k, f"{own(k)}\nAccept all  COOKIES {k}", "a") for k in range(10)]
    rows += [(20, "accept all cookies 7\n", "a"), (21, "Accept all cookies 1", "b"), (22, None, None)]
    rows += [(30 + k, f"{own(99)}\n{own(98)}", "a") for k in range(20)]  # copies count once
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("line", F.lit(1))
    found = {r.doc.doc_id: r for r in line_verdicts(docs, docs.columns, rules=rules).withColumn(
        "rest", without_lines(F.col("doc.text"), F.col("doc.source"), F.col("removed"))).collect()}
    assert len(found) == len(rows)
    assert all(found[k].kept and found[k].rest == own(k) for k in range(10))
    assert not found[20].kept and found[21].kept and not found[22].kept
    assert all(found[30 + k].kept and found[30 + k].removed is None for k in range(20))


def test_boilerplate_counts_as_often_as_it_stands_in_a_text(spark):
    rules = LineRules(least_documents=5, line_share=0.1)
    post = lambda k, n: f"Posted {2000 + n} at {1000 + k} by guest Reply Report"
    own = lambda k: " ".join(f"own{k}x{j}" for j in range(10)).translate(str.maketrans("0123456789", "abcdefghij"))
    full = lambda k: "\n".join([own(k), *[post(k, n) for n in range(30)]])
    rows = [(k, full(k), "forum") for k in range(10)] + [(20 + k, full(3), "forum") for k in range(3)]
    rows += [(30, "\n".join([*[own(40 + k) for k in range(9)], post(0, 1), post(0, 2)]), "forum")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc.doc_id: r for r in line_verdicts(docs, ["doc_id"], rules=rules).collect()}
    assert all(found[k].removed_words == 240 and not found[k].kept for k in [*range(10), 20, 21, 22])
    assert found[30].removed_words == 16 and found[30].kept


def test_equal_shares_of_a_host_give_equal_verdicts(spark):
    sizes = [50, 200, 1000, 4000]
    words = lambda k: "".join(chr(97 + int(d)) for d in str(k))  # digits do not tell lines apart
    rows = [(n, k, f"own {words(k)}" + "\nShare this page" * (k % 10 == 0) + "\nrare notice" * (k % 1000 == 7), f"host{n}")
            for n in sizes for k in range(n)]
    docs = spark.createDataFrame(rows, "size long, k long, text string, source string")
    found = line_verdicts(docs, ["size", "k"]).groupBy("doc.size").agg(
        F.sum("removed_words").alias("words"), F.count("removed_words").alias("texts")).collect()
    assert {r["size"]: (r.words, r.texts) for r in found} == {n: (3 * n // 10, n // 10) for n in sizes}


def test_lines_at_the_limit_go_on_every_host(spark):
    lines = F.when(F.col("id") < 200, F.array(F.struct(F.xxhash64("host").alias("line"), F.lit(1).alias("words"))))
    texts = (spark.range(40_000).withColumn("host", (F.col("id") % 20).cast("string"))  # 2000 texts each, 10 with the line
             .select("host", F.xxhash64("id").alias("copy"), lines.alias("lines")))
    assert frequent_lines(texts, LineRules(least_documents=5, line_share=0.005)).count() == 20


def test_licences_by_phrase_and_by_notice(spark):
    rows = [(1, "x Released under the MIT License."), (2, "so Licensed under CC BY-NC 4.0 ok"), (3, "mit and license apart"),
            (4, None), (5, "General public-LICENSE, mit\nlicense"), (6, "Redistribution and use in source and binary forms"),
            (7, "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                "that the following conditions are met: 1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("words", F.lit("clash"))
    found = {r.doc.doc_id: r for r in licence_scan(docs, ["doc_id", "words"]).collect()}
    assert [found[k].labels for k in range(1, 8)] == [["mit"], ["cc-by-nc"], [], [], ["gpl", "mit"], [], ["bsd"]]
    assert found[1].places == [4] and found[5].places == [0, 3] and found[5].phrase_labels == ["gpl", "mit"]
    assert found[4].n_words == 0 and found[4].score == 0


def test_shards_fit_their_limit(spark, tmp_path):
    rows = [(k, "x" * (k % 97)) for k in range(2000)] + [(7, "y" * 50)] * 500 + [(8, "z" * 5000), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("clash"))
    found = assign_shards(docs, 2000, ["doc_id", "text"]).collect()
    assert Counter((r.doc.doc_id, r.doc.text) for r in found) == Counter(rows)
    sizes = Counter()
    for r in found:
        sizes[r.shard] += r.bytes
    assert all(sizes[r.shard] == r.shard_bytes and (r.shard_bytes <= 2000 or r.shard_rows == 1) for r in found)
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert assign_shards(docs.limit(0), 2000, ["doc_id"]).count() == 0
    write_shards(docs, str(tmp_path / "out"), 20_000)
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(rows)


def test_documents_are_read_back_from_their_shards(spark, tmp_path):
    rows = [(k, "é" * (k % 50)) for k in range(300)] + [(7, None), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    write_shards(docs, str(tmp_path / "out"), 2000)
    found = shard_index(spark, str(tmp_path / "out"), docs.schema).collect()
    assert Counter((r.doc_id, r.bytes) for r in found) == Counter((k, len((t or "").encode())) for k, t in rows)
    assert len({r.shard for r in found}) > 1 and all(r.shard_bytes <= 2000 for r in found)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    placed = document_shards(spark, str(tmp_path))
    assert placed.count() == len(rows) and all("/_shard=b" in f for f in placed.inputFiles())


def test_classifier_learns_ordered_grades(spark):
    rng = random.Random(6)
    def text(grade):
        words = [f"w{rng.randrange(300)}" for _ in range(60)]
        return " ".join(words + ["awful"] * (grade == 0) + ["dull"] * (grade < 2))
    grades = [rng.randrange(3) for _ in range(900)]
    texts = [text(g) for g in grades]
    model = fit([features(t) for t in texts[:600]], np.array(grades[:600]))
    assert (np.diff(model.thresholds) > 0).all()
    above = model.above(np.array([model.score(t) for t in texts[600:]]))
    assert (((above > 0.5).sum(axis=1)) == np.array(grades[600:])).mean() > 0.9
    docs = spark.createDataFrame([*enumerate(texts), (5000, None)], "doc_id long, text string")
    ratings = spark.createDataFrame([*enumerate(grades), (5000, None), (None, 1)], "doc_id long, grade int")
    rated = docs.select("doc_id", quality_rating(fit_ratings(docs, ratings), F.col("text")).alias("r")).collect()
    assert len(rated) == 901
    assert np.corrcoef([r.r.expected_grade for r in rated[:900]], grades)[0, 1] > 0.9


def test_ratings_hold_for_labels_left_out_of_the_fit(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = table(spark, folder, "labels").dropna()
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    docs = table(spark, folder, "documents").join(labels, "doc_id")
    kept = (rated(docs, labels.filter(~held_out)).select("doc.*", "rating.top_probability").filter(held_out)
            .groupBy("quality", "toxic").agg(F.avg((F.col("top_probability") >= 0.5).cast("int")).alias("share")))
    share = {(r.quality, r.toxic): r.share for r in kept.collect()}
    assert share[1, 0] > 0.97 and share[1, 1] < 0.25 and share[0, 0] < 0.25
