"""Stages that turn raw documents into training sequences, on small made-up rows."""

from collections import Counter

from corpus_pipeline import drop_near_duplicates


def test_one_of_each_group_of_near_copies_stays_whatever_the_ids(spark):
    text = lambda k: " ".join(f"w{k * 1000 + j}" for j in range(60))
    rows = [(None, text(1)), (None, text(2)), (None, text(2)), (5, text(3)), (5, text(4)), (7, text(5)), (6, text(5)),
            (None, text(5)), (8, text(6)), (8, text(6)), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert Counter(map(tuple, found.collect())) == Counter(
        [(None, text(1)), (None, text(2)), (5, text(3)), (5, text(4)), (6, text(5)), (8, text(6)), (9, None)])
