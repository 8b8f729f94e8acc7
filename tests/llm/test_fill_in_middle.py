"""Texts with their middle moved to the end, against plain slicing, and back again."""

from hashlib import sha256

import pytest
import regex
from pyspark.sql import functions as F

from curtailwatch.llm import fill_in_middle as fim

# Made-up texts, some with whole or broken markers.
TEXTS = [None, "", "a", "ab", "one two  three\n four", "漢字 🙂🙂 é", "a <P> b", "<S>", "x<M", "<P<S<M <S P> >>" * 9, "long text " * 300]


def expected(doc, text):
    text = text or ""
    h = [int(sha256(f"1:{doc}".encode()).hexdigest()[k:k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    p, m, s = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}"
    return len(text), "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}"


def test_forms_cuts_and_restored_texts(spark):
    rows = [(k, TEXTS[k % len(TEXTS)], "x", 1) for k in range(20 * len(TEXTS))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, `out.put` long")
    found = fim.with_middle_last(docs).withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc.doc_id, r.doc.text)
        assert r.back == (r.doc.text or "") and r.doc["out.put"] == 1
    assert {r.form for r in found if r.doc.text and "<" not in r.doc.text} == {"plain", "psm", "spm"}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (4, "a b"), (4, "a b")], "doc_id long, text string")
    found = [tuple(r[1:]) for r in fim.with_middle_last(docs).collect()]
    assert len(found) == 4 and len(set(found)) == 2
    assert fim.with_middle_last(docs.limit(0)).count() == 0


@pytest.mark.parametrize("unit", [r"(?s:.)", r"\s*\S+\s*", r"\X"])
def test_long_texts_are_matched_in_stretches(monkeypatch, unit):
    units = regex.compile(f"({unit})*")
    text = "word é🙂 \n " * 50
    whole = fim.unit_ends(text, units)
    assert list(whole) == [m.end() for m in regex.finditer(unit, text)]
    monkeypatch.setattr(fim, "STRETCH", 20)
    assert fim.unit_ends(text, units) == whole


def test_text_that_is_not_made_of_units_stays_plain():
    own = fim.rearranged("a1b", "7", fim.MiddleRule(), regex.compile("([a-z])*"))
    assert (own["n"], own["form"], own["output"]) == (None, "plain", "a1b")
