"""Licence notices against the official texts."""

from itertools import combinations
from pathlib import Path

from curtailwatch.llm.licences import NOTICES, licence_scan

TEXTS = Path(__file__).parent / "licences"
LABELS = {"Apache-2.0": "apache", "BSD-3-Clause": "bsd", "GPL-3": "gpl", "ISC": "isc", "LGPL-2.1": "lgpl", "LGPL-3": "lgpl",
          "MIT": "mit", "MPL-2.0": "mpl"}
#: Official wording of licences whose whole text is not among the files.
PASSAGES = {
    "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
            "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
            "(at your option) any later version.",
    "cc-by": "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
             "conditions of this Creative Commons Attribution 4.0 International Public License (\"Public License\").",
    "cc-by-nc": "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
                "conditions of this Creative Commons Attribution-NonCommercial 4.0 International Public License "
                "(\"Public License\").",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                 "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
                 "binary, for any purpose, commercial or non-commercial, and by any means.",
}


def test_official_texts_are_found_by_their_notices(spark):
    rows = [(label, (TEXTS / f"{name}.txt").read_text()) for name, label in LABELS.items()] + list(PASSAGES.items())
    docs = spark.createDataFrame(rows, "label string, text string")
    found = licence_scan(docs, ["label"], phrases={"no such phrase": "none"}).collect()
    assert len(found) == len(rows)
    assert [(r.doc.label, r.labels) for r in found if r.labels != [r.doc.label] or r.score < 1] == []


def test_notices_are_found_whichever_words_differ(spark):
    notice = next(n for n in NOTICES if n.label == "bsd")
    spare = [k for k, w in enumerate(notice.words) if w not in " ".join(notice.phrases).split()]
    rows = [(" ".join("other" if k in changed else w for k, w in enumerate(notice.words)),)
            for changed in combinations(spare, len(notice.words) // 5)]
    docs = spark.createDataFrame(rows, "text string")
    assert licence_scan(docs, ["text"]).filter("labels = array('bsd')").count() == len(rows)
