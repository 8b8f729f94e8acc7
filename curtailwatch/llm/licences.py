"""Finding licence notices in texts through a positional index of rare words.

Each notice is indexed by its rarest words, as counted over all texts, with
their places in the notice, and by so many that no match can lack them all.  A text looks up the indexed words it has; each
hit says where the notice would start.  The text's words from there on are
compared with the notice, and the notice's key phrases must be among them.
All steps are DataFrame expressions on one row, so nothing is shuffled but the
document counts of the notices' own words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curtailwatch.llm.columns import bound, row_of

#: Letters, digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Notice:
    """A licence notice; a text has it only if all ``phrases`` stand in the matching part."""

    label: str
    text: str
    phrases: tuple[str, ...]

    @property
    def words(self) -> list[str]:
        return re.findall(WORD, self.text.lower())


#: Phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual notices of common licences.
NOTICES = [
    Notice("mit", "Released under the MIT License", ("mit license",)),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
           "and associated documentation files (the \"Software\"), to deal in the Software without restriction",
           ("permission is hereby granted", "deal in the software without restriction")),
    Notice("apache", "Licensed under the Apache License, Version 2.0", ("apache license",)),
    Notice("gpl", "licensed under the GNU General Public License, version 3", ("gnu general public license",)),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
           "GNU General Public License as published by the Free Software Foundation",
           ("free software", "general public license")),
    Notice("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software "
           "Foundation", ("lesser general public license",)),
    Notice("lgpl", "This version of the GNU Lesser General Public License incorporates the terms and conditions of "
           "version 3 of the GNU General Public License", ("lesser general public license",)),
    Notice("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software "
           "Foundation", ("affero general public license",)),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met", ("source and binary forms", "conditions are met")),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
           "fee is hereby granted", ("with or without fee",)),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
           ("mozilla public license",)),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    Notice("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
           ("creative commons attribution noncommercial",)),
    Notice("cc-by-nc", "the terms and conditions of this Creative Commons Attribution-NonCommercial 4.0 International "
           "Public License", ("creative commons attribution noncommercial",)),
    Notice("cc-by", "licensed under a Creative Commons Attribution 4.0 International License",
           ("creative commons attribution 4 0",)),
    Notice("cc-by", "the terms and conditions of this Creative Commons Attribution 4.0 International Public License",
           ("creative commons attribution 4 0",)),
    Notice("unlicense", "This is free and unencumbered software released into the public domain",
           ("free and unencumbered software",)),
]


def _all_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _texts(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def rare_word_index(docs: DataFrame, text_col: str, notices: list[Notice], least: float) -> list[tuple[str, int, int]]:
    """``(word, notice, place)`` for the places of each notice whose words have the highest IDF in all texts.

    One place more than a match by a share ``least`` of the words can miss is
    taken, so that every match has at least one of them.  Only counts of the
    notices' own words reach the driver.
    """
    vocabulary = sorted({w for n in notices for w in n.words})
    present = F.array_intersect(_all_words(F.lower(text_col)), _texts(vocabulary))
    counts = dict(map(tuple, docs.select(F.explode(F.array_append(present, "")).alias("word"))
                      .groupBy("word").count().collect()))  # the empty word counts the texts
    idf = {w: log((counts.get("", 0) + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}
    found = []
    for k, notice in enumerate(notices):
        n = len(notice.words)
        enough = sum((n - missed) / n >= least for missed in range(n))
        rarest = sorted(enumerate(notice.words), key=lambda x: (-idf[x[1]], x[1], x[0]))[:enough]
        found += [(w, k, place) for place, w in sorted(rarest)]
    return found


def _places(words: Column, phrase: list[str]) -> Column:
    """Where the words of ``phrase`` stand consecutively; none where there are no words."""
    def found(own: Column) -> Column:
        hit = lambda i: reduce(Column.__and__, [F.get(own, i + k) == w for k, w in enumerate(phrase)])
        return F.filter(F.sequence(F.lit(0), F.size(own) - 1), hit)

    return F.coalesce(bound(words, found), F.array().cast("array<int>"))


def _alignments(words: Column, index: list[tuple[str, int, int]]) -> Column:
    """``(notice, start)`` for every place where an indexed word says that a notice may start."""
    postings = {}
    for word, notice, place in index:
        postings.setdefault(word, []).append(F.struct(F.lit(notice).alias("notice"), F.lit(place).alias("place")))
    lookup = F.create_map(*[x for w, p in postings.items() for x in (F.lit(w), F.array(*p))])
    rare = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                    lambda x: x["word"].isin(list(postings)))
    starts = F.transform(rare, lambda x: F.transform(
        F.try_element_at(lookup, x["word"]),
        lambda p: F.struct(p["notice"].alias("notice"), (x["at"] - p["place"]).alias("start"))))
    return F.filter(F.flatten(starts), lambda x: x["start"] >= 0)


def _matches(words: Column, starts: Column, notices: list[Notice], least: float) -> Column:
    """Label and score of each alignment whose words agree and that has all key phrases."""
    known = F.array(*[F.struct(F.lit(n.label).alias("label"), _texts(n.words).alias("words"),
                               _texts([f" {p} " for p in n.phrases]).alias("phrases")) for n in notices])

    def compared(x: Column, notice: Column) -> Column:
        own = F.slice(words, x["start"] + 1, F.size(notice["words"]))
        equal = F.filter(F.arrays_zip(own.alias("own"), notice["words"].alias("notice")), lambda p: p["own"] == p["notice"])
        part = F.concat(F.lit(" "), F.array_join(own, " "), F.lit(" "))
        return F.struct(notice["label"].alias("label"), F.when(
            F.forall(notice["phrases"], lambda p: F.contains(part, p)),
            F.size(equal) / F.size(notice["words"])).otherwise(0.0).alias("score"))

    scored = F.transform(starts, lambda x: F.get(
        F.transform(F.array(F.get(known, x["notice"])), lambda notice: compared(x, notice)), 0))
    return F.filter(scored, lambda s: s["score"] >= least)


def licence_scan(docs: DataFrame, carry: list[str], text_col: str = "text", notices: list[Notice] = NOTICES,
                 phrases: dict[str, str] = PHRASES, least: float = 0.8) -> DataFrame:
    """Licences named in each row of ``docs``, with the row's columns ``carry`` in struct ``doc``.

    ``n_words``; ``places``, the word numbers at which one of ``phrases``
    begins, in order; ``phrase_labels``, the labels of those; ``labels``, with
    the notices found by at least a share ``least`` of their words; and
    ``score``, the best such share, or 1 where only a phrase names the licence.
    A null text counts as empty.  Repeated rows get equal results.
    """
    index = rare_word_index(docs, text_col, notices, least)
    wanted = sorted({w for w, _, _ in index} | {p.split()[-1] for p in phrases})
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(row_of(carry).alias("doc"), text.alias("text"), _all_words(F.lower(text)).alias("words"))
    # Full lower-casing never hides an ASCII word; the exact words are taken where one of them occurs.
    exact = F.when(F.arrays_overlap("words", _texts(wanted)), _all_words(F.translate("text", UPPER, LOWER)))
    chosen = words.select("doc", F.size("words").cast("long").alias("n_words"), exact.alias("words"))
    found = chosen.select(
        "doc", "n_words", "words", bound(F.col("words"), lambda w: _alignments(w, index)).alias("starts"),
        *[_places(F.col("words"), p.split()).alias(f"phrase{k}") for k, p in enumerate(phrases)])
    named = F.array_compact(F.array(*[F.when(F.size(f"phrase{k}") > 0, F.lit(label))
                                      for k, label in enumerate(phrases.values())]))
    matches = F.coalesce(bound(F.col("words"), lambda w: _matches(w, F.array_distinct("starts"), notices, least)),
                         F.array().cast("array<struct<label:string,score:double>>"))
    result = found.select("doc", "n_words", matches.alias("matches"), named.alias("named"),
                          F.array_sort(F.concat(*[f"phrase{k}" for k in range(len(phrases))])).alias("places"))
    return result.select(
        "doc", "n_words", "places", F.array_sort(F.array_distinct("named")).alias("phrase_labels"),
        F.array_sort(F.array_union("named", F.col("matches.label"))).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.when(F.size("named") > 0, 1.0).otherwise(0.0)).alias("score"))
