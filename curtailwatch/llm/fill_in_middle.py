"""Rearranging texts so that a model learns to fill in a missing middle.

A text is cut in three, and its middle is moved to the end behind markers.  All
choices are drawn from a hash of the document's key, so that a rerun gives the
same result.

The text is matched once against repeated units (code points, grapheme clusters,
words, ...).  The match keeps every repetition, and the ends of these give the
number of units and both cuts at once.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curtailwatch.llm.columns import row_of

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
#: Characters matched at once; each repetition takes some 170 bytes while it is kept.
STRETCH = 1 << 18


@dataclass(frozen=True)
class MiddleRule:
    """``changed`` percent of the texts are rearranged, ``suffix_first`` percent of these with the suffix in front.

    ``unit`` is the pattern of what stays whole; the default is one code point.
    """

    seed: int = 1
    changed: int = 90
    suffix_first: int = 20
    unit: str = r"(?s:.)"


def unit_ends(text: str, units: regex.Pattern) -> array | None:
    """The end of each unit in ``text``, where ``units`` repeats a group for one unit.

    None if units don't cover the text, or if one is longer than a stretch.
    Only texts longer than a stretch need more than one match.
    """
    ends = array("q")
    while True:
        start = ends[-1] if ends else 0
        if len(text) - start <= STRETCH:
            match = units.fullmatch(text, start)
            if match is None:
                return None
            ends.extend(match.ends(1))
            return ends
        whole = units.match(text, start, start + STRETCH).ends(1)[:-1]  # the last unit may go on
        if not whole:
            return None
        ends.extend(whole)


def rearranged(text: str, key: str, rule: MiddleRule, units: regex.Pattern) -> dict:
    """Number of units, form, characters of prefix and middle, and the output for one text."""
    ends = unit_ends(text, units)
    plain = {"n": None if ends is None else len(ends), "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
    digest = sha256(f"{rule.seed}:{key}".encode()).hexdigest()
    one, two, change, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not ends or change % 100 >= rule.changed or any(m in text for m in MARKERS):
        return plain
    first, last = (ends[k - 1] if k else 0 for k in sorted((one % (len(ends) + 1), two % (len(ends) + 1))))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if order % 100 < rule.suffix_first:
        form, output = "spm", SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    else:
        form, output = "psm", PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
    return {"n": len(ends), "form": form, "prefix_chars": first, "middle_chars": last - first, "output": output}


def with_middle_last(docs: DataFrame, rule: MiddleRule = MiddleRule(), id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` in struct ``doc``, with its text rearranged.

    Adds ``n`` (units), ``form`` (``psm``, ``spm`` or ``plain``), ``prefix_chars``
    and ``middle_chars`` (null if plain) and ``output``.  Texts that are empty,
    hold a marker or are not made of units stay plain; a null text counts as
    empty.  Rows that share an id draw alike, and a null id draws as an empty one.
    """
    kind = "struct<n: long, form: string, prefix_chars: long, middle_chars: long, output: string>"
    fields = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.string())])

    @F.arrow_udf(kind)
    def rearrange(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        units = regex.compile(f"({rule.unit})*")
        for keys, texts in batches:
            yield pa.array((rearranged(t.as_py() or "", k.as_py() or "", rule, units) for k, t in zip(keys, texts)), fields)

    return (docs.select(row_of(docs.columns).alias("doc"),
                        rearrange(F.col(id_col).cast("string"), F.col(text_col)).alias("own"))
            .select("doc", "own.*"))


def restored(output: Column, form: Column) -> Column:
    """The original text of an ``output`` of the given ``form``."""
    part = lambda k: F.get(F.split(output, "|".join(MARKERS), -1), k)
    return (F.when(form == "psm", F.concat(part(1), part(3), part(2)))
            .when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output))
