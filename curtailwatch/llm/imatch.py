"""I-Match fingerprints: texts with nearly the same telling terms get nearly the same fingerprint.

Terms in few or in very many documents say little about which text this is, so
only those within a band of inverse document frequency are kept.  A text's
distinct terms are put in order, and those in each of many randomised subsets
of the lexicon are hashed together.  An edit changes the hashes of the subsets
that hold an added or removed term.  Subsets come in several sizes, so that some
of them hold one or a few terms of a text, whether it is long or short.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from curtailwatch.llm.columns import quoted

#: Lower-cases A-Z, and turns ASCII other than letters and digits into spaces.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Ways to draw subsets of the lexicon; each gives one subset of every size.
DRAWS = 32
#: A subset holds each term with a chance of one half to one of these powers.
HALVINGS = range(5, 9)
#: Terms that a task counts before it hands them on.
COUNTED = 400_000
#: Cells of (draw, term) worked on at once.
CELLS = 1 << 20


def terms(text: str) -> set[bytes]:
    return set(text.encode("utf-8", "replace").translate(PLAIN).split())


def band_lexicon(docs: DataFrame, text_col: str, band: tuple[float, float]) -> list[bytes]:
    """The terms whose share of all documents lies within ``band``.

    A document's distinct terms average some hundreds, so at most that many
    divided by ``band[0]`` terms can qualify, however many documents there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(terms(text.as_py() or ""))
                found[b" "] += 1  # counts the documents
                if len(found) >= COUNTED:
                    yield _counts(found)
                    found.clear()
        if found:
            yield _counts(found)

    counts = docs.select(text_col).mapInArrow(run, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    total = F.lit(docs.count())
    chosen = counts.filter((F.col("n") >= band[0] * total) & (F.col("n") <= band[1] * total) & (F.col("term") != b" "))
    return sorted(bytes(r.term) for r in chosen.select("term").collect())


def _counts(found: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()))], ["term", "n"])


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


SEEDS = _mixed(np.arange(1, DRAWS + 1, dtype="u8") * np.uint64(0x9E3779B97F4A7C15))


def fingerprint(text: str, lexicon: dict[bytes, int]) -> str:
    """One byte for each subset, in hexadecimal digits; zero if the subset holds no term of the text.

    ``lexicon`` maps terms to their hashes.  A text without any term of the
    lexicon is known by all its terms, and one without terms gives zeros.
    """
    own = terms(text)
    hashes = [lexicon[t] for t in own if t in lexicon] or [xxhash.xxh64_intdigest(t) for t in own]
    ordered = np.sort(np.array(hashes, dtype="u8"))
    found, step = bytearray(DRAWS * len(HALVINGS)), max(1, CELLS // max(len(ordered), 1))
    for at in range(0, DRAWS, step):
        placed = _mixed(SEEDS[at:at + step, None] ^ ordered)
        draw, term = np.nonzero(placed >> np.uint64(64 - HALVINGS[0]) == 0)
        placed = placed[draw, term]
        for size, halvings in enumerate(HALVINGS):
            held = placed >> np.uint64(64 - halvings) == 0
            chosen = ordered[term[held]].tobytes()
            start = 0
            for k, end in enumerate((8 * np.bincount(draw[held]).cumsum()).tolist(), size * DRAWS + at):
                if end > start:
                    found[k] = 1 + xxhash.xxh64_intdigest(chosen[start:end]) % 255
                start = end
    return found.hex()


def with_fingerprints(docs: DataFrame, lexicon: list[bytes], columns: dict[str, str]) -> DataFrame:
    """Replace each text column by its fingerprint; ``columns`` maps text columns to their new names.

    Equal texts get equal fingerprints, and a null text counts as empty.
    """
    kept = [c for c in docs.columns if c not in columns]
    names = [f"c{k}" for k in range(len(kept) + len(columns))]  # mapInArrow can't read names with a dot
    shared = docs.sparkSession.sparkContext.broadcast({t: xxhash.xxh64_intdigest(t) for t in lexicon})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            prints = [pa.array([fingerprint(t.as_py() or "", known) for t in column], pa.string())
                      for column in batch.columns[len(kept):]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *prints], names)

    types = [docs.schema[c].dataType.simpleString() for c in kept] + ["string"] * len(columns)
    return docs.select(*map(quoted, [*kept, *columns])).toDF(*names).mapInArrow(
        run, ", ".join(map(" ".join, zip(names, types)))).toDF(*kept, *columns.values())


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """How alike two fingerprints are, from 0 to 1: the share of subsets with equal hashes.

    Subsets that hold no term of either text don't count.  Equal fingerprints give 1.
    """
    if not len(a):
        return pa.array([], pa.float64())
    left, right = (np.frombuffer(bytes.fromhex("".join(c.to_pylist())), dtype="u1").reshape(len(c), -1) for c in (a, b))
    same, held = left == right, (left | right) != 0
    share = (same & held).sum(axis=1) / np.maximum(held.sum(axis=1), 1)
    return pa.array(np.where(same.all(axis=1), 1.0, share))
