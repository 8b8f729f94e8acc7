"""A quality classifier for graded ratings: ordinal regression on hashed text.

One set of weights gives each text a score, and ordered thresholds cut the
scores into grades: the chance of a grade above j is the logistic function of
the score less threshold j.  The model is fitted on a bounded sample of rated
documents and then rates every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curtailwatch.llm.imatch import PLAIN

BUCKETS = 1 << 20
#: Thresholds stay at least this far apart, so that every grade keeps a chance.
LEAST_STEP = 0.01
#: Writes letters as X or x and digits as 0, to tell how words look.
SHAPE = bytes(88 if 65 <= b <= 90 else 120 if 97 <= b <= 122 or b > 127 else 48 if 48 <= b <= 57 else b for b in range(256))


def features(text: str) -> np.ndarray:
    """Hash buckets of what a text has: words, their beginnings, their shapes, and how much it repeats them."""
    data = text.encode("utf-8", "replace")
    words = data.translate(PLAIN).split()
    distinct = set(words)
    found = [b"w" + w for w in distinct]
    found += [b"p" + p for p in {w[:n] for w in distinct for n in (4, 5) if len(w) > n}]
    found += [b"s" + s for s in set(data.translate(SHAPE).split())]
    found.append(b"r%d" % (10 * len(distinct) // max(len(words), 1)))
    return np.unique(np.array([xxhash.xxh32_intdigest(f) for f in found], dtype="u4") % np.uint32(BUCKETS)).astype("i4")


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """``weights`` by hash bucket, and one rising threshold between each two grades 0, 1, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """The chance of a grade above each threshold, one row for each score."""
        return _logistic(np.asarray(score)[:, None] - self.thresholds)

    def score(self, text: str | None) -> float:
        return float(self.weights[features(text or "")].sum())


def fit(rows: list[np.ndarray], grades: np.ndarray, penalty: float = 4.0, rate: float = 0.1,
        passes: int = 5, room: int = 100) -> OrdinalModel:
    """Fit the likelihood of the grades row by row, with steps that shrink for buckets seen often (FTRL-Proximal).

    ``penalty`` is the summed error that a bucket must explain before it gets a
    weight, so words without meaning stay at zero.  Rows with more than
    ``room`` buckets take shorter steps, since each bucket adds to their score.
    """
    grades = np.asarray(grades, dtype=int)
    top = max(int(grades.max(initial=0)), 1)
    thresholds = np.arange(top, dtype=float) - (top - 1) / 2
    weights, pull, seen = np.zeros((3, BUCKETS))
    seen_t = np.ones(top)
    for turn in range(passes):
        for k in np.random.default_rng(turn).permutation(len(rows)):
            own, grade = rows[k], grades[k]
            # The likelihood of a grade is the chance of at least it, less the chance of more.
            chances = np.concatenate([[1.0], _logistic(weights[own].sum() - thresholds), [0.0]])
            least, more = chances[grade:grade + 2]
            slope = (least + more - 1) * min(1.0, room / max(len(own), 1))
            before = seen[own]
            now = before + slope * slope
            pulled = pull[own] + slope - (np.sqrt(now) - np.sqrt(before)) / rate * weights[own]
            seen[own], pull[own] = now, pulled
            weights[own] = -np.sign(pulled) * np.maximum(np.abs(pulled) - penalty, 0) / ((1 + np.sqrt(now)) / rate)
            slopes = np.zeros(top + 2)  # of the thresholds, with one more at either end
            slopes[grade:grade + 2] = np.array([least * (1 - least), -more * (1 - more)]) / max(least - more, 1e-6)
            seen_t += slopes[1:-1] ** 2
            thresholds -= rate * slopes[1:-1] / np.sqrt(seen_t)
            for j in range(1, top):
                thresholds[j] = max(thresholds[j], thresholds[j - 1] + LEAST_STEP)
    return OrdinalModel(weights.astype("f4"), thresholds)


def fit_ratings(docs: DataFrame, ratings: DataFrame, most_rows: int = 20_000, id_col: str = "doc_id",
                text_col: str = "text") -> OrdinalModel:
    """Fit on the documents rated in ``ratings`` (``id_col``, ``grade``).

    Of more than ``most_rows`` ratings, those with the smallest hashes of their
    ids are used.  Ratings without a grade or a document are left out; a null
    text counts as empty.
    """
    chosen = (ratings.filter(F.col("grade").isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("id"), "id", "grade").limit(most_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(t.as_py() or "") for t in batch.column(1)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["grade", "features"])

    rated = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("rated"))
             .join(F.broadcast(chosen), "id").select("grade", "rated")
             .mapInArrow(run, "grade int, features array<int>").toArrow())
    found = rated.column("features").combine_chunks()
    ends = found.offsets.to_numpy() if len(found) else np.zeros(1, dtype=int)
    values = found.values.to_numpy() if len(found) else np.zeros(0, dtype=int)
    return fit([values[a:b] for a, b in zip(ends, ends[1:])], rated.column("grade").to_numpy())


def quality_rating(model: OrdinalModel, text: Column) -> Column:
    """``expected_grade`` of a text, and ``top_probability``, the chance of the highest grade.

    A null text is rated as an empty one.
    """
    shared = {"weights": (np.flatnonzero(model.weights), model.weights[model.weights != 0]), "thresholds": model.thresholds}

    @F.arrow_udf("expected_grade double, top_probability double")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(BUCKETS, dtype="f4")
        weights[shared["weights"][0]] = shared["weights"][1]
        own = OrdinalModel(weights, shared["thresholds"])
        for texts in batches:
            above = own.above(np.array([own.score(t.as_py()) for t in texts], dtype=float))
            yield pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, -1])],
                                             ["expected_grade", "top_probability"])

    return rate(text)
