"""Packing whole documents into as few sequences as possible.

Only documents longer than a sequence are cut.  Large pieces are sorted, dealt into
groups of equal number and rounded up to their group's longest.  So few sizes have
few ways to share a sequence, and a linear program finds how often to use each.
The actual pieces then take the places of their group, and the small ones go, longest
first, where they leave the least room.

Lengths are packed apart from texts, in random groups of bounded size, each of which
leaves at most about one sequence unfilled.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curtailwatch.llm.storage import saved
from curtailwatch.llm.word_encoding import word_ids

#: Pieces packed together, on average.
TOGETHER = 1 << 14
#: Sizes that large pieces are rounded up to.
SIZES = 150
#: A piece is large if fewer than this many of its length fill a sequence.
SMALL_PER_WINDOW = 3
#: Texts encoded at once.
TEXTS = 2000


def configurations(sizes: np.ndarray, window: int) -> np.ndarray:
    """How many pieces of each size can share a sequence; one row for each way."""
    rows = []
    for n in range(1, SMALL_PER_WINDOW):
        chosen = np.array(list(combinations_with_replacement(range(len(sizes)), n)))
        chosen = chosen[sizes[chosen].sum(axis=1) <= window]
        counts = np.zeros((len(chosen), len(sizes)))
        np.add.at(counts, (np.arange(len(chosen))[:, None], chosen), 1)
        rows.append(counts)
    return np.concatenate(rows)


def fewest_sequences(ways: np.ndarray, demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``ways`` and how often to use each, by the simplex method, so that little of ``demand`` is left.

    Uses are rounded down.  Every step has a valid packing, so a bound on the
    steps costs no correctness.
    """
    basis = np.arange(len(demand))  # one piece a sequence: the first rows of configurations()
    shifted = demand + 1e-4 * np.arange(1, len(demand) + 1)  # equal demands could make it turn in circles
    for _ in range(100 * len(demand)):
        now = ways[basis].T
        gains = ways @ np.linalg.solve(now.T, np.ones(len(demand))) - 1
        best = int(gains.argmax())
        if gains[best] < 1e-9:
            break
        change = np.linalg.solve(now, ways[best])
        ratios = np.full(len(demand), np.inf)
        np.divide(np.linalg.solve(now, shifted), change, out=ratios, where=change > 1e-9)
        basis[ratios.argmin()] = best
    uses = np.linalg.solve(ways[basis].T, demand)
    return ways[basis].astype(int), np.floor(np.maximum(uses, 0) + 1e-6).astype(int)


class Sequences:
    """Sequences that are being filled, found by the room they have left."""

    def __init__(self, window: int) -> None:
        self.window, self.number, self.present = window, 0, 0
        self.by_room: dict[int, list[int]] = defaultdict(list)

    def _keep(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self.present |= 1 << room

    def new(self, room: int) -> int:
        self._keep(self.number, room)
        self.number += 1
        return self.number - 1

    def best_fit(self, length: int) -> tuple[int, int]:
        """A sequence for a piece, and where it begins there: the one with the least room that is enough."""
        fitting = self.present >> length
        if not fitting:
            return self.new(self.window - length), 0
        room = length + (fitting & -fitting).bit_length() - 1
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.present ^= 1 << room
        self._keep(sequence, room - length)
        return sequence, self.window - room


def places(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there; ``lengths`` must fall."""
    sequence, offset = np.full(len(lengths), -1), np.zeros(len(lengths), dtype=int)
    open_ones = Sequences(window)
    large = int((lengths * SMALL_PER_WINDOW > window).sum())
    groups = [g for g in np.array_split(np.arange(large), SIZES) if len(g)]
    if groups:
        ways, uses = fewest_sequences(configurations(lengths[[g[0] for g in groups]], window), np.array([len(g) for g in groups], float))
        waiting = [g.tolist() for g in groups]
        for way, times in zip(ways, uses):
            wanted = [g for g in np.flatnonzero(way) for _ in range(way[g])]
            for _ in range(times):
                own = [waiting[g].pop() for g in wanted if waiting[g]]
                ends = np.cumsum([0, *lengths[own]])
                sequence[own], offset[own] = open_ones.new(window - int(ends[-1])), ends[:-1]
    for k in np.flatnonzero(sequence < 0).tolist():
        sequence[k], offset[k] = open_ones.best_fit(int(lengths[k]))
    return sequence, offset


def pieces(docs: DataFrame, tokenizer: str, end_id: int, window: int, id_col: str, text_col: str, with_ids: bool) -> DataFrame:
    """The token ids of every document, cut where they exceed ``window``: one row for each piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids(tokenizer), np.array([end_id], dtype="<u4")
        for whole in batches:
            for at in range(0, len(whole), TEXTS):
                batch = whole.slice(at, TEXTS)
                every, ends = encoder.encode(batch.column(1))
                own = [np.concatenate([every[a:b], end]) for a, b in zip(ends, ends[1:])]
                cut = [(k, start, ids[start:start + window]) for k, ids in enumerate(own) for start in range(0, len(ids), window)]
                docs, starts, ids = zip(*cut)
                columns = [batch.column(0).take(pa.array(docs)), pa.array([s // window for s in starts], pa.int32()), pa.array(starts, pa.int64()),
                           pa.array(map(len, ids), pa.int64()), pa.array(map(zlib.crc32, ids), pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)]).astype("i4"), np.concatenate(ids).view("<i4")))
                yield pa.RecordBatch.from_arrays(columns, NAMES[:len(columns)])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(id_col, text_col).mapInArrow(run, schema)


NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]


def packed_whole(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Pack all documents into few sequences of at most ``window`` tokens, and cut only longer ones.

    One row for each piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32`` (unsigned, over
    little-endian 32-bit ids), ``ids`` unless left out, ``sequence_id`` and
    ``offset`` (the sequence's tokens before it).  Each document ends with
    ``end_id``, so an empty or null text gives one token.  Repeated rows are packed
    each time.  ``tokenizer`` must drop white space and capitals.
    """
    found = saved(pieces(docs, tokenizer, end_id, window, id_col, text_col, with_ids), "pieces")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        arrived = list(batches)
        if not arrived:
            return
        order = [("length", "descending"), *((c, "ascending") for c in ("doc_id", "piece", "ids_crc32"))]
        own = pa.Table.from_batches(arrived).sort_by(order)  # a repeated task finds its rows in another order
        sequence, offset = places(own.column("length").to_numpy(), window)
        own = own.append_column("sequence_id", pa.array(sequence + (TaskContext.get().partitionId() << 33)))
        yield from own.append_column("offset", pa.array(offset)).to_batches(max_chunksize=TOGETHER // 8)

    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema)
    return found.repartition(max(1, -(-found.count() // TOGETHER))).mapInArrow(run, kind + ", sequence_id long, offset long")
