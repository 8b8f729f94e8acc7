"""Packing documents into fixed windows of tokens with minimum bin slack.

A document longer than a window fills whole windows of its own; what remains
of each document is packed with other remainders.  For each window, the
longest remainder is placed first, and dynamic programming over a bit set of
reachable sums picks the lengths, with their counts, that fill the rest most
closely.  If the best fill still leaves more than ``most_padding`` tokens, the
longest waiting remainder is cut to close the gap.

Each task packs the documents of its own partition, so nothing is shuffled and
no length, source or group of copies gathers in one task.  At most ``POOL``
remainders wait in memory.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from curtailwatch.llm.encoding import TEXTS, word_ids

#: Remainders that wait in memory; half of them are packed when it is full.
POOL = 16384
#: Tokens per batch of output.
BATCH = 1 << 20


def closest_fill(counts: dict[int, int], present: int, room: int) -> list[int]:
    """The lengths that add up to the largest sum within ``room``.

    ``present`` has a bit for each length that ``counts`` has at least once;
    a length is used at most as often as it is counted.
    """
    reach, steps = 1, []
    lengths = present & ((1 << (room + 1)) - 1)
    full = (1 << (room + 1)) - 1
    while lengths and not reach >> room & 1:
        length = lengths.bit_length() - 1
        lengths ^= 1 << length
        for _ in range(min(counts[length], room // length)):
            more = (reach | reach << length) & full
            if more == reach:
                break
            steps.append((length, reach))
            reach = more
    target, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> target & 1:
            chosen.append(length)
            target -= length
    return chosen


class Packer:
    """Fills windows from remainders; ``add`` and ``close`` give finished windows."""

    def __init__(self, window: int, most_padding: int) -> None:
        self.window, self.most_padding = window, most_padding
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.counts: dict[int, int] = defaultdict(int)
        self.present = self.size = 0

    def _put(self, piece: tuple) -> None:
        n = len(piece[2])
        self.waiting[n].append(piece)
        self.counts[n] += 1
        self.present |= 1 << n
        self.size += 1

    def _take(self, n: int) -> tuple:
        self.counts[n] -= 1
        self.size -= 1
        if not self.counts[n]:
            self.present ^= 1 << n
        return self.waiting[n].pop()

    def _fill(self) -> list[tuple]:
        pieces = [self._take(self.present.bit_length() - 1)]
        room = self.window - len(pieces[0][2])
        for n in closest_fill(self.counts, self.present, room) if room else []:
            pieces.append(self._take(n))
            room -= n
        if room > self.most_padding and self.size:
            doc, start, ids, total = self._take(self.present.bit_length() - 1)
            pieces.append((doc, start, ids[:room], total))
            self._put((doc, start + room, ids[room:], total))
        return pieces

    def add(self, doc, ids: np.ndarray) -> Iterator[list[tuple]]:
        whole = len(ids) - len(ids) % self.window
        for at in range(0, whole, self.window):
            yield [(doc, at, ids[at:at + self.window], len(ids))]
        if whole < len(ids):
            self._put((doc, whole, ids[whole:].copy(), len(ids)))
        if self.size > POOL:
            while self.size > POOL // 2:
                yield self._fill()

    def close(self) -> Iterator[list[tuple]]:
        while self.size:
            yield self._fill()


def _batch(rows: list[tuple], id_type: pa.DataType, with_ids: bool) -> pa.RecordBatch:
    docs, starts, ids, totals, sequences, offsets = zip(*rows)
    lengths = [len(x) for x in ids]
    columns = {"doc_id": pa.array(docs, id_type)}
    for name, values in (("start", starts), ("length", lengths), ("ids_crc32", [zlib.crc32(x) for x in ids]),
                         ("doc_tokens", totals), ("sequence_id", sequences), ("offset", offsets)):
        columns[name] = pa.array(values, pa.int64())
    if with_ids:
        ends = np.cumsum([0, *lengths]).astype("i4")
        columns["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).view("<i4")))
    return pa.RecordBatch.from_pydict(columns)


def packed(docs: DataFrame, tokenizer: str, end_id: int, window: int = 1024, most_padding: int = 8,
           id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    One row for each piece of a document: ``doc_id``, ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32`` (unsigned, over
    little-endian 32-bit ids), ``doc_tokens``, ``sequence_id``, ``offset`` (the
    sequence's tokens before it) and, unless left out, ``ids``.  Each document ends with
    ``end_id``, so an empty or null text gives one token.  Every token lies in
    exactly one piece.  A sequence that its pieces don't fill is to be padded;
    only the last of a partition lacks more than ``most_padding`` tokens.
    Repeated rows are packed each time.  ``docs`` should come from a table, so
    that a repeated task finds the same rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        end = np.array([end_id], dtype="<u4").tobytes()
        packer, rows, held = Packer(window, most_padding), [], 0
        sequence = TaskContext.get().partitionId() << 33
        id_type = None

        def windows() -> Iterator[list[tuple]]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.column(0).type
                for at in range(0, len(batch), TEXTS):
                    docs, texts = (c.to_pylist() for c in batch.slice(at, TEXTS).columns)
                    for doc, ids in zip(docs, encoder.encode([t or "" for t in texts])):
                        yield from packer.add(doc, np.frombuffer(ids + end, dtype="<u4"))
            encoder.known.clear()  # the process outlives the task, and other stages need the memory
            yield from packer.close()

        for pieces in windows():
            offset = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, ids, total, sequence, offset))
                offset += len(ids)
            sequence += 1
            held += offset
            if held >= BATCH:
                yield _batch(rows, id_type, with_ids)
                rows, held = [], 0
        if rows:
            yield _batch(rows, id_type, with_ids)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.select(id_col, text_col).mapInArrow(run, schema + ", ids array<int>" * with_ids)
