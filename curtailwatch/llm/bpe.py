"""Byte-level BPE from a file of token ranks, with the pair merging done in DuckDB.

Each task keeps a small database with the merges that the ranks imply.  New
words become rows with a list of tokens, at first one for each byte.  A recursive
query joins neighbouring tokens with the merges and contracts each word's
leftmost pair of the lowest rank, until no pair is left.  Decoding looks each id
of a list up in the vocabulary and puts their bytes together.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curtailwatch.llm.encoding import LONGEST, pieces

#: How GPT-2-style vocabularies split a text into words.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts encoded or decoded at once, bytes of words merged at once, and rounds of a recursive query.
TEXTS, WORD_BYTES, ROUNDS = 1000, 1 << 18, 32
#: Text pieces, and words, whose ids are kept per process; all are dropped when there are more.
KEPT = 500_000
#: A word of more bytes needs as many rounds; it is merged with a heap instead.
LONG_WORD = 2000

MERGE = f"""
WITH RECURSIVE state AS (
    SELECT word, ids, 0 AS round, false AS done FROM given
  UNION ALL
    SELECT word, CASE WHEN best IS NULL THEN ids
                 ELSE list_concat(list_append(ids[:(best & 4294967295) - 1], (best >> 32)::INT), ids[(best & 4294967295) + 2:]) END,
           round + 1, best IS NULL
    FROM state LEFT JOIN (
        SELECT word, min(merged::BIGINT << 32 | pos) AS best
        FROM (SELECT word, unnest(ids[:-2]) AS first, unnest(ids[2:]) AS next, generate_subscripts(ids[2:], 1) AS pos
              FROM state WHERE NOT done)
        JOIN merges USING (first, next) GROUP BY word) USING (word)
    WHERE NOT done AND round < {ROUNDS})
SELECT word, ids, done FROM state WHERE done OR round = {ROUNDS}
"""

DECODE = """
SELECT text, array_to_string(list_transform(ids, lambda id: tokens[id + 1]), '') AS bytes
FROM given, vocabulary
"""


class RankedBpe:
    """Encodes and decodes by the ranks in ``path``."""

    def __init__(self, path: str, pattern: str) -> None:
        import duckdb
        import regex

        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words = regex.compile(pattern)
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}
        rank = self.ranks.get
        merges = [(a, b, merged) for token, merged in self.ranks.items() for k in range(1, len(token))
                  if (a := rank(token[:k])) is not None and (b := rank(token[k:])) is not None]
        self.merged = {(a, b): m for a, b, m in merges}
        self.byte_ids = np.array([rank(bytes([b])) for b in range(256)], dtype="<i4")
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._table("merges", **{name: pa.array([m[k] for m in merges], pa.int32()) for k, name in enumerate(["first", "next", "merged"])})
        # One character for each byte: text columns keep any byte this way.
        tokens = {i: t.decode("latin-1") for t, i in self.ranks.items()}
        self._table("vocabulary", tokens=pa.array([[tokens.get(i) for i in range(max(tokens) + 1)]], pa.list_(pa.string())))

    def _table(self, name: str, **columns: pa.Array) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of words, merged together in one or more recursive queries."""
        rows = [b""] * len(words)
        pending, sizes = np.arange(len(words)), [len(w) for w in words]
        ids = self.byte_ids[np.frombuffer(b"".join(words), dtype="u1")]
        while len(pending):
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]).astype("i4")), pa.array(ids))
            self.db.register("given", pa.table({"word": pending, "ids": lists}))
            found = self.db.sql(MERGE).to_arrow_table().combine_chunks()
            self.db.unregister("given")
            merged, order = found["ids"].combine_chunks(), found["word"].to_numpy()
            data, ends = merged.flatten().to_numpy().tobytes(), 4 * np.cumsum([0, *merged.value_lengths().to_numpy()])
            for k, start, end in zip(order.tolist(), ends.tolist(), ends[1:].tolist()):
                rows[k] = data[start:end]
            pending = order[~found["done"].to_numpy()]
            sizes = [len(rows[k]) // 4 for k in pending]
            ids = np.frombuffer(b"".join([rows[k] for k in pending]), dtype="<i4")
        return rows

    def _merge_long(self, word: bytes) -> np.ndarray:
        """The same for one very long word: the next pair comes from a heap."""
        ids = self.byte_ids[np.frombuffer(word, dtype="u1")].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pair = lambda k: self.merged.get((ids[k], ids[after[k]])) if after[k] < len(ids) else None
        heap = [(m, k) for k in range(len(ids)) if (m := pair(k)) is not None]
        heapq.heapify(heap)
        while heap:
            merged, k = heapq.heappop(heap)
            if ids[k] is None or pair(k) != merged:
                continue
            gone = after[k]
            ids[k], ids[gone], after[k] = merged, None, after[gone]
            if after[k] < len(ids):
                before[after[k]] = k
            for at in (before[k], k):
                if at >= 0 and (m := pair(at)) is not None:
                    heapq.heappush(heap, (m, at))
        return np.array([i for i in ids if i is not None], dtype="<i4")

    def _word_ids(self, words: set[str]) -> dict[str, bytes]:
        if len(self.known_words) > KEPT:
            self.known_words.clear()
        found = {w: self.known_words[w] for w in words if w in self.known_words}
        waiting, size = [], 0
        coded = [(w, w.encode("utf-8", "replace")) for w in words - found.keys()]

        def merge() -> None:
            for (w, _), ids in zip(waiting, self._merge([b for _, b in waiting])):
                found[w] = ids
            waiting.clear()

        for w, b in coded:
            if b in self.ranks:
                found[w] = np.array([self.ranks[b]], dtype="<i4").tobytes()
            elif len(b) > LONG_WORD:
                found[w] = self._merge_long(b).tobytes()
            else:
                waiting.append((w, b))
                size += len(b)
                if size > WORD_BYTES:
                    merge()
                    size = 0
        if waiting:
            merge()
        self.known_words.update((w, found[w]) for w, _ in coded if len(w) <= LONGEST)
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        cut = [pieces(t) for t in texts]
        parts = pa.array(list(chain.from_iterable(cut)), pa.string()).dictionary_encode()
        names = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KEPT:
            self.known.clear()
        split = {p: self.words.findall(p) for p in names if p not in self.known}
        words = self._word_ids({w for found in split.values() for w in found})
        fresh = {p: b"".join(map(words.__getitem__, found)) for p, found in split.items()}
        own = np.array([fresh[p] if p in fresh else self.known[p] for p in names] + [None], dtype=object)
        self.known.update((p, ids) for p, ids in fresh.items() if len(p) <= LONGEST)
        every, ends = own[parts.indices.to_numpy()].tolist(), [0, *accumulate(map(len, cut))]
        return [b"".join(every[start:end]) for start, end in pairwise(ends)]

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """The bytes of each list of ids."""
        self.db.register("given", pa.table({"text": np.arange(len(ids)), "ids": ids}))
        found = dict(self.db.execute(DECODE).fetchall())
        self.db.unregister("given")
        return [found[k].encode("latin-1") for k in range(len(ids))]


@lru_cache(maxsize=2)
def ranked_bpe(path: str, pattern: str) -> RankedBpe:
    return RankedBpe(path, pattern)


def bpe_encoded(docs: DataFrame, ranks: str, pattern: str = PATTERN, id_col: str = "doc_id",
                text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``(doc_id, ids)`` for every text, without special tokens; a null text counts as empty.

    With ``decoded``, the ids are decoded again at once, as by ``bpe_decoded``, so
    that a task needs one process and database instead of two.
    """
    names = ["doc_id", "ids"] + ["bytes"] * decoded

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ranked_bpe(ranks, pattern)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                ids = bpe.encode([t or "" for t in part.column(1).to_pylist()])
                ends = np.cumsum([0, *[len(x) // 4 for x in ids]]).astype("i4")
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
                back = [pa.array(bpe.decode(lists), pa.binary())] if decoded else []
                yield pa.RecordBatch.from_arrays([part.column(0), lists, *back], names)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, ids array<int>" + ", bytes binary" * decoded)


def bpe_decoded(tokens: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """``tokens`` (``doc_id``, ``ids``) with the ids' bytes in column ``bytes``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ranked_bpe(ranks, pattern)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(bpe.decode(part.column(1)), pa.binary())],
                                                 ["doc_id", "ids", "bytes"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, bytes binary")
