"""SimHash fingerprints of whole texts: 64 bits that differ little between similar texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

BITS = 64
#: Hashes counted at once, so that a very long text needs little memory.
BLOCK = 1 << 16


def shingles(text: str, words: int) -> list[bytes]:
    """Runs of ``words`` consecutive words, repeats included.

    Words are separated by ASCII white space and lower-cased in A-Z only.  A
    text with fewer words gives one run holding all of them; a text without
    words gives none.
    """
    tokens = text.encode("utf-8", "replace").lower().split()
    if len(tokens) <= words:
        return [b" ".join(tokens)] if tokens else []
    line = b" ".join(tokens)
    starts = np.zeros(len(tokens) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in tokens], out=starts[1:])
    return [line[a:b - 1] for a, b in zip(starts[:-words].tolist(), starts[words:].tolist())]


def simhash(text: str, words: int = 3, seed: int = 42) -> int:
    """The fingerprint: each bit is set if it is set in over half the shingles' hashes."""
    digest = xxhash.xxh64_intdigest
    runs = shingles(text, words)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(runs), BLOCK):
        hashes = np.array([digest(s, seed) for s in runs[at:at + BLOCK]], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * ones > len(runs), bitorder="little")
    return int(packed.view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = 3) -> DataFrame:
    """``(id, simhash)`` per document; the 64 bits are kept in a signed long.

    A null text counts as empty; texts without words get fingerprint zero.
    """
    id_type = docs.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_py() or "", words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, dtype="u8").view("i8"))], ["id", "simhash"])

    return docs.select(id_col, text_col).mapInArrow(run, f"id {id_type.simpleString()}, simhash long")
