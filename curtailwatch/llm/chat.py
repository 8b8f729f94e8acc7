"""Conversations as one text each, with a loss mask aligned to its tokens.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  The three marks are
special tokens, so no token crosses the edge of a turn.  Strings in roles and
texts that a chat template could take for control strings get a backslash after
their first character, which reading removes again.

Each conversation is encoded once, with the character offsets of its tokens;
the spans of the turns to learn are found among them by binary search.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = MARKS = ("<|turn|>", "<|text|>", "<|end|>")
#: Control strings of this and of other usual templates.
CONTROL = [*MARKS, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]

_STARTS = "|".join(re.escape(c[1:]) for c in CONTROL)
PLAIN = re.compile(rf"([<\[])(?=\\*(?:{_STARTS}))")
ESCAPED = re.compile(rf"([<\[])\\(?=\\*(?:{_STARTS}))")


def escape(text: str) -> str:
    return PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


@lru_cache(maxsize=2)
def chat_tokenizer(path: str):
    """The tokenizer in ``path`` with the three marks as special tokens."""
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(m, special=True, normalized=False) for m in MARKS])
    return tokenizer


def render(turns: list[dict], learn: str) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text, and the spans in it of texts whose role is ``learn``."""
    parts, spans, at = [], [], 0
    for turn in turns:
        head = f"{TURN}{escape(turn['role'] or '')}{TEXT}"
        text = escape(turn["text"] or "")
        if turn["role"] == learn and text:
            spans.append((at + len(head), at + len(head) + len(text)))
        parts += [head, text, END]
        at += len(head) + len(text) + len(END)
    return "".join(parts), spans


def mask_tokens(spans: list[tuple[int, int]], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which tokens lie in the sorted ``spans``; tokens are in the order of the text."""
    mask = np.zeros(len(starts), dtype=bool)
    if spans:
        edges = np.array(spans)
        first = np.searchsorted(ends, edges[:, 0], side="right")
        last = np.searchsorted(starts, edges[:, 1], side="left")
        for a, b in zip(first.tolist(), last.tolist()):
            mask[a:b] = True
    return mask


FORMATTED = "formatted string, ids array<int>, starts array<int>, ends array<int>, loss array<boolean>"


def formatted_conversations(turns: DataFrame, tokenizer: str, learn: str = "assistant") -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``formatted`` is the whole conversation; ``ids`` its tokens, with their
    character offsets ``starts`` and ``ends``; ``loss`` tells which tokens
    belong to texts of role ``learn``.  Turns are put in order by ``turn``, then
    role and text, nulls first.  Repeated rows are turns of their own; a null
    role or text counts as empty.  Other columns are not read.
    """
    whole = (turns.groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chat_tokenizer(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = []
                for conversation in part.column(1).to_pylist():
                    text, spans = render(conversation, learn)
                    tokens = encoder.encode(text, add_special_tokens=False)
                    starts, ends = np.array(tokens.offsets, dtype="i4").reshape(-1, 2).T
                    rows.append((text, tokens.ids, starts, ends, mask_tokens(spans, starts, ends)))
                columns = [list(c) for c in zip(*rows)]
                kinds = [pa.string(), *[pa.list_(pa.int32())] * 3, pa.list_(pa.bool_())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                    ["conv_id", "formatted", "ids", "starts", "ends", "loss"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(run, f"conv_id {kind}, {FORMATTED}")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted conversation was made from."""
    found = []
    for turn in formatted.split(TURN)[1:]:
        role, _, text = turn.removesuffix(END).partition(TEXT)
        found.append((unescape(role), unescape(text)))
    return found


def learned_texts(formatted: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> list[str]:
    """The texts under the mask: one for each run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], loss, [False]])))
    return [unescape(formatted[starts[a]:ends[b - 1]]) for a, b in zip(edges[::2], edges[1::2])]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: their turns and what is learned from them, as digests.

    ``turns_sha256`` is taken over role, newline, text and newline of each
    turn, ``loss_sha256`` over all learned text.
    """
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in zip(*[batch.column(k) for k in range(1, 5)]):
                text = row[0].as_py()
                starts, ends, loss = (x.values.to_numpy(zero_copy_only=False) for x in row[1:])
                turns = read_turns(text)
                learned = "".join(learned_texts(text, starts, ends, loss))
                rows.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)),
                             len(learned), digest(learned), len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "starts", "ends", "loss").mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
