"""Encoding texts with a tokenizer file of the tokenizers library.

Byte-level tokenizers split a text into words before they look for tokens.  A
space that stands before a visible character always begins a word, and so does a
full stop or a comma after a letter.  Texts are therefore cut there, and each
different piece is encoded once; the ids of a text are those of its pieces in order.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces kept per process; the store is emptied when it is full.
KEPT = 1_250_000
#: Longer pieces are encoded each time.
LONGEST = 64
#: Texts encoded at once.
TEXTS = 500
#: A space with white space after it, or none: such a space does not begin a word.
RUN = re.compile(r" (?:\s|$)")
WORD_START = re.compile(r"(?= \S)")
#: Stands between pieces; texts that hold it are encoded whole.
MARK = "\x01"
#: Letters that two bytes stand for, and pieces that the tokenizer's last step can encode by itself.
ACCENTED = "".join(map(chr, range(0xC0, 0x100))).replace("×", "").replace("÷", "")
LETTERS = re.compile(f" ?[A-Za-z{ACCENTED}]+")


def pieces(text: str) -> list[str]:
    """``text`` cut before each space that begins a word; joined, the pieces are the text."""
    if RUN.search(text):
        return WORD_START.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + p for p in rest]]


def _marked(text: str) -> str:
    """``text`` with a mark before each space that begins a word."""
    return MARK.join(WORD_START.split(text)) if RUN.search(text) else text.replace(" ", MARK + " ")


class WordIds:
    """Encodes texts, and keeps the ids of their pieces for later ones."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.id_bytes = [k.to_bytes(4, "little") for k in range(self.tokenizer.get_vocab_size())]
        in_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.as_bytes = {ord(c): in_bytes(c)[0][0] for c in " " + ACCENTED}
        self.known: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _new(self, parts: list[str]) -> dict[str, bytes]:
        tokens, own, space = self.tokenizer.model.tokenize, self.id_bytes, self.as_bytes[32]
        found = {p: b"".join([own[t.id] for t in tokens(p.replace(" ", space) if p.isascii() else p.translate(self.as_bytes))])
                 for p in parts if LETTERS.fullmatch(p)}
        rest = [p for p in parts if p not in found]
        found.update(zip(rest, self._whole(rest)))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text, as little-endian unsigned 32-bit integers."""
        marked = pa.array(["" if MARK in t else _marked(t) for t in texts], pa.string())
        cut = pc.split_pattern(pc.replace_substring_regex(marked, "([A-Za-z])([,.])", rf"\1{MARK}\2"), MARK)
        parts = cut.flatten().dictionary_encode()
        names = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, names))
        fresh = self._new([p for p, own in zip(names, ids) if own is None])
        ids = np.array([fresh[p] if own is None else own for p, own in zip(names, ids)] + [None], dtype=object)
        if len(self.known) + len(fresh) > KEPT:
            self.known.clear()
        self.known.update((p, own) for p, own in fresh.items() if len(p) <= LONGEST)
        every, ends = ids[parts.indices.to_numpy()].tolist(), cut.offsets.to_numpy().tolist()
        return [self._whole([t])[0] if MARK in t else b"".join(every[a:b]) for t, a, b in zip(texts, ends, ends[1:])]


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The encoder of this process for a tokenizer file."""
    return WordIds(path)
