"""Encoding texts with a tokenizer file that drops white space and reads capitals as small letters.

White space and the change from a letter to a full stop or a comma always end a
piece of text for such a tokenizer.  Texts are cut there, each different part is
encoded once, and the ids of a text are those of its parts in order.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Parts kept per process; the store is emptied when it is full.
KEPT = 1_250_000
#: Longer parts are encoded each time.
LONGEST = 40
#: Parts of several kinds of characters that are encoded as one text, with a mark between them.
TOGETHER = 20
MARK = "\x01"
#: Small letters, which only the tokenizer's last step changes.
ACCENTED = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
LETTERS = re.compile(f"[a-z{ACCENTED}]+")


class WordIds:
    """Encodes texts, and keeps the ids of their parts for later ones."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.mark, = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.id_bytes = [k.to_bytes(4, "little") for k in range(self.tokenizer.get_vocab_size())]
        in_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.accented = {ord(c): in_bytes(c)[0][0] for c in ACCENTED}
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _new(self, parts: list[str]) -> dict[str, bytes]:
        tokens = self.tokenizer.model.tokenize
        own_bytes = self.id_bytes
        found = {p: b"".join([own_bytes[t.id] for t in tokens(p if p.isascii() else p.translate(self.accented))])
                 for p in parts if LETTERS.fullmatch(p)}
        own = [p for p in parts if MARK in p]
        found.update((p, ids.tobytes()) for p, ids in zip(own, self._encode(own)))
        rest = [p for p in parts if p not in found]
        groups = [rest[at:at + TOGETHER] for at in range(0, len(rest), TOGETHER)]
        for group, ids in zip(groups, self._encode([f" {MARK} ".join(g) for g in groups])):
            marks = 4 * np.flatnonzero(ids == self.mark)
            data = ids.tobytes()
            found.update(zip(group, [data[a:b] for a, b in zip([0, *(marks + 4).tolist()], [*marks.tolist(), len(data)])]))
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in a row, and where each text's begin and end; a null text has none."""
        plain = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), r"([a-z])([,.])", r"\1 \2")
        cut = pc.ascii_split_whitespace(plain)
        parts = cut.flatten().dictionary_encode()
        names = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, names))
        fresh = self._new([p for p, own in zip(names, ids) if own is None])
        ids = [fresh[p] if own is None else own for p, own in zip(names, ids)]
        if len(self.known) + len(fresh) > KEPT:
            self.known.clear()
        self.known.update((p, own) for p, own in fresh.items() if len(p) <= LONGEST)

        sizes = np.fromiter(map(len, ids), dtype="i8", count=len(ids)) // 4
        places = parts.indices.to_numpy()
        lengths, begins = sizes[places], (np.cumsum(sizes) - sizes)[places]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        every = np.frombuffer(b"".join(ids), dtype="<u4")[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], lengths)]
        return every, ends[cut.offsets.to_numpy() - cut.offsets[0].as_py()]


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The encoder of this process for a tokenizer file."""
    return WordIds(path)
