"""Whole documents in few sequences: every token once, and close to the fewest possible."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from curtailwatch.llm import best_fit
from curtailwatch.llm.word_encoding import WordIds

# Made-up texts with what tokenizers treat apart: quotes, digits, controls, accents, control strings.
PARTS = ["a", "B", "'", "'s", "t", "re", "'LL", "23", " ", "  ", "\n", "\t", "\x1c", "\x85", "\x01", " \x01 ", "é", "́", "İ", "Σ", "漢",
         "🙂", "<|endoftext|>", "</w>", ".", ",", "$$", "\x00", "½", "ü", "ß", "÷", "K", "long" * 20]


@pytest.fixture(scope="module")
def word_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


def own_ids(path, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_parts_encode_as_the_whole_text(word_file):
    rng = random.Random(2)
    encoder = WordIds(word_file)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 25))) for _ in range(6000)]
    for at in range(0, len(texts), 1000):  # later texts meet known parts
        ids, ends = encoder.encode(pa.array(texts).slice(at, 1000))
        for text, want, a, b in zip(texts[at:], own_ids(word_file, texts[at:at + 1000]), ends, ends[1:]):
            assert ids[a:b].tolist() == want, repr(text)


def test_all_tokens_lie_in_one_piece_each(spark, word_file):
    texts = [None, "", "one two", "one two", "A few words, and 12 more.", "many words " * 150, "x"]
    docs = spark.createDataFrame([(None if k == 6 else k, t, "z") for k, t in enumerate(texts)], "doc_id long, text string, `a.b` string")
    rows = best_fit.packed_whole(docs.repartition(3), word_file, end_id=1, window=64).collect()
    for k, ids in enumerate(own_ids(word_file, [t or "" for t in texts])):
        own = sorted((r for r in rows if r.doc_id == (None if k == 6 else k)), key=lambda r: r.piece)
        assert [i for r in own for i in r.ids] == ids + [1]
        assert [(r.piece, r.start) for r in own] == [(j, 64 * j) for j in range(len(own))]
        assert all(r.length == 64 for r in own[:-1])
        assert all(r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4")) for r in own)
    check_sequences([(r.sequence_id, r.offset, r.length) for r in rows], 64)
    assert best_fit.packed_whole(docs.limit(0), word_file, end_id=1).count() == 0


def check_sequences(rows, window):
    """Pieces follow each other without gaps; returns the number of sequences."""
    filled = {}
    for sequence, offset, length in sorted(rows):
        assert offset == filled.get(sequence, 0)
        filled[sequence] = offset + length
    assert max(filled.values()) <= window
    return len(filled)


@pytest.mark.parametrize("low, high, most_over", [(1, 60, 0.01), (1, 100, 0.03), (34, 100, 0.04), (21, 50, 0.09), (100, 100, 0), (50, 50, 0)])
def test_few_sequences(low, high, most_over):
    rng = np.random.default_rng(low * high)
    lengths = np.sort(rng.integers(low, high, 3000, endpoint=True))[::-1]
    sequence, offset = best_fit.places(lengths, 100)
    number = check_sequences(list(zip(sequence.tolist(), offset.tolist(), lengths.tolist())), 100)
    bound = max(-(-int(lengths.sum()) // 100), int((lengths > 50).sum()) + -(-int((lengths == 50).sum()) // 2))
    assert number <= bound * (1 + most_over) + 1


def fewest(lengths, window):
    """The smallest number of sequences, by trying every one for every piece."""
    def fits(rooms, rest):
        return not rest or any(r >= rest[0] and fits(rooms[:k] + [r - rest[0]] + rooms[k + 1:], rest[1:])
                               for k, r in enumerate(rooms) if r not in rooms[:k])
    return next(n for n in range(len(lengths) + 1) if fits([window] * n, lengths))


def test_small_sets_need_at_most_one_sequence_more():
    rng = random.Random(7)
    exact = 0
    for _ in range(150):
        lengths = sorted((rng.randint(1, 40) for _ in range(rng.randint(0, 9))), reverse=True)
        sequence, _ = best_fit.places(np.array(lengths, dtype=int), 40)
        over = len(set(sequence.tolist())) - fewest(lengths, 40)
        assert 0 <= over <= 1
        exact += not over
    assert exact > 135
