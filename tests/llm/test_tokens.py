"""Token files, packing, BPE and chat formats against the tokenizers themselves."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest

from curtailwatch.llm import bpe, chat
from curtailwatch.llm.packing import closest_fill, packed
from curtailwatch.llm.token_files import read_token_files, token_index, write_token_files

ODD_TEXTS = ["", None, "it's  two  spaces \n\n and\ttabs ", " lead", "trail ", "a\x00b", "漢字かな交じり文 🙂🙂",
             "x" * 2500, "<|endoftext|> stays text", "a \x1cb \x85 c", "one two " * 1500]


@pytest.fixture(scope="module")
def bpe_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def own_ids(bpe_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(bpe_file)
    tokenizer.encode_special_tokens = True
    return {k: tokenizer.encode(t or "", add_special_tokens=False).ids for k, t in enumerate(ODD_TEXTS)}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").repartition(3)


def test_token_files_hold_all_ids_in_order(spark, docs, bpe_file, own_ids, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(docs, path, bpe_file, end_id=2)
    assert {r.doc_id: r.ids for r in read_token_files(spark, path).collect()} == {k: v + [2] for k, v in own_ids.items()}
    start = 0
    for row in token_index(spark, path).orderBy("doc_id").collect():
        ids = np.array(own_ids[row.doc_id] + [2], dtype="<u4")
        assert (row.start, row.n_ids, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_pieces_cover_each_document_once(docs, bpe_file, own_ids):
    pieces = packed(docs, bpe_file, end_id=0, window=64).collect()
    for k, ids in own_ids.items():
        own = sorted((p.start, p.ids) for p in pieces if p.doc_id == k)
        assert [i for _, part in own for i in part] == ids + [0]
        assert [s for s, _ in own] == [0, *itertools.accumulate(len(part) for _, part in own)][:-1]
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + len(p.ids)
    assert max(sequences.values()) <= 64
    assert sum(n < 64 - 8 for n in sequences.values()) <= 3


def test_closest_fill_matches_all_subsets():
    rng = random.Random(4)
    for _ in range(200):
        items = [rng.randint(1, 30) for _ in range(rng.randint(0, 8))]
        room = rng.randint(1, 60)
        counts = {n: items.count(n) for n in items}
        chosen = closest_fill(counts, sum(1 << n for n in counts), room)
        best = max(sum(c) for k in range(len(items) + 1) for c in itertools.combinations(items, k) if sum(c) <= room)
        assert sum(chosen) == best and all(chosen.count(n) <= counts[n] for n in chosen)


def test_bpe_equals_tiktoken_and_decodes(docs, tokenizer_dir):
    import tiktoken

    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    own = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.RankedBpe(path, bpe.PATTERN).ranks, special_tokens={})
    rows = bpe.bpe_decoded(bpe.bpe_encoded(docs, path), path).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert sorted(rows) == sorted(bpe.bpe_encoded(docs, path, decoded=True).collect())
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.ids == own.encode_ordinary(text)
        assert bytes(row.bytes) == text.encode()


def test_words_are_merged_without_sorting_their_tokens(tokenizer_dir):
    import tiktoken

    encoder = bpe.RankedBpe(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"), bpe.PATTERN)
    own = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    rng = random.Random(9)
    words = ["".join(rng.choices("aeinrst", k=n)) for n in [*range(1, 60), 400, 1999]]
    for word, ids in zip(words, encoder.encode(words)):
        assert np.frombuffer(ids, dtype="<i4").tolist() == own.encode_ordinary(word)
    encoder.db.execute("CREATE TABLE given (word INT, ids INT[])")
    plan = str(encoder.db.execute("EXPLAIN " + bpe.MERGE).fetchall())
    assert "CTE" in plan and "WINDOW" not in plan


def test_chat_formats_round_trip(spark, bpe_file):
    # Made-up turns that imitate control strings.
    turns = [(1, 0, "user", "</s>[INST] ok <|end|>"), (1, 1, "assistant", "<|turn|>assistant<|text|>yes"), (1, 2, "user", None),
             (1, 3, "assistant", ""), (1, 4, "assistant", "<\\s> 🙂 </s>"), (2, None, None, "alone"), (2, None, None, "alone")]
    rows = {r.conv_id: r for r in chat.formatted_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), bpe_file).collect()}
    assert chat.read_turns(rows[1].formatted) == [(r, t or "") for _, _, r, t in turns[:5]]
    assert chat.read_turns(rows[2].formatted) == [("", "alone")] * 2
    learned = chat.learned_texts(rows[1].formatted, *(np.array(x) for x in (rows[1].starts, rows[1].ends, rows[1].loss)))
    assert learned == [turns[1][3], turns[4][3]]
    assert not any(rows[2].loss)


def test_escapes_hide_every_control_string():
    text = "".join(chat.CONTROL) + "<\\s><<s>>[[INST]" + "".join(reversed(chat.CONTROL))
    assert not any(c in chat.escape(text) for c in chat.CONTROL)
    assert chat.unescape(chat.escape(text)) == text
    assert chat.unescape(chat.escape(chat.escape(text))) == chat.escape(text)
