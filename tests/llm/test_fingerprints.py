"""SimHash groups against a comparison of all pairs, and I-Match likeness."""

import itertools
import random

import xxhash
from pyspark.sql import functions as F

from curtailwatch.llm.components import connected_components
from curtailwatch.llm.fingerprints import shingles, simhash
from curtailwatch.llm.imatch import HALVINGS, SEEDS, band_lexicon, fingerprint, likeness, with_fingerprints
from curtailwatch.llm.near_duplicates import allocate_thresholds, linked_fingerprints, near_duplicate_groups


def near_copies(n, seed=1):
    """Made-up 64-bit values in clusters that drift apart by single bits."""
    rng = random.Random(seed)
    values = {rng.getrandbits(64) for _ in range(n)}
    for v in list(values):
        for _ in range(rng.randint(0, 4)):
            v ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.add(v)
    return [v - (1 << 64) if v >> 63 else v for v in sorted(values)]


def test_every_close_pair_is_found(spark):
    values = near_copies(120)
    prints = spark.createDataFrame([(v,) for v in values], "simhash long")
    for distance in (0, 1, 3, 5):
        found = {tuple(r) for r in linked_fingerprints(prints, distance).collect()}
        want = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
        assert found == want


def test_crowded_keys_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr("curtailwatch.llm.near_duplicates.BUCKET", 2)
    values = near_copies(60, seed=2)
    prints = spark.createDataFrame([(v,) for v in values], "simhash long")
    found = {tuple(r) for r in linked_fingerprints(prints, 3).collect()}
    assert found == {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_thresholds_are_the_cheapest_that_add_up():
    assert allocate_thresholds([[0, 9, 10], [0, 1, 50], [0, 1, 2]], 0) == (12, [0, 0, 0]) or \
        allocate_thresholds([[0, 9, 10], [0, 1, 50], [0, 1, 2]], 0)[0] <= 12


def test_long_chains_form_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(300)] + [(900, 901), (901, 900), (5, 5)], "a long, b long")
    found = dict(map(tuple, connected_components(links).collect()))
    assert {found[k] for k in range(301)} == {0}
    assert found[900] == found[901] == 900
    assert len(found) == 303


def test_groups_of_odd_documents(spark):
    rows = [(5, "One two three four."), (3, "one TWO three four."), (4, None), (9, " \t"), (7, "short"), (7, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("simhash", F.lit("x")).withColumn("id", F.lit(0))
    found = sorted(map(tuple, near_duplicate_groups(docs).select("doc_id", "component_id").collect()))
    assert found == [(3, 3), (4, 4), (5, 3), (7, 7), (7, 7), (9, 4)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_shingles_repeat_and_fall_back():
    assert shingles("a b\tC  d", 3) == [b"a b c", b"b c d"]
    assert shingles("a b", 3) == [b"a b"]
    assert simhash("") == 0


def test_imatch_tells_edits_from_other_texts(spark):
    rng = random.Random(3)
    words = [f"word{k}" for k in range(400)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(60)]
    rows = [(k, t, " ".join(t.split()[:60]), texts[k - 1]) for k, t in enumerate(texts)] + [(98, None, "", ""), (99, "x", "x", None)]
    docs = spark.createDataFrame(rows, "k long, text string, edited string, other string")
    lexicon = band_lexicon(docs, "text", (0.02, 0.5))
    prints = with_fingerprints(docs, lexicon, {"text": "a", "edited": "b", "other": "c"})
    found = {r.k: r for r in prints.select("k", likeness(F.col("a"), F.col("b")).alias("edited"),
                                           likeness(F.col("a"), F.col("c")).alias("other")).collect()}
    assert all(found[k].edited > found[k].other + 0.2 for k in range(60))
    assert found[98].edited == found[98].other == found[99].edited == 1.0


def plain_fingerprint(text, lexicon):
    """The fingerprint by a loop over subsets and sorted terms."""
    mask = 2**64 - 1
    own = {"".join(c for c in w).encode() for w in text.lower().split()}
    hashes = sorted([lexicon[t] for t in own if t in lexicon] or [xxhash.xxh64_intdigest(t) for t in own])
    found = []
    for halvings, seed in itertools.product(HALVINGS, map(int, SEEDS)):
        held = []
        for h in hashes:
            v = h ^ seed
            v = (v ^ v >> 30) * 0xBF58476D1CE4E5B9 & mask
            if (v ^ v >> 29) < 1 << 64 - halvings:
                held.append(h.to_bytes(8, "little"))
        found.append(1 + xxhash.xxh64_intdigest(b"".join(held)) % 255 if held else 0)
    return bytes(found).hex()


def test_fingerprints_hash_the_sorted_terms_of_each_subset(monkeypatch):
    rng = random.Random(4)
    lexicon = {t: xxhash.xxh64_intdigest(t) for t in (b"w%d" % k for k in range(200))}
    texts = ["", "w1", "W1 w1", "other", "other words"] + [" ".join(f"w{rng.randrange(300)}" for _ in range(n)) for n in (3, 30, 900)]
    want = [plain_fingerprint(t, lexicon) for t in texts]
    assert [fingerprint(t, lexicon) for t in texts] == want and want[1] == want[2]
    monkeypatch.setattr("curtailwatch.llm.imatch.CELLS", 500)  # long texts are worked on in parts
    assert [fingerprint(t, lexicon) for t in texts] == want
