"""Every order of five filters, against running them one after the other."""

import random
import re
from itertools import permutations

from curtailwatch.llm import jobs
from curtailwatch.llm.filter_audit import _removals, text_facts


def replayed(rows, labels):
    """The audit by plain loops over all orders; ``rows`` holds (doc_id, text, source), ``labels`` (doc_id, quality, toxic)."""
    fails, smallest = {}, {}
    for doc, text, _ in rows:
        smallest[text or ""] = min(doc, smallest.get(text or "", doc))
    for k, (doc, text, _) in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[k] = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                    "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                    "E": smallest[text] < doc}
    good, toxic = ({x[0] for x in labels if x[i] == 1} for i in (1, 2))
    want = {}
    for part in {s or "" for _, _, s in rows}:
        own = [k for k, r in enumerate(rows) if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [k for k in left if fails[k][name]]
                left = [k for k in left if not fails[k][name]]
                total[name] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(fails[k][name] for k in own) - len(gone),
                    sum([n for n in fails[k] if fails[k][n]] == [name] for k in own),
                    sum(rows[k][0] in good for k in gone), sum(rows[k][0] in toxic for k in gone)]
        for (p, order, step), counts in want.items():
            if p == part:
                counts.append(total[order[step - 1]])
    return {k: tuple(v) for k, v in want.items()}


def test_all_orders_match_a_replay(spark, tmp_path):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=3)).title() if rng.random() < 0.2 else "".join(rng.choices("abcdefgh", k=3))
    texts = [None, "", "SHORT\x0bé", "x " * 60] + [" ".join(word() for _ in range(rng.randint(30, 90))) + rng.choice(["", "", " #"]) for _ in range(30)]
    rows = [(k, rng.choice(texts), rng.choice(["a", "a", "b", None])) for k in range(120)]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, 130, 2)] + [(4, 1, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = {tuple(r[:3]): tuple(r[3:]) for r in jobs.filter_audit(spark, str(tmp_path)).collect()}
    assert found == replayed(rows, labels)


def test_rows_without_ids_repeated_rows_and_empty_tables(spark):
    kind = "doc_id long, text string, source string, `part.y` string, row string"
    rows = [(None, "one"), (None, "one"), (3, "one"), (3, "one"), (None, "two"), (None, "two"), (9, "two "), (10, "two ")]
    docs = spark.createDataFrame([(*r, None, "", "") for r in rows], kind)
    labels = spark.createDataFrame([(3, True, None), (None, True, True)], "id long, good boolean, toxic boolean")

    def audit(docs):
        facts = text_facts(docs)
        return jobs.filter_interactions(facts, {"E": jobs.later_copies(facts), "D": facts.filter("words = 1")}, labels)

    found = {(r.filter_order, r.step): r for r in audit(docs).collect()}
    first, second = found["ED", 1], found["ED", 2]
    assert (first.kept, first.removed, first.good_lost) == (5, 3, 0)  # both nameless copies of a named text, and 10
    assert (second.kept, second.removed, second.redundant, second.good_lost, second.toxic_lost) == (0, 5, 3, 2, 0)
    assert audit(docs.limit(0)).count() == 0


def test_tables_of_ids_are_not_sent_whole_to_every_process(spark):
    facts = text_facts(spark.createDataFrame([(k, "x" * (k % 3), "a") for k in range(9)], "doc_id long, text string, source string"))
    labels = spark.createDataFrame([(3, True, False)], "id long, good boolean, toxic boolean")
    counts = _removals(facts, {"A": facts.filter("chars < 2"), "B": facts.filter("chars > 0")}, labels)
    plan = counts._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
