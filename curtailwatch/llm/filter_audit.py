"""How filters overlap: what each would remove after any others have run.

For each filter, the rows that fail it are stored as a table of ids.  Joins
between these tables then play every order of the filters: a left-anti join
leaves the survivors of each set of filters, a left-semi join against them finds
what the next filter removes, and a left-anti join what it would have removed had
others not come first.  Texts are read once, to measure them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curtailwatch.llm.storage import saved

CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
#: Bytes that continue a character in UTF-8.
CONTINUED = bytes(range(0x80, 0xC0))
#: Orders and sets of filters are listed in full, so their number is bounded.
MOST_FILTERS = 7


def text_facts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Measures of every text, saved: one line for each row of ``docs``, told apart by ``row``.

    ``words`` (parted by ASCII white space), ``distinct_words``, ``chars``,
    ``capitals`` (A to Z), ``symbols`` (any of ``#$%&*|``) and ``copy``, equal for
    equal texts only.  A null text counts as empty, and a null ``part`` as an
    empty string.
    """
    names = ["words", "distinct_words", "chars", "capitals", "symbols"]

    @F.arrow_udf("struct<" + "".join(f"{n}: long, " for n in names) + "copy: binary>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = []
            for text in texts:
                data = text.as_py() or b""
                words = data.split()
                left = lambda drop: len(data.translate(None, drop))
                found.append((len(words), len(set(words)), left(CONTINUED), len(data) - left(CAPITALS),
                              len(data) - left(SYMBOLS), sha256(data).digest()))
            columns = list(zip(*found)) or [()] * 6
            yield pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.binary())],
                                             [*names, "copy"])

    return saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                             F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                             measure(F.col(text_col).cast("binary")).alias("own"))
                 .select("row", "id", "part", "own.*"), "text_facts")


def later_copies(facts: DataFrame) -> DataFrame:
    """The rows whose text also stands under a smaller id; a missing id counts as the largest.

    Each text's first id is found by aggregation, and the rows that are not among
    these are its copies, so that no group of copies gathers in one task.
    """
    order = [F.col("id").isNull().alias("unnamed"), "id"]
    firsts = facts.groupBy("copy").agg(F.min(F.struct(*order)).alias("first")).select("copy", "first.*")
    same = (F.col("x.copy") == F.col("y.copy")) & F.col("x.id").eqNullSafe(F.col("y.id"))
    return facts.alias("x").join(firsts.alias("y"), same, "left_anti")


def _removals(facts: DataFrame, failing: dict[str, DataFrame], labels: DataFrame) -> DataFrame:
    """Counts by ``part``, ``bit`` (the filter) and ``before`` (the bits of the filters that ran earlier).

    Ids take little room on disk, and many lines are made of each.  Spark would
    judge their tables by the files' size and send them whole to every process;
    the hints make it sort and merge them instead.
    """
    sets = F.sequence(F.lit(0), F.lit(2 ** len(failing) - 1))
    tables = [saved(rows.select("row", "part"), "failing_ids").withColumn("bit", F.lit(1 << k))
              for k, rows in enumerate(failing.values())]
    ids = reduce(DataFrame.unionByName, tables)

    suspects = ids.select("row").distinct().select("row", F.explode(sets).alias("before"))
    hit = (F.col("s.row") == F.col("i.row")) & (F.col("s.before").bitwiseAND(F.col("i.bit")) != 0)
    survivors = suspects.alias("s").join(ids.alias("i").hint("merge"), hit, "left_anti").hint("merge")

    labelled = (facts.select("row", "id").join(labels.hint("merge"), "id")
                .groupBy("row").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic")))
    asked = (ids.join(labelled.hint("merge"), "row", "left")
             .withColumn("before", F.explode(F.filter(sets, lambda s: s.bitwiseAND(F.col("bit")) == 0))))
    key, n = ["part", "bit", "before"], F.count(F.lit(1))
    removed = (asked.join(survivors, ["row", "before"], "left_semi").groupBy(*key)
               .agg(n.alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost")))
    redundant = asked.join(survivors, ["row", "before"], "left_anti").groupBy(*key).agg(n.alias("redundant"))
    return removed.join(redundant, key, "full")


def filter_interactions(facts: DataFrame, failing: dict[str, DataFrame], labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, by part of the corpus.

    ``facts`` has one line for each document (``row``, ``id``, ``part``), and
    ``failing`` those that fail each filter.  ``labels`` (``id`` and the booleans
    ``good`` and ``toxic``) may lack documents or repeat them; a document counts
    if any of its labels does.

    One line for each part, ``filter_order`` and ``step``, zeros included:
    ``kept`` after this step, ``removed`` by it, ``redundant`` (fail the filter but
    were removed earlier), ``unique_fails`` (fail this filter only), ``good_lost``
    and ``toxic_lost`` among the removed, and ``shapley``, what the filter removes
    summed over all orders.  An empty table has no parts and gives no lines.
    """
    if len(failing) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters can be compared in all orders")
    bits = {name: 1 << k for k, name in enumerate(failing)}
    steps = [("".join(order), k + 1, bits[name], sum(bits[x] for x in order[:k]))
             for order in permutations(failing) for k, name in enumerate(order)]
    steps = facts.sparkSession.createDataFrame(steps, "filter_order string, step int, bit int, before int")

    counts = ["removed", "redundant", "good_lost", "toxic_lost"]
    cells = (facts.groupBy("part").agg(F.count(F.lit(1)).alias("documents"))
             .withColumn("bit", F.explode(F.array(*map(F.lit, bits.values()))))
             .withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(bits) - 1))))
             .join(saved(_removals(facts, failing, labels), "filter_removals"), ["part", "bit", "before"], "left").na.fill(0, counts))
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    everywhere = Window.partitionBy("part", "bit")
    return cells.join(F.broadcast(steps), ["bit", "before"]).select(
        "part", "filter_order", "step", (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"), "removed", "redundant",
        F.max(F.when(F.col("step") == len(bits), F.col("removed"))).over(everywhere).alias("unique_fails"),
        "good_lost", "toxic_lost", F.sum("removed").over(everywhere).alias("shapley"))
