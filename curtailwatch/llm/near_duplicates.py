"""Near-duplicate documents by SimHash, searched with the general pigeonhole principle.

Two fingerprints that differ in at most ``distance`` bits are linked.  The 64
bits are split into groups of correlated bits, and each group gets its own
threshold so that the thresholds add up to ``distance - groups + 1``.  Every
linked pair is then within the threshold in at least one group, so searching
each group by its own threshold finds all of them.  Groups in which many
fingerprints agree get a low threshold (or are left out with -1), selective
groups get the higher ones; dynamic programming picks the cheapest allocation
from estimated candidate counts.  All statistics come from every fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curtailwatch.llm.components import connected_components
from curtailwatch.llm.fingerprints import BITS, with_fingerprints
from curtailwatch.llm.storage import saved

#: Cost of one index or probe row against that of comparing one candidate pair.
ROW_COST = 4.0
#: Fingerprints that may share one key before the key is refined.
BUCKET = 2000


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how often each two bits are set together.

    Each task adds up its own 64 x 64 matrix; Spark sums them cell by cell.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS), dtype=np.int64)
        rows = 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view("<u8")
            bits = np.unpackbits(values.view("u1"), bitorder="little").reshape(-1, BITS).astype("f4")
            total += (bits.T @ bits).astype(np.int64)
            rows += len(values)
        if rows:
            cells = np.append(total.ravel(), rows)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    cells = prints.select("simhash").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n"))
    found = dict(map(tuple, cells.collect()))
    together = np.array([found.get(k, 0) for k in range(BITS * BITS)], dtype=float).reshape(BITS, BITS)
    return found.get(BITS * BITS, 0), together


def correlated_groups(rows: int, together: np.ndarray, groups: int) -> list[list[int]]:
    """Split the bits into ``groups`` of nearly equal width, correlated bits together."""
    share = np.diag(together) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    link = np.abs(together / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(link, 0)
    left, found = list(range(BITS)), []
    for k in range(groups):
        width = len(left) // (groups - k)
        own = [max(left, key=lambda b: link[b, left].sum())]
        left.remove(own[0])
        while len(own) < width:
            own.append(max(left, key=lambda b: link[b, own].sum()))
            left.remove(own[-1])
        found.append(sorted(own))
    return found


def _agreement(share: np.ndarray, most: int) -> list[float]:
    """Chances that two fingerprints differ in at most 0, 1, ... ``most`` of the bits."""
    exactly = np.zeros(most + 1)
    exactly[0] = 1.0
    for p in share:
        differ = 2 * p * (1 - p)
        exactly[1:] = exactly[1:] * (1 - differ) + exactly[:-1] * differ
        exactly[0] *= 1 - differ
    return np.cumsum(exactly).tolist()


def allocate_thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds, one per group, that add up to ``total``.

    ``costs[g][t + 1]`` is the cost of searching group g with threshold t;
    threshold -1 leaves the group out.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, chosen) in best.items():
            for t, c in enumerate(cost, start=-1):
                if used + t not in step or so_far + c < step[used + t][0]:
                    step[used + t] = (so_far + c, [*chosen, t])
        best = step
    return best[total]


def search_plan(rows: int, together: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Bit groups with their thresholds, for the number of groups that costs least."""
    share = np.diag(together) / max(rows, 1)
    options = []
    for groups in range(1 + (distance > 0), distance + 3):
        bits = correlated_groups(rows, together, groups)
        costs = []
        for own in bits:
            near = _agreement(share[own], distance)
            probes = np.cumsum([comb(len(own), t) for t in range(distance + 1)])
            costs.append([0.0] + [ROW_COST * rows * (1 + n) + rows * rows / 2 * p
                                  for n, p in zip(probes.tolist(), near)])
        cost, thresholds = allocate_thresholds(costs, distance - groups + 1)
        options.append((cost, [(b, t) for b, t in zip(bits, thresholds) if t >= 0]))
    return min(options, key=lambda x: x[0])[1]


def _mask(bits: list[int]) -> int:
    mask = sum(1 << b for b in bits)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _masked(value: Column, bits: list[int]) -> Column:
    return value.bitwiseAND(F.lit(_mask(bits)).cast("long"))


def _keys(prints: DataFrame, plan: list[tuple[list[int], int]], probe: bool) -> DataFrame:
    """``(simhash, part, key)``: the bits of each group, and for probes also all values near them."""
    parts = []
    for part, (bits, threshold) in enumerate(plan):
        flips = [c for t in range(threshold + 1) for c in combinations(bits, t)] if probe else [()]
        own = _masked(F.col("simhash"), bits)
        keys = F.transform(F.array(*[F.lit(_mask(list(c))).cast("long") for c in flips]), lambda m, own=own: own.bitwiseXOR(m))
        parts.append(F.struct(F.lit(part).alias("part"), keys.alias("keys")))
    return (prints.select("simhash", F.explode(F.array(*parts)).alias("p"))
            .select("simhash", "p.part", F.explode("p.keys").alias("key")))


def _refined(keys: DataFrame, crowded: DataFrame, plan: list[tuple[list[int], int]], distance: int) -> DataFrame:
    """Give rows of crowded keys a second key on the bits outside their group.

    Those bits are cut into ``distance + 1`` blocks; a linked pair agrees in
    at least one of them.
    """
    finer = F.lit(None)
    for part, (bits, _) in enumerate(plan):
        rest = [b for b in range(BITS) if b not in bits]
        blocks = [rest[k::distance + 1] for k in range(distance + 1)]
        finer = F.when(F.col("part") == part, F.array(*[
            F.struct(F.lit(k).alias("block"), _masked(F.col("simhash"), own).alias("value"))
            for k, own in enumerate(blocks)])).otherwise(finer)
    whole = F.array(F.struct(F.lit(-1).alias("block"), F.lit(0).cast("long").alias("value")))
    return (keys.join(crowded, ["part", "key"], "left")
            .select("simhash", "part", "key", F.explode(F.when(F.col("crowded"), finer).otherwise(whole)).alias("sub"))
            .select("simhash", "part", "key", "sub.block", "sub.value"))


def linked_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """All pairs ``(a, b)`` of different fingerprints that differ in at most ``distance`` bits.

    ``prints`` holds each fingerprint once, in column ``simhash``.
    """
    plan = search_plan(*bit_counts(prints), distance)
    index = _keys(prints, plan, probe=False)
    probes = _keys(prints, plan, probe=True) if any(t for _, t in plan) else index
    crowded = saved(index.groupBy("part", "key").count().filter(F.col("count") > BUCKET)
                    .select("part", "key", F.lit(True).alias("crowded")), "crowded_keys")
    if not crowded.isEmpty():
        index, probes = (_refined(x, crowded, plan, distance) for x in (index, probes))
    on = [c for c in index.columns if c != "simhash"]
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return (index.withColumnRenamed("simhash", "a").join(probes.withColumnRenamed("simhash", "b"), on)
            .filter(F.col("a") < F.col("b")).filter(near).select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = 3, distance: int = 3) -> DataFrame:
    """``(id_col, simhash, component_id)``, one row for each row of ``docs``.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest id that links lead to,
    the document's own included.  Null texts count as empty, and documents
    without words share fingerprint zero, so they form one group.  Repeated
    rows stay; a null id belongs to a group but never names it.  Only the id
    and text columns are read, so other columns may have any name.
    """
    prints = saved(with_fingerprints(docs, id_col, text_col, words), "fingerprints")
    distinct = saved(prints.groupBy("simhash").agg(F.min("id").alias("first")), "distinct_fingerprints")
    parts = connected_components(linked_fingerprints(distinct.select("simhash"), distance))
    members = distinct.join(parts.withColumnRenamed("node", "simhash"), "simhash", "left")
    linked = members.filter("component is not null")
    names = linked.groupBy("component").agg(F.min("first").alias("lowest"))
    roots = members.join(names, "component", "left").select("simhash", F.coalesce("lowest", "first").alias("component_id"))
    return prints.join(roots, "simhash").select(F.col("id").alias(id_col), "simhash", "component_id")
