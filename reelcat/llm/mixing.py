"""Mix the documents of several sources to target weights.

Each source's documents are put in a random order and cut into blocks.  A
source's target says how many whole passes over its blocks the mix takes and
how far the last, partial pass goes.  The drawn blocks of all sources are split
among the output shards by a tree: each node halves its shards and draws, from
the multivariate hypergeometric distribution, how many blocks of each source go
left.  So every shard is a fair sample of the whole mix, the counts add up
exactly, and no block is drawn twice in a pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.llm.common import WORD, read_table, small_table, stored, text_or_empty

WEIGHTS = (5, 2, 1)
#: Most passes over a source.
MOST_REPEATS = 3
#: Documents of a block; more where that would make over MOST_BLOCKS blocks.
BLOCK_DOCS = 500
MOST_BLOCKS = 20_000
#: Documents among which the last words of a source are evened out, and how finely their sums are told apart.
FEW, FINE = 40, 50_000


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def target_sizes(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight; none gets over ``most`` times its size, the excess goes to the others."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else weights[i] * unit
            left -= targets[i]
        open_ -= full or open_
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Blocks of each source for each shard; shards' totals differ by one at most."""
    if shards == 1:
        return [quotas]
    half, total = shards // 2, int(quotas.sum())
    left = rng.multivariate_hypergeometric(quotas, total * half // shards, method="marginals") if total else quotas
    return split_quotas(left, half, rng) + split_quotas(quotas - left, shards - half, rng)


def nearest_counts(sizes: list[int], target: int, choices: range) -> list[int]:
    """How often (one of ``choices``) to take each size for a sum as near ``target`` as can be.

    ``target`` is no less than the sum with the least choice for all.  Sums are
    told apart exactly up to FINE, and in steps of target / FINE above it.
    """
    step, more = max(1, target // FINE), np.arange(len(choices))[:, None]
    sums, trail = np.array([choices[0] * sum(sizes)], dtype=np.int64), []
    for size in sizes:
        if (sums == target).any():
            break  # the others stay at the least choice
        options = (sums + size * more).ravel()
        useful = np.flatnonzero(options <= 2 * target)
        taken = useful[np.unique(options[useful] // step, return_index=True)[1]]
        trail.append((taken, len(sums)))
        sums = options[taken]
    at, extra = int(np.argmin(np.abs(sums - target))), []
    for taken, width in reversed(trail):
        times, at = divmod(int(taken[at]), width)
        extra.append(times)
    extra = extra[::-1] + [0] * (len(sizes) - len(extra))
    return [choices[0] + times for times in extra]


def _fit(frame: pd.DataFrame) -> pd.DataFrame:
    """How often to take each document of the block in which a source's last pass ends.

    Documents join the last pass in order while they still fit.  What is then
    left of the target is evened out among the shortest ones: if the last pass
    alone can't meet it, by as many repeats of each as are allowed.
    """
    frame = frame.sort_values(["draw", "doc_id"])
    whole, room = int(frame["whole"].iloc[0]), int(frame["room"].iloc[0])
    sizes, times = frame["size"].to_numpy(), np.full(len(frame), whole)
    for i, size in enumerate(sizes.tolist()):
        if size <= room:
            times[i] += 1
            room -= size
    few = np.argsort(sizes, kind="stable")
    few = few[sizes[few] > 0][:FEW]
    wanted, left = room + int((sizes * times)[few].sum()), room
    for choices in (range(whole, whole + 2), range(MOST_REPEATS + 1)):
        if left:
            tried = np.array(nearest_counts(sizes[few].tolist(), wanted, choices), dtype=times.dtype)
            miss = abs(wanted - int((sizes[few] * tried).sum()))
            if miss < left:
                times[few], left = tried, miss
    return frame.assign(times=times)


def mix_sources(rows: DataFrame, weights=WEIGHTS, shards: int = 64, seed: int = 0) -> DataFrame:
    """Draw a mix from stored ``rows`` (doc_id long, source string, size long).

    Sources in code point order, null last, take the ``weights`` in turn.
    Returns every row with source_size, target, passes (array<int>: the output
    shard of each time the mix takes the row, empty if never) and draw (long, a
    random number to order a shard by).  The same rows and seed give the same
    mix.  One row per source and per block reaches the driver, no more.
    """
    spark = rows.sparkSession
    sources = sorted(rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect(),
                     key=lambda r: (r["source"] is None, r["source"] or ""))
    docs_per_block = max(BLOCK_DOCS, sum(r["docs"] for r in sources) // MOST_BLOCKS)
    turn = cycle(weights)
    targets = target_sizes([r["size"] for r in sources], [next(turn) for _ in sources])
    cut = [-(-r["docs"] // docs_per_block) for r in sources]
    named = small_table(spark, [(i, r["source"], r["size"], t, c) for i, (r, t, c) in enumerate(zip(sources, targets, cut))],
                        "sid int, name string, source_size long, target double, blocks int")
    # A document's draw decides its place in the source's random order, and so its block.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11)
    placed = (rows.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn("draw", draw)
              .withColumn("block", F.floor(F.col("draw") / float(1 << 53) * F.col("blocks")).cast("int")))
    held = {(r["sid"], r["block"]): r["size"] for r in placed.groupBy("sid", "block").agg(F.sum("size").alias("size")).collect()}

    drawn: list[list[tuple[int, int]]] = []  # per source: pass and block, in the order drawn
    ends = []
    for sid, (r, target) in enumerate(zip(sources, targets)):
        whole = min(int(target // r["size"]), MOST_REPEATS) if r["size"] else 0
        room, block = round(target - whole * r["size"]), 0
        while block < cut[sid] and held.get((sid, block), 0) <= room and whole < MOST_REPEATS and r["size"]:
            room -= held.get((sid, block), 0)
            block += 1
        ends.append((sid, whole, block, room))
        last = block + 1 if room and block < cut[sid] else block
        # Documents of the block where the mix ends may be taken as often as any.
        again = range(whole + 1, MOST_REPEATS) if last > block else ()
        drawn.append([(p, b) for p in range(whole) for b in range(cut[sid])] + [(whole, b) for b in range(last)]
                     + [(p, block) for p in again])
    rng = np.random.default_rng(seed)
    given, plan = [0] * len(sources), {}
    for shard, quota in enumerate(split_quotas(np.array([len(d) for d in drawn], dtype=np.int64), shards, rng)):
        for sid, n in enumerate(quota.tolist()):
            for turn_, block in drawn[sid][given[sid]:given[sid] + n]:
                plan.setdefault((sid, block), {})[turn_] = shard
            given[sid] += n
    table = small_table(spark, [(s, b, [shard for _, shard in sorted(p.items())], ends[s][1], ends[s][2], ends[s][3])
                                for (s, b), p in plan.items()],
                        "sid int, block int, passes array<int>, whole int, end_block int, room long")
    dealt = placed.join(F.broadcast(table), ["sid", "block"], "left")  # one row per block: MOST_BLOCKS and the sources at most
    columns = ["doc_id", "source", "size", "source_size", "target", "passes", "draw"]
    at_end = (F.col("block") == F.col("end_block")) & (F.size("passes") > F.col("whole"))
    inside = dealt.filter(~F.coalesce(at_end, F.lit(False))).withColumn("passes", F.coalesce("passes", F.array().cast("array<int>")))
    edge = dealt.filter(at_end).select(*columns, "sid", "whole", "room")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in edge.schema) + ", times long"
    fitted = edge.groupBy("sid").applyInPandas(_fit, schema).withColumn(
        "passes", F.slice("passes", F.lit(1), F.col("times").cast("int")))
    return inside.select(*columns).unionByName(fitted.select(*columns))


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(text_or_empty()).alias("size"))


def document_mix(spark, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes.

    One row per row of ``documents``: doc_id, size (words; null text: 0),
    source_size, target (words the mix should take of the source), taken (words
    it takes of the document, repeats counted) and shards (the output shard of
    each time it takes the document).
    """
    mixed = mix_sources(stored(_sized(read_table(spark, tables_dir, "documents")), "mix-sizes"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.size("passes") * F.col("size")).alias("taken"),
                        F.col("passes").alias("shards"))


def mix_documents(docs: DataFrame, shards: int = 64) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as drawn, shard by shard in random order.

    Rows without a doc_id go, and a doc_id given twice counts once.
    """
    once = stored(_sized(docs).filter("doc_id is not null").dropDuplicates(["doc_id"]), "mix-sizes")
    mixed = mix_sources(once, shards=shards).select("doc_id", "passes", "draw").filter(F.size("passes") > 0)
    names = {c: f"_{i}" for i, c in enumerate(docs.columns) if c != "doc_id"}  # apart from the mix's own columns
    taken = docs.withColumnsRenamed(names).join(mixed, "doc_id").dropDuplicates(["doc_id"])
    return (taken.withColumn("shard", F.explode("passes")).repartition("shard").sortWithinPartitions("shard", "draw")
            .select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns]))
