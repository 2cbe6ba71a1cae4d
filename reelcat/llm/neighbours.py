"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Vectors are scaled to length one at most and given one more component that
makes their length exactly one, so that the largest inner product is the
smallest distance.  Each table cuts the vectors into buckets by a few Gaussian
projections.  A query visits the buckets of each table in the order of the
probability that a near neighbour lies there, until enough of it is covered.
It does so in turns: what the likeliest buckets hold sets a floor that finds in
later ones must reach, and tells how many more are worth a visit.  All vectors
of the visited buckets are compared exactly, and the tables' finds are merged.

Equal vectors are indexed once.  Buckets are compared with their queries in
blocks of bounded size, so neither a crowded bucket nor a popular one grows a
task.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, erf, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.llm.common import read_table, stored

TABLES = 2
#: Chance that a near neighbour is found in one table at least.
AIM = 0.98
#: The same for each table.
CHANCE = 1 - (1 - AIM) ** (1 / TABLES)
#: Turns in which a query visits buckets, and those of each table it visits in the first.
TURNS, FIRST = 3, 3
#: Bounds of a query's own distance: the least distance, and the least product of vectors of length one.
NEAREST, FARTHEST = 0.05, -0.1
#: Vectors from which the distance of near neighbours is estimated.
SAMPLE = 4000
#: Vectors that a bucket should hold, and most vectors and queries compared at a time.
BUCKET, BLOCK = 1000, 4096
#: Width of a bucket along a projection, for vectors of length one.
WIDTH = 1.2


@dataclass
class Hashing:
    """The projections of all tables, and the distance at which neighbours are expected."""

    directions: np.ndarray  # table, projection, component
    shifts: np.ndarray  # table, projection
    longest: float
    distance: float

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0.0, 1.0 - (scaled ** 2).sum(axis=1)))
        return np.column_stack([scaled, rest])

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Row, table -> the bucket's number along each projection."""
        at = np.einsum("nc,tpc->ntp", self._lift(vectors), self.directions) + self.shifts
        return np.floor(at / WIDTH).astype(np.int64)

    def probes(self, query: np.ndarray, distance: float) -> list[np.ndarray]:
        """Per table, the buckets to visit for a neighbour at ``distance`` to be there with CHANCE, likeliest first."""
        lifted = np.append(query / np.linalg.norm(query), 0.0)
        reach = ceil(3 * distance / WIDTH)
        steps = np.arange(-reach, reach + 2)
        out = []
        for directions, shifts in zip(self.directions, self.shifts):
            at = (directions @ lifted + shifts) / WIDTH
            found, likely = np.zeros((1, 0), dtype=np.int64), np.ones(1)
            for place in at:
                edges = (np.floor(place) + steps - place) * WIDTH / (distance * sqrt(2))
                share = np.diff([erf(e) / 2 for e in edges])
                joint = np.outer(likely, share).ravel()
                order = np.argsort(-joint, kind="stable")
                # What is dropped on the way stays well below what may be missed in the end.
                keep = np.searchsorted(np.cumsum(joint[order]), joint.sum() - (1 - CHANCE) / (2 * len(at))) + 1
                order = order[:keep]
                number = int(np.floor(place)) + steps[order % len(share)]
                found, likely = np.column_stack([found[order // len(share)], number]), joint[order]
            out.append(found[:np.searchsorted(np.cumsum(likely), CHANCE) + 1])
        return out

    def visits(self, query: np.ndarray, turn: int, floor: float) -> list[np.ndarray]:
        """Per table, the buckets that a query visits in a turn, when its wanted neighbours reach ``floor`` so far.

        First come the few likeliest ones.  They show how far the neighbours lie
        at most; where that is nearer than expected, fewer buckets follow.  A
        query whose neighbours turn out to lie farther away visits more at last.
        """
        usual = self.probes(query, self.distance)
        first = [found[:FIRST] for found in usual]
        if turn == 0:
            return first
        product = max(floor / (np.linalg.norm(query) * self.longest), FARTHEST)
        own = max(NEAREST, sqrt(max(0.0, 2 - 2 * product)))
        if turn == 1:
            seen, found = first, usual if own >= self.distance else self.probes(query, own)
        elif own > self.distance:
            seen, found = usual, self.probes(query, own)
        else:
            return [f[:0] for f in usual]
        known = [set(map(tuple, s.tolist())) for s in seen]
        return [f[[tuple(b) not in k for b in f.tolist()]] for f, k in zip(found, known)]


def _matrix(column) -> np.ndarray:
    """A list column without nulls as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def fit(vectors: DataFrame, wanted: int, seed: int = 0) -> Hashing | None:
    """Hashing for stored, distinct ``vectors`` (vector), from their number, longest length and a sample."""
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    rows, longest = vectors.agg(F.count("*"), F.sqrt(F.max(square))).first()
    if not rows:
        return None
    sample = _matrix(vectors.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").toArrow()["vector"])
    projections = max(1, round(log(max(rows / BUCKET, 1)) / log(4)))
    rng = np.random.default_rng(seed)
    hashing = Hashing(rng.standard_normal((TABLES, projections, sample.shape[1] + 1)),
                      rng.uniform(0, WIDTH, (TABLES, projections)), longest, 1.0)
    lifted, asked = hashing._lift(sample), sample[:500]
    asked = asked / np.linalg.norm(asked, axis=1, keepdims=True)
    near = -np.sort(-(asked @ lifted[:, :-1].T), axis=1)  # the first is the vector itself
    rank = min(ceil(wanted * len(sample) / rows), near.shape[1] - 1)
    hashing.distance = max(NEAREST, float(np.sqrt(np.maximum(0, 2 - 2 * np.quantile(near[:, rank], 0.1)))))
    return hashing


def _bucket_rows(buckets_of):
    """Rows (number, vector, more) once per bucket; ``buckets_of(vectors, more)`` gives each row's buckets by table."""

    def run(batches):
        for batch in batches:
            rows, keys = [], []
            if len(batch):
                for row, tables in enumerate(buckets_of(_matrix(batch.column(1)), batch.column(2).to_pylist())):
                    for table, found in enumerate(tables):
                        rows += [row] * len(found)
                        keys += [np.array([table, *f], dtype="<i8").tobytes() for f in found]
            for at in range(0, len(rows), 20_000):
                part = batch.take(pa.array(rows[at:at + 20_000], pa.int64()))
                yield pa.record_batch([pa.array(keys[at:at + 20_000], pa.binary()), *part.columns],
                                      names=["bucket", *batch.schema.names])

    return run


def _compare(wanted: int):
    """The ``wanted`` best vectors of a block for each of its queries, as far as they reach the query's floor."""

    def run(held: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(held) and len(asked):
            vectors, queries = _matrix(held["vector"]), _matrix(asked["vector"])
            names, ids = held["number"].to_numpy(), held["first"].to_numpy()
            askers, floors = asked["number"].to_numpy(), asked["floor"].to_numpy()
            most, longest = min(wanted, len(vectors)), np.linalg.norm(vectors, axis=1).max()
            for at in range(0, len(queries), 64):
                part, floor = queries[at:at + 64], floors[at:at + 64]
                rough = part @ vectors.T
                last = np.maximum(np.partition(rough, -most, axis=1)[:, -most], floor)
                # The product of matrices rounds in its own way, so all that may tie with the last are scored exactly.
                q, v = np.nonzero(rough >= (last - 1e-12 * longest * np.linalg.norm(part, axis=1))[:, None])
                score = np.einsum("nc,nc->n", part[q], vectors[v])
                order = np.lexsort((ids[v], -score, q))
                q, v, score = q[order], v[order], score[order]
                kept = (np.arange(len(q)) - np.searchsorted(q, q) < most) & (score >= floor[q])
                found.append((askers[at:at + 64][q[kept]], names[v[kept]], ids[v[kept]], score[kept]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.array([], t) for t in ("i8", "i8", "i8", "f8")]
        return pa.table(columns, names=["asker", "number", "first", "score"])

    return run


def _compared(held: DataFrame, asked: DataFrame, wanted: int) -> DataFrame:
    """Compare stored bucket rows with stored query rows of the same bucket, in blocks of bounded size."""
    parts = lambda df, name: df.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    grid = stored(parts(held, "held_parts").join(parts(asked, "asked_parts"), "bucket"), "bucket-parts")
    block = ["bucket", "held_parts", "asked_parts"]

    def dealt(df: DataFrame, own: str, other: str, more: str):
        mine = F.pmod(F.xxhash64("number", F.lit(1)), F.col(own)).cast("int")
        return (df.join(grid, "bucket").withColumn(own, mine)
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select(*block, "number", "vector", more).groupBy(*block))

    return dealt(held, "held_parts", "asked_parts", "first").cogroup(
        dealt(asked, "asked_parts", "held_parts", "floor")).applyInArrow(
        _compare(wanted), "asker long, number long, first long, score double")


def _best(pairs: DataFrame, wanted: int) -> DataFrame:
    """The ``wanted`` best distinct vectors of each query; of equal scores, the one with the smallest vec_id."""
    order = Window.partitionBy("asker").orderBy(F.desc("score"), "first")
    return (pairs.groupBy("asker", "number", "first").agg(F.max("score").alias("score"))
            .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= wanted).drop("place"))


def usable(vector: str) -> Column:
    """Whether an array column holds a vector: not null or empty, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, wanted: int = 20) -> DataFrame:
    """The ``wanted`` nearest rows of each query row: query_id, rank (from 1), vec_id, score.

    ``vectors`` has columns vec_id and embedding.  Nearest is the largest inner
    product, ties going to the smaller vec_id; a row is never its own
    neighbour.  Rows without a usable vector, without a vec_id, or with another
    number of components than most take no part.  A repeated vec_id counts as
    so many candidates.
    """
    rows = vectors.filter(usable("embedding") & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.filter(F.size("vector") == (sizes["size"] if sizes else 0)).withColumn("number", F.xxhash64("vector"))
    # Of equal vectors no more than wanted + 1 can be in one answer; equal scores go to the smallest.
    same = Window.partitionBy("number", "vector").orderBy("vec_id")
    members = rows.withColumn("place", F.row_number().over(same)).filter(F.col("place") <= wanted + 1)
    distinct = stored(members.groupBy("number", "vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    queries = stored(rows.filter("asks").select("vec_id", "number", "vector"), "query-vectors")
    hashing = fit(distinct, wanted)
    if hashing is None:
        return queries.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    tasks = vectors.sparkSession.sparkContext.defaultParallelism  # a small file would be read, and probed, by one
    schema, vector = "bucket binary, number long, vector array<float>, ", F.col("vector").cast("array<float>")
    held = stored(distinct.select("number", vector, F.element_at("ids", 1).cast("long").alias("first")).repartition(tasks, "number")
                  .mapInArrow(_bucket_rows(lambda rows, _: hashing.buckets(rows)[:, :, None, :]), schema + "first long"), "buckets")
    asking = queries.dropDuplicates(["number"]).select("number", vector)
    best, floors = None, queries.select(F.col("number").alias("asker"), F.lit(None).cast("double").alias("floor")).limit(0)
    for turn in range(TURNS):
        asked = asking.join(floors, F.col("number") == F.col("asker"), "left").select(
            "number", "vector", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
        visits = lambda rows, least, turn=turn: (hashing.visits(r, turn, f) for r, f in zip(rows, least))
        probes = stored(asked.repartition(tasks, "number").mapInArrow(_bucket_rows(visits), schema + "floor double"), "probes")
        found = _compared(held, probes, wanted + 1)
        best = stored(_best(found if best is None else found.unionByName(best), wanted + 1), "nearest-vectors")
        floors = best.groupBy("asker").agg(F.when(F.count("*") > wanted, F.min("score")).alias("floor"))
    answers = (best.join(distinct.select("number", "ids"), "number").select("asker", "score", F.explode("ids").alias("vec_id"))
               .withColumn("place", F.row_number().over(Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id")))
               .filter(F.col("place") <= wanted + 1)
               .groupBy("asker").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found")))
    # Every query row takes its vector's answer without itself.
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, wanted)
    return (queries.select(F.col("vec_id").alias("query_id"), F.col("number").alias("asker")).join(answers, "asker")
            .select("query_id", F.posexplode(others).alias("at", "one"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("one.vec_id").alias("vec_id"), F.col("one.score").alias("score")))


def nearest_embeddings(spark, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one; see :func:`nearest`."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
