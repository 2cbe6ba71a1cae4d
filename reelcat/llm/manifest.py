"""A Merkle manifest of a dataset: one root hash that vouches for every row.

Each row is a leaf.  Rows of one language form a run, hashed pairwise up to the
run's subroot; the subroots form a run of their own, hashed up to the root.

Built levels are stored as rows that link a node to its parent.  A node row
spans up to ``SPAN`` levels: its parent is that far up, and ``steps`` holds the
siblings on the way.  A recursive Spark query climbs these rows from every leaf
at once, gathering the siblings (the leaf's proof) and folding its hash, so a
changed leaf ends in another root.  A climb of 30 levels takes a few steps.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcat.llm.common import read_table, stored

#: Levels between a stored node and its parent; a task hashes blocks of 2 ** SPAN nodes.
SPAN = 10
#: A step names its sibling's side before the sibling's hash; a node without a sibling has an empty step.
LEFT, RIGHT = "L", "R"

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def _fold(steps: str, start: str) -> str:
    return (f"aggregate({steps}, {start}, (h, s) -> sha2(CASE WHEN startswith(s, '{LEFT}') "
            f"THEN concat(substr(s, 2), h) ELSE concat(h, substr(s, 2)) END, 256))")


def _siblings(steps: str) -> str:
    """The siblings' hashes as bytes, half as long as their text."""
    return f"unhex(array_join(transform({steps}, s -> substr(s, 2)), ''))"


#: Climb from each leaf to the root.  The first step's siblings stand in the leaf's own row.
CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT leaf_row, parent AS node, {_fold('steps', 'start')} AS folded, {_siblings('steps')} AS proof
  FROM {{leaves}}
  UNION ALL
  SELECT climb.leaf_row, up.parent, {_fold('up.steps', 'climb.folded')}, concat(climb.proof, {_siblings('up.steps')})
  FROM climb JOIN {{nodes}} AS up ON climb.node = up.node
)
SELECT leaf_row, folded, proof FROM climb WHERE node IS NULL
"""


def _sized(value: Column) -> Column:
    text = value.cast("string")
    return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def leaf_hash(**changed: Column) -> Column:
    """The hash of a document row: its fields in order, each with its length, ``-`` for null."""
    return F.sha2(F.concat(*[_sized(changed.get(name, F.col(name))) for name in FIELDS]), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def hash_block(hashes: list[str], levels: int) -> tuple[list[list[str]], str]:
    """Each node's steps through ``levels`` levels, and the hash of the one node at the top."""
    steps: list[list[str]] = [[] for _ in hashes]
    level = hashes
    for up in range(levels):
        above = []
        sides = [""] * len(level)
        for i in range(0, len(level), 2):
            pair = level[i:i + 2]
            above.append(_digest("".join(pair)))
            if len(pair) == 2:
                sides[i], sides[i + 1] = RIGHT + pair[1], LEFT + pair[0]
        for place, path in enumerate(steps):
            path.append(sides[place >> up])
        level = above
    return steps, level[0]


def _hash_blocks(span: int):
    def run(table: pa.Table) -> pa.Table:
        """Add steps and parent_hash (in the block's first row) to the nodes of one block."""
        table = table.sort_by("place")
        levels = min(span, (table["size"][0].as_py() - 1).bit_length())
        steps, top = hash_block(table["hash"].to_pylist(), levels)
        return (table.append_column("steps", pa.array(steps, pa.list_(pa.string())))
                .append_column("parent_hash", pa.array([top] + [None] * (len(steps) - 1), pa.string())))

    return run


def _place_in_runs(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's place in its run (from 0, by ``order``) and the run's size.

    Rows are sorted over all tasks, so a run may be of any length: each task's
    share of a run starts where the shares before it end.
    """
    rows = stored(rows.repartitionByRange("run", *order).sortWithinPartitions("run", *order)
                  .withColumn("line", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftrightunsigned("line", 33)
    whole = Window.partitionBy("run")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = (rows.groupBy("run", part.alias("part")).agg(F.min("line").alias("first"), F.count("*").alias("n"))
              .select("run", "part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                      F.sum("n").over(whole).alias("size")))
    return (rows.withColumn("part", part).join(shares, ["run", "part"])
            .withColumn("place", F.col("start") + F.col("line") - F.col("first"))
            .drop("part", "first", "start"))


def _name(tree: str, storey: int, place: Column) -> Column:
    return F.concat_ws("/", F.lit(tree), F.lit(str(storey)), place.cast("string"), F.col("run"))


def build_levels(rows: DataFrame, tree: str, order: list[str], top: Column,
                 span: int = SPAN) -> tuple[list[DataFrame], DataFrame]:
    """Hash the rows (run, hash, ...) of each run up to one node.

    Returns the stored node rows, storey by storey, and the last node of each
    run (run, hash).  ``top`` names that node's place in the tree above.  The
    first storey keeps the columns of ``rows``.
    """
    storeys, tops = [], []
    nodes = _place_in_runs(rows, order)
    while True:
        storey = len(storeys)
        above = F.shiftright("place", span)
        types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
        last = F.col("size") <= 2 ** span
        hashed = nodes.groupBy("run", above.alias("block")).applyInArrow(
            _hash_blocks(span), f"{types}, steps array<string>, parent_hash string")
        linked = stored(hashed.withColumn("node", _name(tree, storey, F.col("place")))
                        .withColumn("parent", F.when(last, top).otherwise(_name(tree, storey + 1, above))),
                        f"manifest-{tree}")
        storeys.append(linked)
        parents = linked.filter(F.col("parent_hash").isNotNull())
        tops.append(parents.filter(last).select("run", F.col("parent_hash").alias("hash")))
        if parents.filter(~last).isEmpty():
            break
        nodes = parents.filter(~last).select(
            "run", F.col("parent_hash").alias("hash"), above.alias("place"),
            F.shiftright(F.col("size") + 2 ** span - 1, span).alias("size"))
    ends = tops[0]
    for more in tops[1:]:
        ends = ends.unionByName(more)
    return storeys, ends


def climb(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """leaf_row, folded, proof: the hash each leaf folds to at the root, and its siblings as bytes.

    ``leaves`` (leaf_row, start, steps, parent) may start from a changed hash.
    """
    spark = leaves.sparkSession
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # the climb has a row per leaf and step
    try:
        return stored(spark.sql(CLIMB, leaves=leaves, nodes=nodes), "manifest-climb")
    finally:
        spark.conf.set(ROW_LIMIT, limit)


def manifest(docs: DataFrame, tampered: Column, span: int = SPAN) -> DataFrame:
    """One row per row of ``docs``: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.

    Runs are the languages (null first) and are ordered by doc_id (null first),
    rows of equal doc_id by their hash.  ``tampered`` is the hash of a row's
    changed copy, or null where nothing changed.  Other columns are ignored;
    no rows give no rows.
    """
    run = F.when(F.col("lang").isNull(), "").otherwise(F.concat(F.lit("="), F.col("lang")))
    leaves = docs.select("doc_id", run.alias("run"), leaf_hash().alias("hash"), tampered.alias("tampered"))
    # A subroot's row in the tree of subroots is known by its language.
    (first, *storeys), subroots = build_levels(leaves, "rows", ["doc_id", "hash"],
                                               F.concat(F.lit("runs/0/"), F.col("run")), span)
    named = subroots.select(F.lit("").alias("run"), "hash", F.col("run").alias("lang_run"))
    (top, *more), roots = build_levels(named, "runs", ["lang_run"], F.lit(None).cast("string"), span)
    nodes = top.withColumn("node", F.concat(F.lit("runs/0/"), F.col("lang_run"))).select("node", "parent", "steps")
    for storey in storeys + more:
        nodes = nodes.unionByName(storey.select("node", "parent", "steps"))

    climbed = climb(first.select(F.col("node").alias("leaf_row"), F.coalesce("tampered", "hash").alias("start"),
                                 "steps", "parent"), nodes)
    root = roots.first()
    whole = F.lit(root.hash if root else None).cast("string")
    return (first.select(F.col("node").alias("leaf_row"), "doc_id", "run", F.col("hash").alias("leaf"))
            .join(climbed, "leaf_row").join(subroots.withColumnRenamed("hash", "subroot"), "run")
            .select("doc_id", "leaf", "subroot", whole.alias("root"),
                    F.sha2(F.lower(F.hex("proof")), 256).alias("proof_sha256"),
                    F.col("folded").alias("folded_root"), (F.col("folded") == whole).alias("verified")))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, checked against copies whose n_chars is one too high in every seventh row."""
    changed = leaf_hash(n_chars=F.col("n_chars").cast("decimal(20,0)") + 1)
    every_seventh = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    return manifest(read_table(spark, tables_dir, "documents"), F.when(every_seventh, changed))
