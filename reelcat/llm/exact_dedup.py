"""Find equal texts, with frequent ones split off before the shuffle.

A text copied very often would send all its rows to one task.  A Misra-Gries
summary finds every digest that may be that frequent; an exact count confirms
them, and the row to keep of each is broadcast (their number is bounded), so
their rows never shuffle.  All other digests are grouped by an ordinary
shuffle, in which no group can be large.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcat.llm.common import SPACES, keep_documents, read_table, stored, text_or_empty

#: Digests a summary holds: any digest of more than 1/1000 of the rows is found.
COUNTERS = 1000
SUMMARY = pa.schema([("digest", pa.binary()), ("n", pa.int64())])


def _merge(table: pa.Table, counters: int) -> pa.Table:
    """One Misra-Gries step: sum the counts, then lower all by the first count that has no place."""
    summed = table.group_by("digest").aggregate([("n", "sum")]).rename_columns(["digest", "n"]).cast(SUMMARY)
    if len(summed) <= counters:
        return summed
    cut = pc.array_sort_indices(summed["n"], order="descending")[counters]
    low = summed["n"][cut.as_py()]
    summed = summed.filter(pc.greater(summed["n"], low))
    return summed.set_column(1, "n", pc.subtract(summed["n"], low))


def _summaries(counters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            new = pa.Table.from_batches([batch]).cast(SUMMARY)
            kept = _merge(pa.concat_tables([kept, new]) if kept is not None else new, counters)
        if kept is not None:
            yield from kept.to_batches()

    return run


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, among them each that more than 1/counters of all rows have."""
    summary = digests.select("digest", F.lit(1).cast("long").alias("n"))
    parts = max(1, summary.rdd.getNumPartitions())
    summary = summary.mapInArrow(_summaries(counters), "digest binary, n long")
    while parts > 1:  # each step merges 32 summaries in a task
        parts = -(-parts // 32)
        summary = summary.repartition(parts).mapInArrow(_summaries(counters), "digest binary, n long")
    return summary.select("digest")


def group_equal(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Add keep_id and group_size to stored rows (doc_id, digest); see :func:`equal_texts`."""
    candidates = stored(frequent_digests(digests, counters), "frequent-digests")
    rows = digests.count()
    heavy = stored(
        digests.join(F.broadcast(candidates), "digest").groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, rows // counters)), "frequent-groups")
    same = Window.partitionBy("digest")
    rest = (digests.join(F.broadcast(heavy.select("digest")), "digest", "left_anti")
            .withColumn("keep_id", F.min("doc_id").over(same))
            .withColumn("group_size", F.count("*").over(same)))
    often = digests.join(F.broadcast(heavy), "digest")
    return often.unionByName(rest)


def equal_texts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after each run of white space
    becomes one space; null counts as empty.  Of equal texts the smallest
    doc_id is kept.  If a doc_id repeats with equal text, every such row is
    marked kept.  Other columns are ignored; no rows give no rows.
    """
    digest = F.unhex(F.sha2(F.regexp_replace(text_or_empty(), SPACES, " "), 256))
    digests = stored(docs.select("doc_id", digest.alias("digest")), "text-digests")
    return group_equal(digests).select(
        "doc_id", "keep_id", F.col("group_size").cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def equal_documents(spark, tables_dir: str) -> DataFrame:
    """Which documents have equal texts, and which of each group stays; see :func:`equal_texts`."""
    return equal_texts(read_table(spark, tables_dir, "documents"))


def drop_equal(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts."""
    return keep_documents(docs, equal_texts(docs).filter("kept"))
