"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, bit by bit, the majority of the hashes of a text's word
shingles, so similar texts differ in few bits.  Fingerprints are cut into
blocks.  With ``d`` differing bits at most, all blocks but ``d`` agree between
a close pair; joining on every choice of that many blocks finds every such
pair, and the true distance is then counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.llm.common import keep_documents, read_table, stored
from reelcat.llm.components import connected_components

#: The seed of the shingle hash.
SEED = 42
#: Most fingerprints of one bucket that one task compares; larger buckets are cut into parts.
BUCKET_PART = 8192
#: Shingles whose hashes are held at a time.
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text, as a signed number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(words) - shingle)
    spans = list(zip(starts[:last + 1].tolist(), ends[min(shingle, len(words)) - 1:].tolist()))
    hashed, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), SHINGLES_AT_ONCE):
        part = np.array([hashed(joined[a:b], SEED) for a, b in spans[at:at + SHINGLES_AT_ONCE]], dtype=">u8")
        bits = np.unpackbits(part.view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(spans)).view(">i8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(marks, pa.int64())], names=["doc_id", "mark"])

    return run


def block_choices(rows: int, bits: int) -> list[int]:
    """Masks of which a pair within ``bits`` differing bits agrees on one at least.

    The number of blocks grows with the logarithm of ``rows``, so that about as
    many fingerprints share a bucket at any size of the input.
    """
    for blocks in range(bits + 1, 65):
        edges = [64 * i // blocks for i in range(blocks + 1)]
        if 64 * (blocks - bits) // blocks >= np.log2(max(rows, 2)) or len(edges) > bits + 6:
            break
    parts = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - bits)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def close_links(marks: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that join all of ``marks`` that chains of close pairs join; fewer than there are marks."""
    group = np.arange(len(marks))
    for i in range(1, len(marks)):
        near = np.unique(group[:i][np.bitwise_count(marks[:i] ^ marks[i]) <= bits])
        if len(near):
            group[i] = near[0]
            if len(near) > 1:
                group[:i][np.isin(group[:i], near[1:])] = near[0]
    return [(int(marks[g]), int(marks[i])) for i, g in enumerate(group) if g != i]


def _links_in_buckets(bits: int):
    """Read rows sorted by bucket; a bucket holds BUCKET_PART marks twice at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 2), dtype=np.int64)
        for batch in batches:
            rows = np.concatenate((rest, np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])))
            whole = int(np.searchsorted(rows[:, 0], rows[-1, 0])) if len(rows) else 0
            yield links_of(rows[:whole])
            rest = rows[whole:]
        yield links_of(rest)

    def links_of(rows: np.ndarray) -> pa.RecordBatch:
        keys, first, sizes = np.unique(rows[:, 0], return_index=True, return_counts=True)
        found = []
        size = np.repeat(sizes, sizes)
        few = rows[size <= 16]
        for step in range(1, 16):  # small buckets all at once
            a, b = few[:-step], few[step:]
            if not len(a):
                break
            near = (a[:, 0] == b[:, 0]) & (np.bitwise_count(a[:, 1] ^ b[:, 1]) <= bits)
            found += zip(a[near, 1].tolist(), b[near, 1].tolist())
        for at, n in zip(first[sizes > 16].tolist(), sizes[sizes > 16].tolist()):
            found += close_links(rows[at:at + n, 1], bits)
        a, b = zip(*found) if found else ((), ())
        return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def near_links(marks: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) between the distinct fingerprints of stored ``marks`` (mark: long).

    Every pair within ``bits`` differing bits is joined by a chain of links;
    pairs inside a dense group are not written out.
    """
    masks = block_choices(marks.count(), bits)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("mark").bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(masks)])
    rows = marks.select(F.explode(keys).alias("bucket"), "mark")
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    # A large bucket is cut into parts, and every two of them are compared in a task of their own.
    parts = F.ceil(F.col("n") / BUCKET_PART).cast("int")
    own = F.pmod(F.xxhash64("mark"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.xxhash64(
        "bucket", F.least(other, F.col("own")), F.greatest(other, F.col("own"))))
    dealt = (rows.join(shared, "bucket").withColumn("parts", parts).withColumn("own", own)
             .select(F.explode(F.when(F.col("parts") == 1, F.array("bucket")).otherwise(pairs)).alias("bucket"), "mark"))
    return (dealt.repartition("bucket").sortWithinPartitions("bucket", "mark")
            .mapInArrow(_links_in_buckets(bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits), component_id.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space;
    shingles of ``shingle`` words count as often as they occur, and a shorter
    text is one shingle.  Null, empty and blank texts have fingerprint zero and
    link like any other.  Fingerprints link at ``bits`` or fewer differing
    bits; component_id is the smallest doc_id that links reach.
    """
    marks = stored(docs.select("doc_id", "text").mapInArrow(_fingerprints(shingle), "doc_id long, mark long"), "simhash")
    firsts = stored(marks.groupBy("mark").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = stored(connected_components(near_links(firsts.select("mark"), bits)), "simhash-roots")
    named = firsts.join(roots, firsts["mark"] == roots["node"], "left").select(
        "mark", "first_id", F.coalesce("root", "mark").alias("root"))
    lowest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marks.join(named.join(lowest, "root").select("mark", "component_id"), "mark").select(
        "doc_id", F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark, tables_dir: str) -> DataFrame:
    """The groups of near-duplicate documents; see :func:`near_duplicates`."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that of the smallest doc_id."""
    return keep_documents(docs, near_duplicates(docs).filter("doc_id = component_id"))
