"""Remove long byte strings that repeat within and across texts, with suffix arrays.

A suffix array over all texts at once would not fit anywhere, so the texts are
first cut where equal strings are cut alike.  Every window of ``length`` bytes
has an anchor, the position in it whose few bytes have the lowest hash.  Equal
windows have equal anchors, so windows only need comparing under their anchor.
A stretch of windows with one anchor is called a passage here.

Most repeats are settled by the passages alone: one whose bytes all occur again
is repeated as a whole.  Where passages share an anchor but differ, their texts
are brought together by anchor and a suffix array is built over them.  The
previous and next smaller position in suffix order give the longest earlier
match of every position (the longest-previous-factor array), and the same with
the positions reversed gives the longest later one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.llm.common import read_table, stored, text_or_empty

LENGTH = 200
#: Bytes whose hash makes an anchor.
GRAM = 16
#: Bytes in which anchors are searched at a time, and over which one suffix array is built.
BYTES_AT_ONCE, SUFFIXES_AT_ONCE = 1 << 20, 600_000
_PLACE = np.uint64((1 << 21) - 1)


def gram_hashes(part: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on."""
    words = np.lib.stride_tricks.sliding_window_view(part, 8).copy().view("<u8").ravel()
    grams = words[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ (words[8:] * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(7))
    grams = (grams ^ grams >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return grams ^ grams >> np.uint64(29)


def passages(data: bytes, length: int = LENGTH) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First window, number of windows and anchor hash of each passage of a text, in parts."""
    windows, span = len(data) - length + 1, length - GRAM + 1
    for at in range(0, max(windows, 0), BYTES_AT_ONCE):
        part = np.frombuffer(data, np.uint8, min(BYTES_AT_ONCE + length - 1, len(data) - at), at)
        grams = gram_hashes(part)
        # The place in the low bits makes the first of equal hashes the lowest.
        lowest = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        reach = 1
        while 2 * reach <= span:
            lowest = np.minimum(lowest[:-reach], lowest[reach:])
            reach *= 2
        count = len(part) - length + 1
        anchor = (np.minimum(lowest[:count], lowest[span - reach:span - reach + count]) & _PLACE).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(np.diff(anchor)) + 1))
        yield first + at, np.diff(np.append(first, count)), grams[anchor[first]].view(np.int64)


def _passages(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                for first, windows, anchor in passages(data, length):
                    view = memoryview(data)
                    marks = np.array([xxhash.xxh3_64_intdigest(view[a:a + n + length - 1])
                                      for a, n in zip(first.tolist(), windows.tolist())], dtype=np.uint64)
                    yield pa.record_batch([np.full(len(first), row), first, windows.astype(np.int32), anchor,
                                           marks.view(np.int64)], names=["row", "first", "windows", "anchor", "mark"])

    return _joined(run)


def _joined(run, rows: int = 50_000):
    """``run`` with its small batches put together, so that Spark gets few large ones."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in run(batches):
            held.append(batch)
            n += len(batch)
            if n >= rows:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, n = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return joined


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of every position by the ``length`` bytes from it on; equal strings have equal ranks.

    As in prefix doubling, ranks by the first h bytes, taken at several places h
    apart at most, give the ranks by all they cover; as many places are used as
    fit one number.  Positions are in suffix order when sorted by rank.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    keys = np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(data)].copy().view(">u8").ravel().astype(np.uint64)
    known, bits = 8, len(data).bit_length()
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        ranks = np.empty(len(keys), dtype=np.uint64)
        ranks[order] = np.concatenate(([1], 1 + np.cumsum(ordered[1:] != ordered[:-1]))).astype(np.uint64)
        if known >= length:
            return ranks
        places = min(64 // bits, -(-length // known))
        covered = min(places * known, length)
        keys = ranks.copy()
        for i in range(1, places):
            later = i * (covered - known) // (places - 1)
            keys <<= np.uint64(bits)
            keys[:max(len(keys) - later, 0)] |= ranks[later:]
        known = covered


def matches(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``starts``: whether its ``length`` bytes begin at an earlier, and at a later one of them.

    These are the longest-previous- and longest-next-factor arrays, capped at
    ``length``.  A match that long is a position of equal rank, and among those
    the previous and next smaller position in suffix order are neighbours once
    ties are put in order of position.
    """
    ranks = suffix_ranks(data, length)[starts]
    order = np.lexsort((starts, ranks))
    same = ranks[order][1:] == ranks[order][:-1]
    earlier, later = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return earlier, later


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed UTF-8, which halves what the joins by document move."""
    packer = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        packed = [packer.compress((t.as_py() or "").encode("utf-8", "surrogatepass")) for t in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array(packed, pa.binary()), *batch.columns[2:]], names=batch.schema.names)


def _unpacked(packed: pa.Scalar) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed.as_py())


def _cut(length: int):
    """The bytes of the wanted passages of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, packed, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data, wanted = _unpacked(packed), wanted.values
                for at in range(0, len(wanted), 10_000):
                    first, windows, anchor, once = wanted[at:at + 10_000].flatten()
                    cut = [data[a:a + n + length - 1] for a, n in zip(first.to_pylist(), windows.to_pylist())]
                    yield pa.record_batch([np.full(len(cut), row), first, windows, anchor, once, pa.array(cut, pa.binary())],
                                          names=["row", "first", "windows", "anchor", "once", "bytes"])

    return _joined(run, 10_000)


def _runs(rows: np.ndarray, places: np.ndarray, length: int) -> pa.RecordBatch:
    """Spans covered by the windows at ``places`` of ``rows``, neighbours joined."""
    new = np.flatnonzero((np.diff(rows) != 0) | (np.diff(places) != 1)) + 1
    first, last = np.concatenate(([0], new)).astype(int), np.append(new, len(rows)).astype(int) - 1
    if not len(rows):
        first = last = np.array([], int)
    return pa.record_batch([rows[first], places[first], places[last] + length], names=["row", "start", "end"])


def _compare(length: int, keep_first: bool):
    """Read passages sorted by anchor, then row and place; give the repeated spans of those that occur once."""

    def compare(part: pa.Table) -> pa.RecordBatch:
        texts = part["bytes"].combine_chunks()
        data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        sizes, windows = (np.asarray(x, dtype=np.int64) for x in (pc.binary_length(texts), part["windows"]))
        owner = np.repeat(np.arange(len(part)), windows)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        earlier, later = matches(data, (np.cumsum(sizes) - sizes)[owner] + inside, length)
        found = earlier if keep_first else (earlier | later) & part["once"].to_numpy()[owner]
        owner, inside = owner[found], inside[found]
        return _runs(part["row"].to_numpy()[owner], part["first"].to_numpy()[owner] + inside, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in (b[at:at + 1000] for b in batches for at in range(0, len(b), 1000)):
            if size >= SUFFIXES_AT_ONCE:  # all passages of an anchor stay together
                last = held[-1]["anchor"][-1].as_py()
                same = int((np.cumsum(batch["anchor"].to_numpy() != last) == 0).sum())
                if same < len(batch):
                    yield compare(pa.Table.from_batches([*held, batch[:same]]))
                    held, size, batch = [], 0, batch[same:]
            held.append(batch)
            size += pc.sum(pc.binary_length(batch["bytes"])).as_py()
        if held:
            yield compare(pa.Table.from_batches(held))

    return run


def _split(length: int, most: int):
    """Cut passages into pieces of at most ``most`` windows, so that equal windows come to pieces of one anchor.

    Equal windows hold their anchor at the same place.  Windows whose places
    lie in one range of ``most`` have a core in common, which becomes the
    anchor of their piece: only pieces equal in all of it still meet.
    """
    most = min(most, length - GRAM + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b[at:at + 1000] for b in batches for at in range(0, len(b), 1000)):
            texts = batch["bytes"].to_pylist()
            grams = gram_hashes(np.frombuffer(b"".join(t[:length] for t in texts) + bytes(GRAM - 1), np.uint8))
            places = (grams.reshape(-1, length)[:, :length - GRAM + 1] & ~_PLACE).argmin(axis=1)
            rows = []
            for row, first, windows, once, place, data in zip(
                    *(batch[c].to_pylist() for c in ("row", "first", "windows", "once")), places.tolist(), texts):
                for cell in range((place - windows + 1) // most, place // most + 1):
                    core = place - cell * most  # the last window that may belong to the piece, and where its core begins
                    start, end = max(core - most + 1, 0), min(core + 1, windows)
                    piece = data[start:end + length - 1]
                    rows.append((row, first + start, end - start,
                                 xxhash.xxh3_64_intdigest(data[core:core - most + 1 + length], cell + 1) - (1 << 63),
                                 xxhash.xxh3_64_intdigest(piece) - (1 << 63), once, piece))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()))],
                names=["row", "first", "windows", "anchor", "mark", "once", "bytes"])

    return _joined(run, 10_000)


#: Different passages of one anchor that one suffix array may hold.
ANCHOR_PASSAGES = 2048
#: Windows in a piece of a passage whose anchor has more, at each further cut.
PIECE_WINDOWS = (36, 6, 1)


def repeated_spans(texts: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """row, start, end: spans of bytes covered by strings of ``length`` bytes that occur again.

    ``texts`` has columns row (long, names a text) and text.  With
    ``keep_first`` the first occurrence, in order of row and place, is left
    out; otherwise every occurrence is given.  Spans may overlap or touch.
    """
    found = stored(texts.select("row", "text").mapInArrow(
        _passages(length), "row long, first long, windows int, anchor long, mark long"), "passages")
    shared = found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("mark") != F.max("mark")).alias("mixed"))
    # Stored first, so that the join starts from two plain tables and a crowded anchor's rows can be split.
    shared = stored(shared.filter("n > 1").drop("n"), "shared-anchors")
    again = stored(found.join(shared, "anchor"), "shared-passages")
    groups = stored(again.groupBy("anchor", "mark", "mixed").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "first", "windows")).alias("one")), "passage-groups")

    # Passages that occur again as a whole.
    copies = groups.filter("n > 1").select("anchor", "mark", "one")
    whole = again.join(copies, ["anchor", "mark"])
    if keep_first:
        whole = whole.filter((F.col("row") != F.col("one.row")) | (F.col("first") != F.col("one.first")))
    whole = whole.select("row", F.col("first").alias("start"), (F.col("first") + F.col("windows") + length - 1).alias("end"))

    # One of each of the passages that differ under an anchor, with its bytes.
    wanted = groups.filter("mixed").select("one.*", "anchor", (F.col("n") == 1).alias("once")).groupBy("row").agg(
        F.collect_list(F.struct("first", "windows", "anchor", "once")).alias("wanted"))
    bytes_of = texts.select("row", "text").mapInArrow(_packed, "row long, text binary")
    cut = stored(bytes_of.join(wanted, "row").mapInArrow(
        _cut(length), "row long, first long, windows int, anchor long, once boolean, bytes binary"), "passage-bytes")

    spans = [whole]
    for most in (*PIECE_WINDOWS, None):
        crowded = stored(cut.groupBy("anchor").agg(F.count("*").alias("n"))
                         .filter(F.col("n") > ANCHOR_PASSAGES).select("anchor"), "crowded-anchors")
        spans.append(cut.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor", "row", "first")
                     .select("row", "first", "windows", "anchor", "once", "bytes")
                     .mapInArrow(_compare(length, keep_first), "row long, start long, end long"))
        if most is None or crowded.isEmpty():
            break
        # An anchor with too many passages for one task: they are cut smaller, under anchors of their own.
        pieces = stored(cut.join(crowded, "anchor", "left_semi").select("row", "first", "windows", "once", "bytes").mapInArrow(
            _split(length, most), "row long, first long, windows int, anchor long, mark long, once boolean, bytes binary"), "pieces")
        alike = stored(pieces.groupBy("anchor", "mark").agg(
            F.count("*").alias("n"), F.min(F.struct("row", "first")).alias("one")), "piece-groups")
        first = F.struct("row", "first") == F.col("one")
        again = pieces.drop("bytes").join(alike.filter("n > 1"), ["anchor", "mark"]).filter(~first if keep_first else F.col("once"))
        spans.append(again.select("row", F.col("first").alias("start"), (F.col("first") + F.col("windows") + length - 1).alias("end")))
        mixed = alike.groupBy("anchor").agg(F.count("*").alias("marks")).filter("marks > 1").select("anchor")
        cut = stored(pieces.join(alike.join(mixed, "anchor"), ["anchor", "mark"]).filter(first).select(
            "row", "first", "windows", "anchor", (F.col("once") & (F.col("n") == 1)).alias("once"), "bytes"), "passage-bytes")
    return reduce(DataFrame.unionByName, spans)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for packed, spans in zip(batch.column(1), batch.column(2)):
            data = _unpacked(packed)
            kept, at, runs, removed = [], 0, 0, 0
            if spans.is_valid:
                starts, ends = (x.to_numpy() for x in spans.values.flatten())
                order = np.argsort(starts, kind="stable")
                starts, reach = starts[order], np.maximum.accumulate(ends[order])
                new = np.concatenate(([True], starts[1:] > reach[:-1]))
                for a, b in zip(starts[new].tolist(), reach[np.append(new[1:], True)].tolist()):
                    kept.append(data[at:a])
                    at, runs, removed = b, runs + 1, removed + b - a
            kept.append(data[at:])
            rows.append((len(data), removed, runs, b"".join(kept)))
        size, removed, runs, kept = zip(*rows) if rows else ((), (), (), ())
        yield pa.record_batch([batch.column(0), *(pa.array(c, pa.int64()) for c in (size, removed, runs)),
                               pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and kept (binary, what is left).

    Removes from each text, as UTF-8 bytes, all that a string of ``length``
    bytes covers which also begins elsewhere in the same or another text; with
    ``keep_first`` its first occurrence stays.  Repeats are judged on the texts
    as given and never run across texts.  A null text is an empty one.  Rows
    equal in doc_id and text count as one text for ``keep_first``.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    spans = stored(repeated_spans(texts, length, keep_first), "repeated-spans").groupBy("row").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    packed = texts.select("row", "text", "doc_id").mapInArrow(_packed, "row long, text binary, doc_id long")
    return packed.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark, tables_dir: str) -> DataFrame:
    """What is left of every document without any string of 200 bytes that occurs again; see :func:`remove_repeats`."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"), keep_first=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
