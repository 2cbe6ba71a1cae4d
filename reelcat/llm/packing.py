"""Pack tokenized documents into sequences of fixed length by best fit.

Documents and the gaps left in sequences are both sorted by length.  In each
round the longest documents still unplaced meet their successor among the gaps,
the smallest gap that holds them; the rank of a document among those of its
length decides which of several equal gaps it gets; then the gaps are updated.
A document that finds no gap opens a sequence.

Lengths are whole numbers up to the capacity, so documents of a length and runs
of sequences with the same gap are handled as one entry each.  The rounds then
run over a table whose size depends on the capacity alone, while Spark ranks
the documents and applies the matches to them in parallel.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.llm.common import number_within, read_table, small_table, stored

CAPACITY = 2048
#: The id that ends every document.
END = 0
#: Texts are tokenized in parts of about this many bytes, whole documents each.
BYTES_AT_ONCE = 8 << 20
#: Bytes of strings and their ids that a worker remembers between parts and tasks.
REMEMBERED = 32 << 20
#: Strings handed to the tokenizer at a time; what it returns takes far more memory than their ids.
PIECES_AT_ONCE = 4096

#: What the vocabulary's own splitting rule does to ASCII and Latin-1 letters, digits and signs.
PLAIN = "^[\x21-\x7eÀ-ÖØ-öø-ÿ]+$"
PIECES = "('s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+)"


def _ends(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes)))


def _chosen(ids: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The ids of the ``chosen`` strings in turn, where ``ids`` holds ``sizes`` ids of each string."""
    begins, some = _ends(sizes)[chosen], sizes[chosen]
    ends = _ends(some)
    return ids[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], some)]


class Encoder:
    """Token ids of whole texts, reusing the ids of strings seen before.

    The vocabulary never joins what white space separates, nor the pieces that
    its splitting rule makes, so equal pieces have equal ids wherever they
    stand.  The name of a special token, such as an end of text, has that
    token's id.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known, self.sizes, self.ids = pa.array([], pa.string()), np.array([], np.int64), np.array([], "<u4")

    def _pieces(self, strings: pa.Array) -> pa.Array:
        """The pieces of each string without white space; strings beyond the plain rule are one piece."""
        plain = pc.match_substring_regex(strings, PLAIN)
        for name in self.special:
            plain = pc.and_not(plain, pc.match_substring(strings, name))
        cut = pc.replace_substring_regex(pc.utf8_lower(strings), PIECES, r"\1 ")
        return pc.ascii_split_whitespace(pc.if_else(plain, cut, strings))

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where the ids of each of the different ``pieces`` are remembered."""
        if self.known.nbytes + self.sizes.nbytes + self.ids.nbytes > REMEMBERED:
            self._forget()
        found = pc.index_in(pieces, self.known)
        unseen = found.is_null()
        place = found.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        place[unseen.to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(found.null_count)
        if found.null_count:
            new, sizes, ids = pieces.filter(unseen), [self.sizes], [self.ids]
            for at in range(0, len(new), PIECES_AT_ONCE):
                part = new[at:at + PIECES_AT_ONCE].to_pylist()
                coded = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
                sizes.append(np.fromiter(map(len, coded), np.int64, len(coded)))
                ids.append(np.fromiter(chain.from_iterable(coded), "<u4"))
            self.known = pa.concat_arrays([self.known, new])
            self.sizes, self.ids = np.concatenate(sizes), np.concatenate(ids)
        return place

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text (null: none), as unsigned 32-bit numbers."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
        coded = words.flatten().dictionary_encode()
        pieces = self._pieces(coded.dictionary)
        parts = pieces.flatten().dictionary_encode()
        place = self._places(parts.dictionary)[parts.indices.to_numpy(zero_copy_only=False)]
        ids = _chosen(self.ids, self.sizes, place)
        sizes = np.diff(_ends(self.sizes[place])[_ends(pc.list_value_length(pieces).to_numpy(zero_copy_only=False))])
        code = coded.indices.to_numpy(zero_copy_only=False)
        tokens = _chosen(ids, sizes, code)
        bounds = _ends(sizes[code])[_ends(pc.list_value_length(words).to_numpy(zero_copy_only=False))]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield tokens[a:b]


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> Encoder:
    """The encoder that the tasks of a Python worker share, one after the other."""
    return Encoder(vocabulary)


def parts_by_bytes(texts: pa.Array, most: int = BYTES_AT_ONCE) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``most`` bytes, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(sizes):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + most, side="right")))
        yield at, end
        at = end


def _pieces(vocabulary: str, capacity: int):
    ends = np.array([END], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary)
        for batch in batches:
            for a, b in parts_by_bytes(batch.column(1)):
                owner, rows = [], []
                for row, ids in enumerate(encoder.encode(batch.column(1)[a:b]), a):
                    raw, size = ids.tobytes() + ends, len(ids) + 1
                    for piece, start in enumerate(range(0, size, capacity)):
                        length = min(capacity, size - start)
                        owner.append(row)
                        rows.append((piece, start, length, zlib.crc32(raw[4 * start:4 * (start + length)])))
                piece, start, length, crc = zip(*rows)
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])
                pa.default_memory_pool().release_unused()  # Arrow would keep it while the worker waits for other tasks

    return run


def match_lengths(counts: dict[int, int], capacity: int) -> tuple[list[tuple], int]:
    """Place ``counts[length]`` documents of each length; the matches made and the sequences used.

    A match (length, rank, documents, each, sequence, offset) puts the documents
    of a length from ``rank`` on into the sequences from ``sequence`` on, ``each``
    of them to a sequence, from ``offset`` on.
    """
    gaps: list[tuple[int, int, int]] = []  # gap, first sequence, sequences; sorted
    matches, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length,))
            if at < len(gaps):
                gap, first, run = gaps.pop(at)
            else:
                gap, first, run = capacity, opened, -(-left // (capacity // length))
                opened += run
            each = gap // length
            placed = min(left, run * each)
            matches.append((length, rank, placed, each, first, capacity - gap))
            full, some = divmod(placed, each)
            for used, start, n in ((each, first, full), (some, first + full, 1 if some else 0),
                                   (0, first + full + bool(some), run - full - bool(some))):
                if n and gap > used * length:
                    insort(gaps, (gap - used * length, start, n))
            rank, left = rank + placed, left - placed
    return matches, opened


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to stored ``pieces`` (doc_id, piece, start, length, ids_crc32).

    Lengths lie between 1 and ``capacity``.  Pieces never overlap, and each
    sequence is filled from 0 without a gap.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    matches, _ = match_lengths(counts, capacity)
    plan = small_table(pieces.sparkSession, matches,
                       "length long, first long, n long, each long, sequence long, begin long")
    ranked = number_within(pieces, "length", ["doc_id", "piece", "ids_crc32"], "rank").alias("r")
    plan = F.broadcast(plan).alias("p")  # its rows depend on the capacity, not on the number of documents
    within = F.col("rank") - F.col("first")
    return ranked.join(plan, (F.col("r.length") == F.col("p.length")) & (within >= 0) & (within < F.col("n"))).select(
        *[F.col(f"r.{c}") for c in pieces.columns],
        (F.col("sequence") + F.floor(within / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("begin") + within % F.col("each") * F.col("r.length")).cast("long").alias("offset"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of at most ``capacity`` tokens.

    One row per piece of a document: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  A document is its text's ids and a final 0; only
    one longer than a sequence is cut.  A null or empty text is the 0 alone.
    Repeated rows are packed as often as they occur.  ``vocabulary`` is a
    tokenizers file, by default word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = docs.select("doc_id", "text").mapInArrow(
        _pieces(vocabulary, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long")
    return pack(stored(pieces, "pieces"), capacity)


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """All documents packed into sequences; see :func:`pack_documents`."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
