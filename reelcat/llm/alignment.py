"""Align the tokens of two tokenizers, and score each pair of tokens by how often the corpus links it.

A token of the one and a token of the other are linked where they end at the
same byte.  The links are kept as an inverted index: for each pair of token
ids, compressed bitmaps name the documents that hold it.  One plane holds every
such document; further planes hold the bits of how many more links a document
has than one.  Popcounts over the planes thus give a pair's documents and
links, and the same postings carry the pair's score back to its documents.

Documents are numbered within chunks, and each chunk has bitmaps of its own.
So the OR of a pair's bitmaps is their union, and its popcount their sum.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcat.llm.common import read_table, stored
from reelcat.llm.packing import parts_by_bytes

#: Texts are encoded in parts of about this many bytes; a chunk ends after this many bytes or documents.
PART_BYTES = 1 << 20
CHUNK_BYTES = 16 << 20
CHUNK_DOCS = 1 << 16
#: Stretches of text, and their tokens, that a task remembers, so that its memory is bounded; the longest of them.
REMEMBERED = 400_000
REMEMBERED_TOKENS = 4_000_000
LONGEST_REMEMBERED = 100

#: No token of either tokenizer reaches over a space that follows a character other than white space.
#: A single space at the end of a text stays with what precedes it: alone it would be encoded as no text.
STRETCH = re.compile(r"\s*\S+(?:[^\S ]\s*\S*)*(?: \Z)?|\s+")
PIECE_SPACE = "▁"
PIECE_BYTE = re.compile("<0x([0-9A-F]{2})>")

DOCUMENT = "place int, doc_id long, n_a long, n_b long, n_links long, groups_sha256 string"
POSTING = "a int, b int, plane int, dense boolean, docs binary"
#: Documents that a bitmap holds, and the links that each of them stands for.
HELD = "if(dense, bitmap_count(docs), octet_length(docs) DIV 2)"
WEIGHT = "if(plane = 0, 1L, shiftleft(1L, plane - 1))"


def _byte_alphabet() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte: printable ones themselves, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _take_ranges(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The values from each start on, as many as its length, one range after the other."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


class Vocabulary:
    """The bytes that each token id stands for, and the ids of stretches of text."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.forget()

    def forget(self) -> None:
        self.ids, self.sizes = array("i"), array("q")

    def learn(self, ids: list[int]) -> None:
        """The ids of the next stretch."""
        self.ids.extend(ids)
        self.sizes.append(len(ids))

    def tokens(self, stretches: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all stretches in turn, and the document of each."""
        sizes = np.frombuffer(self.sizes, np.int64)
        held = sizes[stretches]
        ids = _take_ranges(np.frombuffer(self.ids, np.int32), (np.cumsum(sizes) - sizes)[stretches], held)
        return ids, np.repeat(docs, held)

    def spells(self, ids: np.ndarray) -> np.ndarray:
        return _take_ranges(self.bytes, self.starts[ids], self.lengths[ids])


class Encoder:
    """Both tokenizers, reusing the ids of stretches of text seen before."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.byte_tokenizer = Tokenizer.from_file(byte_vocabulary)
        self.byte_tokenizer.encode_special_tokens = True
        self.piece_tokenizer = SentencePieceProcessor(model_file=piece_vocabulary)
        letters = _byte_alphabet()
        entries = [self.byte_tokenizer.id_to_token(i) for i in range(self.byte_tokenizer.get_vocab_size())]
        self.a = Vocabulary([bytes(letters[c] for c in entry) for entry in entries])
        pieces = [self.piece_tokenizer.id_to_piece(i) for i in range(self.piece_tokenizer.vocab_size())]
        self.b = Vocabulary([bytes([int(byte[1], 16)]) if (byte := PIECE_BYTE.fullmatch(piece))
                             else piece.replace(PIECE_SPACE, " ").encode() for piece in pieces])
        self.known: dict[str, int] = {}
        # How an id is written in a list of groups: before a comma, and at the end of a group.
        written = [f"{i}{end}".encode() for n, last in ((len(entries), "|"), (len(pieces), ";")) for i in range(n) for end in (",", last)]
        self.written = np.array(written, dtype=object)

    def stretches(self, texts: list[str]) -> list[list[int]]:
        """The numbers of the stretches of each text."""
        if len(self.a.sizes) > REMEMBERED or len(self.a.ids) > REMEMBERED_TOKENS:
            self.known = {}
            self.a.forget()
            self.b.forget()
        split = [STRETCH.findall(text) for text in texts]
        new = list({s for some in split for s in some if s not in self.known})
        if new:
            self.known.update(zip(new, range(len(self.a.sizes), len(self.a.sizes) + len(new))))
            for coded in self.byte_tokenizer.encode_batch_fast(new, add_special_tokens=False):
                self.a.learn(coded.ids)
            for ids in self.piece_tokenizer.encode([s[1:] for s in new], num_threads=1):  # it puts the space before
                self.b.learn(ids)
        numbers = [list(map(self.known.__getitem__, some)) for some in split]
        for stretch in new:
            if len(stretch) > LONGEST_REMEMBERED:
                del self.known[stretch]
        return numbers


def align(encoder: Encoder, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Each link's pair (a's id << 32 | b's id) and text; per text its tokens of a, of b and links; digests of the groups."""
    spaced = [" " + text if text else "" for text in texts]
    numbers = encoder.stretches(spaced)
    docs = np.repeat(np.arange(len(texts)), np.fromiter(map(len, numbers), np.int64, len(texts)))
    stretches = np.fromiter((n for some in numbers for n in some), np.int64, len(docs))
    (a, a_doc), (b, b_doc) = encoder.a.tokens(stretches, docs), encoder.b.tokens(stretches, docs)

    coded = [text.encode() for text in spaced]
    sizes = np.fromiter(map(len, coded), np.int64, len(texts))
    # Texts that the tokens do not spell have no tokens: first those of another length, then those of other bytes.
    spelt = [np.bincount(doc, v.lengths[ids], len(texts)) == sizes for v, ids, doc in ((encoder.a, a, a_doc), (encoder.b, b, b_doc))]
    right = spelt[0] & spelt[1]
    whole = np.frombuffer(b"".join([c for c, r in zip(coded, right) if r]), np.uint8)
    owner = np.repeat(np.flatnonzero(right), sizes[right])
    for vocabulary, ids, doc in ((encoder.a, a, a_doc), (encoder.b, b, b_doc)):
        wrong = owner[vocabulary.spells(ids[np.isin(doc, np.flatnonzero(right))] if not right.all() else ids) != whole]
        spelt.append(~np.isin(np.arange(len(texts)), wrong))
    right &= spelt[2] & spelt[3]
    a, a_doc, b, b_doc = a[right[a_doc]], a_doc[right[a_doc]], b[right[b_doc]], b_doc[right[b_doc]]

    # Both now spell the same bytes, so their tokens' ends can be compared over all texts at once.
    a_ends, b_ends = np.cumsum(encoder.a.lengths[a]), np.cumsum(encoder.b.lengths[b])
    after = np.searchsorted(b_ends, a_ends)
    a_last = b_ends[after] == a_ends if len(a) else np.zeros(0, bool)
    a_link, b_link = np.flatnonzero(a_last), after[a_last]
    b_last = np.zeros(len(b), bool)
    b_last[b_link] = True

    # Each group is written as its tokens of a, then those of b.
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.concatenate(([0], b_link + 1))[np.cumsum(a_last) - a_last]] = 2 * a.astype(np.int64) + a_last
    order[np.arange(len(b)) + (a_link + 1)[np.cumsum(b_last) - b_last]] = 2 * (len(encoder.a.lengths) + b.astype(np.int64)) + b_last
    written = encoder.written[order]
    totals = np.stack([np.bincount(doc, minlength=len(texts)) for doc in (a_doc, b_doc, a_doc[a_link])], axis=1)
    ends = np.cumsum(totals[:, 0] + totals[:, 1]).tolist()
    digests = [hashlib.sha256(b"".join(written[i:j].tolist())[:-1]).hexdigest() if j > i else "" for i, j in zip([0, *ends], ends)]
    return a[a_link].astype(np.int64) << 32 | b[b_link], a_doc[a_link], totals, digests


class Chunk:
    """The documents of one chunk and where their links are."""

    def __init__(self, number: int) -> None:
        self.number, self.docs, self.bytes = number, 0, 0
        self.pairs: list[np.ndarray] = []
        self.places: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []

    def add(self, pairs: np.ndarray, docs: np.ndarray) -> None:
        """Count the links of each pair and document; a document comes in one call only."""
        order = np.lexsort((docs, pairs))
        pairs, docs = pairs[order], docs[order]
        first = np.flatnonzero(np.concatenate(([True], (pairs[1:] != pairs[:-1]) | (docs[1:] != docs[:-1])))[:len(pairs)])
        self.pairs.append(pairs[first])
        self.places.append(docs[first].astype("<u2"))
        self.counts.append(np.diff(np.concatenate((first, [len(pairs)]))).astype(np.int64))

    def postings(self) -> Iterator[pa.RecordBatch]:
        """The pairs' bitmaps, plane by plane."""
        pairs, places, counts = map(np.concatenate, (self.pairs, self.places, self.counts))
        order = np.argsort(pairs, kind="stable")  # documents ascend already
        pairs, places, counts = pairs[order], places[order], counts[order]
        for plane in range(1 + int(counts.max() - 1).bit_length() if len(counts) else 0):
            held = slice(None) if plane == 0 else (counts - 1) >> (plane - 1) & 1 == 1
            yield self._plane(plane, pairs[held], places[held])

    def _plane(self, plane: int, pairs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
        """One row a pair: its documents as a sorted list, or as one bit each where that is shorter."""
        first = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1]))[:len(pairs)])
        ends = np.concatenate((first[1:], [len(pairs)])).astype(np.int64)[:len(first)]
        dense = (ends - first) * 16 > self.docs
        lists = np.concatenate(([0], np.cumsum(ends[~dense] - first[~dense]) * 2)).astype("<i4")
        in_list = np.repeat(~dense, ends - first)
        listed = pa.Array.from_buffers(pa.binary(), len(lists) - 1, [
            None, pa.py_buffer(lists.tobytes()), pa.py_buffer(places[in_list].tobytes())])
        bitmaps = []
        for a, b in zip(first[dense].tolist(), ends[dense].tolist()):
            bits = np.zeros(self.docs, bool)
            bits[places[a:b]] = True
            bitmaps.append(np.packbits(bits, bitorder="little").tobytes())
        pair = np.concatenate((pairs[first[~dense]], pairs[first[dense]]))
        return pa.record_batch({
            "a": pa.array((pair >> 32).astype(np.int32)), "b": pa.array((pair & 0xFFFFFFFF).astype(np.int32)),
            "plane": pa.array(np.full(len(pair), plane, np.int32)), "dense": pa.array(np.sort(dense)),
            "docs": pa.concat_arrays([listed, pa.array(bitmaps, pa.binary())])})


def _fill(batch: pa.RecordBatch, chunk: int, schema: pa.Schema) -> pa.RecordBatch:
    """``batch`` with its chunk and all columns of ``schema``, null where it has none."""
    held = {"chunk": pa.array(np.full(len(batch), chunk, np.int64))} | dict(zip(batch.schema.names, batch.columns))
    return pa.record_batch([held.get(f.name, pa.nulls(len(batch), f.type)).cast(f.type) for f in schema], schema=schema)


ENCODED = pa.schema([
    ("chunk", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("plane", pa.int32()),
    ("dense", pa.bool_()), ("docs", pa.binary())])


def _encode(byte_vocabulary: str, piece_vocabulary: str):
    def encode_part(encoder: Encoder, chunk: Chunk, ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        pairs, owner, totals, digests = align(encoder, texts.to_pylist())
        places = np.arange(chunk.docs, chunk.docs + len(texts), dtype=np.int32)
        chunk.add(pairs, places[owner])
        chunk.docs += len(texts)
        chunk.bytes += texts.nbytes
        return pa.record_batch({
            "place": pa.array(places), "doc_id": ids, "n_a": pa.array(totals[:, 0]), "n_b": pa.array(totals[:, 1]),
            "n_links": pa.array(totals[:, 2]), "groups_sha256": pa.array(digests, pa.string())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(byte_vocabulary, piece_vocabulary)
        first = TaskContext.get().partitionId() << 32  # tasks number their chunks apart
        chunk = Chunk(first)
        for batch in batches:
            for a, b in parts_by_bytes(batch.column(1), PART_BYTES):
                for a in range(a, b, CHUNK_DOCS // 2):
                    ids, texts = (batch.column(i)[a:min(b, a + CHUNK_DOCS // 2)] for i in (0, 1))
                    yield _fill(encode_part(encoder, chunk, ids, texts), chunk.number, ENCODED)
                    if chunk.bytes >= CHUNK_BYTES or chunk.docs > CHUNK_DOCS // 2:
                        yield from (_fill(rows, chunk.number, ENCODED) for rows in chunk.postings())
                        chunk = Chunk(chunk.number + 1)
        if chunk.docs:
            yield from (_fill(rows, chunk.number, ENCODED) for rows in chunk.postings())

    return run


def pair_counts(postings: DataFrame) -> DataFrame:
    """a, b, docs, links: in how many documents, and how often, the corpus links two token ids."""
    return postings.groupBy("a", "b").agg(
        F.sum(F.expr(f"if(plane = 0, {HELD}, 0L)")).alias("docs"), F.sum(F.expr(f"{HELD} * {WEIGHT}")).alias("links"))


SCORES = pa.schema([("chunk", pa.int64()), ("place", pa.int32()), ("n_best", pa.int64()), ("count_sum", pa.int64())])


def _places(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The documents of each posting: the number of the posting's row, and the place in its chunk."""
    dense = batch.column("dense").to_numpy(zero_copy_only=False)
    lists = np.flatnonzero(~dense)
    held = batch.column("docs").take(pa.array(lists))
    edges = np.frombuffer(held.buffers()[1], "<i4", len(held) + 1, 4 * held.offset) if len(held) else np.zeros(1, np.int32)
    data = held.buffers()[2]
    values = np.frombuffer(data, "<u2", (edges[-1] - edges[0]) // 2, edges[0]) if data is not None else np.zeros(0, "<u2")
    rows, places = [np.repeat(lists, np.diff(edges) // 2)], [values.astype(np.int64)]
    for row in np.flatnonzero(dense).tolist():
        bits = np.unpackbits(np.frombuffer(batch.column("docs")[row].as_py(), np.uint8), bitorder="little")
        places.append(np.flatnonzero(bits))
        rows.append(np.full(len(places[-1]), row))
    return np.concatenate(rows), np.concatenate(places)


def _score_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what the postings say of each document of the chunks in this task."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        row, place = _places(batch)
        chunks, weight, links, best = (batch.column(c).to_numpy(zero_copy_only=False)[row]
                                       for c in ("chunk", "weight", "links", "best"))
        for chunk in np.unique(chunks).tolist():
            here = chunks == chunk
            sums = totals.setdefault(chunk, np.zeros((2, CHUNK_DOCS), np.int64))
            np.add.at(sums[0], place[here], weight[here] * best[here])
            np.add.at(sums[1], place[here], weight[here] * links[here])
    for chunk, sums in totals.items():
        place = np.flatnonzero(sums[1])
        yield pa.record_batch([np.full(len(place), chunk), place.astype(np.int32), sums[0][place], sums[1][place]], schema=SCORES)


def align_tokens(docs: DataFrame, byte_vocabulary: str | None = None, piece_vocabulary: str | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    A text with a space before it is encoded by both tokenizers, without special
    tokens.  Bytes where tokens of both end cut the tokens into groups; the last
    tokens of a group are linked.  ``n_best`` counts the links that no other
    link of the same b id exceeds in corpus-wide count, ``count_sum`` adds up
    those counts.  Null and empty texts, and texts that either tokenizer does
    not spell byte by byte, have no tokens: all numbers are 0 and the digest is
    empty.  Other columns are ignored; no rows give no rows.

    The vocabularies are files of tokenizers and of sentencepiece, by default
    byte_bpe_50k.json and piece_bpe_32k.model in the folder TOKENIZER_DIR.
    """
    byte_vocabulary = byte_vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    piece_vocabulary = piece_vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = stored(docs.select("doc_id", "text").mapInArrow(
        _encode(byte_vocabulary, piece_vocabulary), f"chunk long, {DOCUMENT}, {POSTING}"), "token-links")
    postings = encoded.filter(F.col("plane").isNotNull()).select("chunk", "a", "b", "plane", "dense", "docs")
    counted = stored(pair_counts(postings), "token-pairs")
    most = F.max("links").over(Window.partitionBy("b"))
    scores = counted.select("a", "b", "links", (F.col("links") == most).cast("long").alias("best"))
    scored = (postings.join(scores, ["a", "b"])
              .select("chunk", "dense", "docs", F.expr(WEIGHT).alias("weight"), "links", "best")
              .repartition("chunk").mapInArrow(_score_documents, "chunk long, place int, n_best long, count_sum long"))
    return (encoded.filter(F.col("plane").isNull()).join(scored, ["chunk", "place"], "left").select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document; see :func:`align_tokens`."""
    return align_tokens(read_table(spark, tables_dir, "documents"))
