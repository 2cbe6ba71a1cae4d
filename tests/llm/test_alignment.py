import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from reelcat.llm import alignment
from reelcat.llm.alignment import align_tokens, aligned_documents


@pytest.fixture(scope="module")
def encoders():
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def plain_alignment(rows, encoders):
    """Each whole text encoded on its own, with counts in a dictionary."""
    a, b = encoders
    letters = alignment._byte_alphabet()

    def piece_bytes(piece):
        return bytes.fromhex(piece[3:5]) if len(piece) == 6 and piece.startswith("<0x") else piece.replace("▁", " ").encode()

    documents, count = [], Counter()
    for doc_id, text, *_ in rows:
        links, groups, n_a, n_b = [], [], 0, 0
        if text:
            coded, b_ids = a.encode(" " + text, add_special_tokens=False), b.encode(text)
            a_ids = coded.ids
            a_parts = [bytes(letters[c] for c in token) for token in coded.tokens]
            b_parts = [piece_bytes(b.id_to_piece(i)) for i in b_ids]
            if b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
                n_a, n_b = len(a_parts), len(b_parts)
                a_ends = {end: i for i, end in enumerate(accumulate(map(len, a_parts)), 1)}
                b_ends = {end: i for i, end in enumerate(accumulate(map(len, b_parts)), 1)}
                i = j = 0
                for end in sorted(a_ends.keys() & b_ends.keys()):
                    groups.append("|".join(",".join(map(str, ids)) for ids in (a_ids[i:a_ends[end]], b_ids[j:b_ends[end]])))
                    i, j = a_ends[end], b_ends[end]
                    links.append((a_ids[i - 1], b_ids[j - 1]))
        count.update(links)
        documents.append((doc_id, n_a, n_b, links, groups))
    most = defaultdict(int)
    for (_, b_id), n in count.items():
        most[b_id] = max(most[b_id], n)
    for doc_id, n_a, n_b, links, groups in documents:
        yield (doc_id, n_a, n_b, len(groups), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links),
               hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")


def test_odd_texts_align_as_when_encoded_whole(spark, encoders):
    texts = [" ", "  ", "a  b   c", " lead", "trail  ", "\n\n x\n  y\r\n z\t \tq", "<|endoftext|> <s> </s><0x41>", "▁under", "x　 y  z",
             "café café ﬁ ½", "你好 世界", "\x00 \x1c \x1c a", "it's 1999's", "ab" * 3000, "    ", "the the the the the"]
    rows = [(i, t) for i, t in enumerate(texts * 2)] + [(None, "the end"), (3, "the end"), (3, "the end"), (90, None), (91, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("links", F.lit("x")).withColumn("plane", F.lit(1))
    got = align_tokens(docs.repartition(3)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain_alignment(rows, encoders), key=repr)


def test_one_space_at_the_end_is_a_token(spark, encoders):
    rows = list(enumerate(["a ", "the end ", "the end", "x\n ", "你好 ", "  a ", "!  "]))
    got = sorted(map(tuple, align_tokens(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert got == sorted(plain_alignment(rows, encoders))
    assert all(n_a and n_b for _, n_a, n_b, *_ in got)


def test_documents_align(spark, tables, documents, empty, encoders):
    got = aligned_documents(spark, tables).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain_alignment(documents, encoders), key=repr)
    assert aligned_documents(spark, empty).collect() == []


def test_byte_alphabet_is_that_of_the_decoder():
    decoder = decoders.ByteLevel()
    letters = alignment._byte_alphabet()
    assert len(letters) == 256
    assert all(decoder.decode([c]) == chr(b) for c, b in letters.items() if b < 128)


def test_pair_counts_come_from_bitmaps_of_both_kinds(spark):
    """Made-up links: a common pair, a rare one, and documents that hold a pair many times."""
    import numpy as np

    chunk, want = alignment.Chunk(0), Counter()
    chunk.docs = 300
    for part in range(3):
        docs = np.repeat(np.arange(part * 100, part * 100 + 100), 5)
        pairs = np.where(np.arange(500) % 7 == 0, 5 << 32 | 2, np.where(docs % 50 == 0, 9 << 32 | 1, 4 << 32 | 2))
        want.update(zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist()))
        chunk.add(pairs, docs)
    rows = [row for batch in chunk.postings() for row in batch.to_pylist()]
    assert {row["dense"] for row in rows} == {True, False}
    counted = alignment.pair_counts(spark.createDataFrame(rows, alignment.POSTING)).collect()
    assert {(r.a, r.b): r.links for r in counted} == want
    assert {(r.a, r.b): r.docs for r in counted}[9, 1] == 6
