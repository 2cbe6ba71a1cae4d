import os
import random
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reelcat.llm.packing import Encoder, match_lengths, packed_documents


def test_matches_fill_sequences_without_overlap():
    rng = random.Random(2)
    for _ in range(30):
        lengths = Counter(rng.randint(1, 64) for _ in range(rng.randint(0, 500)))
        matches, sequences = match_lengths(lengths, 64)
        used, seen = defaultdict(list), Counter()
        for length, first, n, each, sequence, begin in matches:
            assert first == seen[length]
            seen[length] += n
            for i in range(n):
                used[sequence + i // each].append((begin + i % each * length, length))
        assert seen == lengths and len(used) == sequences
        for spans in used.values():
            spans.sort()
            assert all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:])) and spans[0][0] == 0
            assert sum(spans[-1]) <= 64
        total = sum(k * n for k, n in lengths.items())
        assert sequences <= 1.1 * total / 64 + 2


def test_pieces_hold_the_tokens_of_every_document(spark, tables, documents, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for doc_id, text, *_ in documents:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start:start + 2048]
            want.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    rows = packed_documents(spark, tables).collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    spans = defaultdict(list)
    for r in rows:
        spans[r.sequence_id].append((r.offset, r.length))
    for held in spans.values():
        held.sort()
        assert held[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(held, held[1:])) and sum(held[-1]) <= 2048
    assert packed_documents(spark, empty).collect() == []


def test_remembered_strings_have_the_ids_of_whole_texts():
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", "one<|endoftext|>two <|startoftext|>", "<|ENDOFTEXT|> it's 1999's Caf\u00e9", "\u00c5ngstr\u00f6m\u00a0x  cafe\u0301",
             "\u4f60\u597d world\tWORLD'LL \u0130stanbul", "''s '' 's x\u00b2 \u00aa \u00b5m"]
    tokenizer = Tokenizer.from_file(vocabulary)
    found = [ids.tolist() for ids in Encoder(vocabulary).encode(pa.array(texts))]
    assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_many_different_strings_are_tokenized_once():
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = pa.array([" ".join(map("".join, product("abcdefgh", repeat=6)))])
    first = [ids.tolist() for ids in encoder.encode(texts)]
    encoder.tokenizer = None  # all strings are remembered now
    assert [ids.tolist() for ids in encoder.encode(texts)] == first


WAITING_WORKER = """
import os, random
import pyarrow as pa
from reelcat.llm.packing import _pieces

def held():
    return int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

rng = random.Random(5)
# Made-up words, nearly all different.
texts = [" ".join("".join(rng.choices("abcdefghij", k=8)) for _ in range(1000)) for _ in range(1000)]
batch = pa.record_batch([pa.array(range(1000)), pa.array(texts)], names=["doc_id", "text"])
run = _pieces(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2048)
list(run([batch[:1]]))
before = held()
list(run([batch]))
print(held() - before)
"""


def test_a_worker_that_waits_holds_little_memory():
    done = subprocess.run([sys.executable, "-c", WAITING_WORKER], capture_output=True, text=True, check=True,
                          env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert int(done.stdout) < 150
