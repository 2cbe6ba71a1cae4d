import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelcat.llm import repeats
from reelcat.llm.repeats import document_repeats, matches, remove_repeats


def _left(texts, length, keep_first):
    """What stays of each text, window by window."""
    places = defaultdict(list)
    for i, t in enumerate(texts):
        for at in range(len(t) - length + 1):
            places[t[at:at + length]].append((i, at))
    drop = [bytearray(len(t)) for t in texts]
    for found in places.values():
        for i, at in found[1:] if keep_first else found if len(found) > 1 else []:
            drop[i][at:at + length] = b"\1" * length
    return [bytes(c for c, d in zip(t, gone) if not d) for t, gone in zip(texts, drop)]


def test_matches_are_earlier_and_later_equal_strings():
    data = np.random.default_rng(0).integers(0, 2, 700).astype(np.uint8)
    starts = np.arange(0, 690)
    earlier, later = matches(data, starts, 10)
    strings = [data[i:i + 10].tobytes() for i in starts]
    assert earlier.tolist() == [s in strings[:i] for i, s in enumerate(strings)]
    assert later.tolist() == [s in strings[i + 1:] for i, s in enumerate(strings)]


def test_all_copies_go_from_documents(spark, tables, documents, empty):
    texts = [(d[1] or "").encode() for d in documents]
    want = sorted((d[0], len(t), len(t) - len(left), hashlib.sha256(left).hexdigest())
                  for d, t, left in zip(documents, texts, _left(texts, 200, False)))
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in document_repeats(spark, tables).collect()) == want
    assert document_repeats(spark, empty).collect() == []


@pytest.mark.parametrize("crowded", [2048, 2])
def test_the_first_copy_stays(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "ANCHOR_PASSAGES", crowded)
    rng = random.Random(9)
    phrases = ["".join(rng.choice("abcdefgh ") for _ in range(70)) for _ in range(6)]
    texts = ["".join(rng.choice(phrases)[rng.randint(0, 9):] for _ in range(rng.randint(0, 6))) for _ in range(30)] + ["a" * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    by_name = [r.doc_id for r in docs.orderBy(F.xxhash64("doc_id", "text")).collect()]
    for keep_first in (True, False):
        left = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs, length=40, keep_first=keep_first).collect()}
        assert [left[i] for i in by_name] == _left([texts[i].encode() for i in by_name], 40, keep_first)


def test_pieces_of_a_crowded_anchor_are_few_and_equal_windows_share_one():
    rng = random.Random(4)
    text = bytes(rng.randrange(97, 123) for _ in range(2000))
    first, windows, _ = max(zip(*next(repeats.passages(text))), key=lambda p: p[1])
    whole = text[first:first + windows + 199]
    texts = [whole, whole[3:], whole[:-5]]  # the last two have fewer of the same windows
    batch = pa.record_batch([[0, 1, 2], [0, 3, 0], [len(t) - 199 for t in texts], [True] * 3, pa.array(texts, pa.binary())],
                            names=["row", "first", "windows", "once", "bytes"])
    pieces = [p for b in repeats._split(200, 36)(iter([batch])) for p in b.to_pylist()]
    assert len(pieces) <= 3 * (windows // 36 + 2) < windows
    anchors = [{p["first"] + i: p["anchor"] for p in pieces if p["row"] == row for i in range(p["windows"])} for row in range(3)]
    assert sorted(anchors[0]) == list(range(windows))
    assert anchors[1] == {k: v for k, v in anchors[0].items() if k >= 3}
    assert anchors[2] == {k: v for k, v in anchors[0].items() if k < windows - 5}
