import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from reelcat.llm import language
from reelcat.llm.common import read_table, stored
from reelcat.llm.language import document_languages, drop_unknown_languages, identify_languages


def test_held_out_documents_get_their_language(spark, sf001):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    rows = [r for r in document_languages(spark, sf001).collect() if r.held_out]
    assert len(rows) > 100
    assert sum(r.lang_pred == langs[r.doc_id] for r in rows) >= 0.97 * len(rows)
    assert sum(r.accepted for r in rows) >= 0.99 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_documents(spark, tables, documents, empty):
    rows = document_languages(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(d[0] for d in documents)
    silent = {d[0] for d in documents if not any(c.isalpha() for c in d[1] or "")}
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == silent
    assert {r.lang_pred for r in rows} == {"en", "und"}
    assert document_languages(spark, empty).collect() == []
    docs = read_table(spark, tables, "documents")
    kept = drop_unknown_languages(docs)
    assert kept.columns == docs.columns and not silent & {r.doc_id for r in kept.collect()}


def test_text_that_no_language_expects_is_rejected(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang")
    noise = spark.createDataFrame([(-1, "zqxj wvkq xxzq jjqk " * 30, None), (-2, "Привет мир " * 30, None)], docs.schema)
    kept = {r.doc_id for r in drop_unknown_languages(docs.unionByName(noise)).select("doc_id").collect()}
    assert not kept & {-1, -2} and len(kept) >= 0.99 * docs.count()


def test_counts_do_not_depend_on_batches(monkeypatch):
    rng = random.Random(4)
    texts = ["".join(rng.choice("abc de") for _ in range(rng.randint(0, 300))) for _ in range(200)]
    table = pa.table({"text": texts, "lang": [f"l{i % 3}" for i in range(200)]})

    def counts(rows, chars):
        monkeypatch.setattr(language, "CHARS_AT_ONCE", chars)
        total = Counter()
        for batch in language._count(iter(table.to_batches(max_chunksize=rows))):
            for lang, string, n in zip(*(c.to_pylist() for c in batch.columns)):
                total[lang, string] += n
        return total

    want = Counter((lang, s) for text, lang in zip(texts, table["lang"].to_pylist())
                   for part in language.packed_strings(text) for s in part.tolist())
    assert counts(200, 1 << 20) == counts(7, 500) == counts(200, 100) == want


def _prose(rng, letters, words, n):
    """Made-up words of the given letters."""
    known = ["".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(words)]
    return lambda: " ".join(rng.choice(known) for _ in range(n))


def test_rare_languages_and_very_long_texts_are_kept(spark, sf001):
    rng = random.Random(3)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang")
    # A language with few labelled texts and many letters, none of them in the part that limits are set on.
    ids = [i for i in range(10**9, 10**9 + 200) if crc32(str(i).encode()) % 5 > 1][:12]
    letters = "".join(map(chr, range(0x13A0, 0x13F0)))
    rare = [(i, " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(3000)), "rare") for i in ids]
    # One text in twenty of a common language is in a less usual style; the last one is very long.
    plain, odd = _prose(rng, "αβγδε", 30, 100), _prose(rng, "αβγδεζηθικλμνξοπρστυφχψω", 3000, 100)
    common = [(2 * 10**9 + i, plain() if i % 20 else odd(), "common") for i in range(1500)]
    long = [(3 * 10**9, " ".join(odd() for _ in range(2000)), None)]
    kept = {r.doc_id for r in drop_unknown_languages(docs.unionByName(
        spark.createDataFrame(rare + common + long, docs.schema))).select("doc_id").collect()}
    assert set(ids) <= kept
    assert 3 * 10**9 in kept


def test_every_text_counts_in_calibration(spark):
    """Made-up texts: one in a hundred is in another style, so 25 of 2,500 must raise the limit."""
    rng = random.Random(5)
    plain, odd = _prose(rng, "abcde", 30, 40), _prose(rng, "fghijklm", 500, 40)
    models = language.train(spark.createDataFrame([(plain(), "l") for _ in range(50)], "text string, lang string"))
    texts = [(plain() if i % 100 else odd(), "l") for i in range(2500)]
    docs = stored(spark.createDataFrame(texts * 2, "text string, lang string"), "texts")
    language.calibrate(models, docs)
    own = [(r.entropy[0], r.n) for r in models.measure(docs.select("lang", "text").distinct()).collect()]
    usual, usual_n = np.median([e for e, _ in own]), np.median([n for _, n in own])
    ranked = sorted(e - usual for e, n in own if n >= usual_n)
    assert models.limit[0] == pytest.approx(usual + 2 * ranked[int(np.ceil(0.9995 * len(ranked))) - 1])
    ranked = sorted((e - usual) * n ** 0.5 for e, n in own)
    assert models.spread[0] == pytest.approx(2 * max(ranked[int(np.ceil(0.9995 * len(ranked))) - 1], 10))


def test_models_too_large_for_memory_give_the_same_result(spark, sf001, monkeypatch):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(300)
    docs = stored(docs, "documents")
    found = lambda: {r.doc_id: r for r in identify_languages(docs).collect()}
    whole = found()
    monkeypatch.setattr(language, "HELD_VALUES", 4_000)
    parts = found()
    assert parts.keys() == whole.keys()
    for i, row in whole.items():
        assert (parts[i].lang_pred, parts[i].accepted) == (row.lang_pred, row.accepted)
        assert abs(parts[i].score - row.score) < 1e-3
