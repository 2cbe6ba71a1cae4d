import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelcat.llm.manifest import document_manifest, leaf_hash, manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, more=0):
    doc_id, text, lang, source, n_chars = row[:5]
    fields = [doc_id, source, lang, None if n_chars is None else n_chars + more, text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields])


def tree(level):
    """The hash at the top, and each node's siblings with their side, level by level."""
    paths, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for i, path in enumerate(paths):
            if at[i] ^ 1 < len(level):
                path.append((at[i] % 2 == 1, level[at[i] ^ 1]))
            else:
                path.append((False, ""))
            at[i] //= 2
        level = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], paths


def plain_manifest(rows, changed):
    runs = defaultdict(list)
    for row in rows:
        runs[row[2]].append(row)
    order = sorted(runs, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in order:
        runs[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    trees = {lang: tree([leaf(r) for r in runs[lang]]) for lang in order}
    root, above = tree([trees[lang][0] for lang in order])
    for lang, rest in zip(order, above):
        for row, path in zip(runs[lang], trees[lang][1]):
            folded = leaf(row, 1) if changed(row[0]) else leaf(row)
            for on_left, sibling in path + rest:
                folded = digest(sibling, folded) if on_left else digest(folded, sibling)
            yield row[0], leaf(row), trees[lang][0], root, digest(*[s for _, s in path + rest]), folded, folded == root


def seventh(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 0


@pytest.mark.parametrize("span", [1, 3, 10])
def test_manifest_equals_one_built_row_by_row(spark, span):
    rows = [(i * 3 - 20, f"text {i}" if i % 9 else None, lang, "s" if i % 4 else None, i if i % 5 else None)
            for lang, n in ((None, 37), ("en", 64), ("é", 1), ("", 2), ("fr", 5)) for i in range(n)]
    rows += [(None, "no id", "en", None, 5), (None, "no id, other text", "en", None, 5), rows[50], rows[50]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumn("hash", F.lit(1)).withColumn("run", F.lit("x")).repartition(5)
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, leaf_hash(n_chars=F.col("n_chars") + 1))
    got = manifest(docs, tampered, span).collect()
    want = sorted(plain_manifest(rows, seventh), key=repr)
    assert sorted(map(tuple, got), key=repr) == want
    assert {r[6] for r in want} == {True, False}


def test_documents_have_a_manifest(spark, tables, documents, empty):
    got = document_manifest(spark, tables).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain_manifest(documents, seventh), key=repr)
    assert document_manifest(spark, empty).collect() == []


def test_one_document_is_its_own_root(spark):
    docs = spark.createDataFrame([(7, "t", "en", "s", 1)], "doc_id long, text string, lang string, source string, n_chars long")
    (row,) = manifest(docs, F.lit(None).cast("string")).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest() and row.verified
