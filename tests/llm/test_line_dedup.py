import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from reelcat.llm.line_dedup import LineIndex, document_lines, drop_common_lines, keyed_lines

WHITE_SPACE = " \t\n\x0b\x0c\r"
LOWER = {i: i + 32 for i in range(65, 91)}


def without_common_lines(rows, least_docs=3):
    """Row by row: (doc_id, lines, lines dropped, what stays)."""
    def key(line):
        return line.strip(WHITE_SPACE).translate(LOWER)

    def age(doc_id):
        return float("-inf") if doc_id is None else doc_id

    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(age(doc_id))
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < least_docs or age(doc_id) == max(holders[key(x)])]
        yield doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)


def shared_lines():
    """Lines in two, three and many documents, in other case and spacing, short ones, and odd rows."""
    common, rare = "This line is in every document", "ÉCLAIR is in only two documents"
    rows = [(i, f"Line {i} is in document {i} alone\n  {common if i % 3 else common.upper()}\t\nshort\n\n{common}") for i in range(40)]
    rows += [(50, rare), (51, rare.replace("É", "é")), (52, rare + "\r"), (None, common), (None, f"{common}\nno id, more text here"),
             (60, None), (61, ""), (62, "\n\n"), (7, common), (7, common), (-4, f"{common}\n" * 3)]
    return rows + [(70 + i, "\n".join(f"Line {n} of a long list of lines" for n in range(i, 3000))) for i in range(4)]


def test_common_lines_stay_in_the_newest_document_only(spark):
    rows = shared_lines()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_lines", F.lit("x")).repartition(3)
    want = sorted(without_common_lines(rows), key=repr)
    for batches in (1, 8):
        got = drop_common_lines(docs, batches=batches).collect()
        assert sorted(map(tuple, got), key=repr) == want
    got = drop_common_lines(docs, least_docs=2).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(without_common_lines(rows, 2), key=repr)


def test_runs_are_merged_and_settled_keys_stay_out_of_later_ones(spark):
    index = LineIndex()
    for newest in range(50, 0, -5):  # ten batches of five documents
        docs = spark.createDataFrame([(newest - i, f"This line is in every document\nand document {newest - i} has this one")
                                      for i in range(5)], "doc_id long, text string")
        index.add(keyed_lines(docs, 20))
    assert [len(level) for level in index.levels] == [2, 2]
    sizes = sorted(run.count() for level in index.levels for run in level)
    assert sizes == [5, 5, 20, 21]  # the shared line is in the first batch's run alone
    (row,) = index.common().collect()
    assert row.last_doc == 50


def test_documents_lose_common_lines(spark, tables, documents, empty):
    want = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in without_common_lines(documents)]
    assert sorted(map(tuple, document_lines(spark, tables).collect()), key=repr) == sorted(want, key=repr)
    assert document_lines(spark, empty).collect() == []
