import corpus_pipeline
from reelcat.llm.common import read_table, stored
from reelcat.llm.simhash import near_duplicates


def _ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_filtering_stages_keep_one_document_of_each_text(spark, tables, documents):
    docs = read_table(spark, tables, "documents")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:3]:
        before = docs
        docs = stored(stage(spark, docs, tables), "stage")
        assert docs.columns == columns, name
        kept.append(_ids(docs))
    lettered = [d for d in documents if d[1] and any(c.isalpha() for c in d[1])]
    texts = {d[0]: d[1] for d in lettered}
    assert kept[0] == sorted(d[0] for d in lettered)
    first = {}
    for doc_id in sorted(texts):
        first.setdefault(" ".join(texts[doc_id].split()), doc_id)
    assert kept[1] == sorted(first.values())
    groups = {r.component_id for r in near_duplicates(before).collect()}
    assert kept[2] == sorted(groups) and len(groups) < len(first)
    assert {(r.doc_id, r.text) for r in docs.collect()} <= set(texts.items())


def test_stages_run_in_order_down_to_packed_sequences(spark, tables, documents, empty):
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "language identification", "exact deduplication", "near-duplicate removal", "source mixing", "sequence packing"]
    packed = corpus_pipeline.run(spark, tables).collect()
    pieces = {}
    for r in packed:
        pieces[r.doc_id, r.piece] = pieces.get((r.doc_id, r.piece), 0) + 1
        assert r.offset + r.length <= 2048
    assert packed and max(pieces.values()) <= 3
    assert {doc_id for doc_id, _ in pieces} <= {d[0] for d in documents if d[1] and d[1].strip()}
    assert corpus_pipeline.run(spark, empty).collect() == []
