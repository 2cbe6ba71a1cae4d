import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, shard int, digest string, row long, bucket string"


def made_up_documents() -> list[tuple]:
    """Documents with nulls, blanks, a very long text, copies, near copies and repeated rows."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeimnorstuéß") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [None, "", "  \n", "x", "12 34", prose(3), prose(30_000)] + [prose(rng.randint(5, 400)) for _ in range(40)]
    copied = prose(120)
    texts += [copied] * 15 + [copied.replace(" ", " \n"), copied + " ending", "Opening " + copied, copied.upper()]
    shared = prose(60)
    texts += [f"{prose(20)} {shared} {prose(20)}" for _ in range(6)]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, None, 1, "d", i, "b") for i, t in enumerate(texts)]
    return rows + [rows[8], rows[50]]


@pytest.fixture(scope="session")
def documents():
    return made_up_documents()


def _folder(spark, base, rows):
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{base}/documents.parquet")
    return str(base)


@pytest.fixture(scope="session")
def tables(spark, tmp_path_factory, documents):
    return _folder(spark, tmp_path_factory.mktemp("tables"), documents)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return _folder(spark, tmp_path_factory.mktemp("empty"), [])
