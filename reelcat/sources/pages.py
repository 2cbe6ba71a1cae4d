"""Fetched search and clip pages as tables of extracted fields.

The HTML bodies are the bulk of the input, so they are parsed where they are
read: ``mapInArrow`` runs :mod:`reelcat.sources.html_fields` over Arrow
batches, and only the extracted strings continue.  Repeated fetches of a page
are resolved *after* parsing, with ``min_by`` aggregates over the small
extracted rows, so the bodies are never shuffled.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.functions.expressions import ascii_int

CARD_TYPE = "struct<title:string,href:string,length_text:string,channel_href:string>"
SEARCH_FETCH_SCHEMA = (
    "crawl_id string, run_type string, page_no int, fetched_at timestamp, body_hash bigint, file bigint, "
    f"current_text string, last_text string, cards array<{CARD_TYPE}>"
)
DETAIL_FETCH_SCHEMA = "url string, fetched_at timestamp, body_hash bigint, file bigint, date_text string"
#: Pages whose bodies and extracted strings a task holds as Python values at a time, however large Spark's batches are.
PAGES_AT_ONCE = 64
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes of pages that Spark hands to a parsing worker at a time.
BATCH_BYTES = 4 << 20


def limit_batches(spark) -> None:
    """Limit Arrow batches of this session by bytes, unless it has such a limit already.

    Spark alone counts rows only, and ten thousand pages may take any amount of memory.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, str(BATCH_BYTES))


def ship_package(spark) -> None:
    """Make this package importable by the Python workers of a local session.

    On a cluster the package is shipped at submit time
    (``spark-submit --py-files reelcat.zip``), so executors never depend on a
    file of the driver machine; only a local session is given a zip here.
    """
    sc = spark.sparkContext
    if getattr(sc, "_reelcat_shipped", False) or not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    fd, archive = tempfile.mkstemp(prefix="reelcat-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    sc._reelcat_shipped = True


def _slices(batches):
    """The rows of ``batches`` in batches of at most PAGES_AT_ONCE rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def _parse_search_batches(batches):
    import pyarrow as pa

    from reelcat.sources.html_fields import parse_search_page

    card_type = pa.struct([("title", pa.string()), ("href", pa.string()),
                           ("length_text", pa.string()), ("channel_href", pa.string())])
    for batch in _slices(batches):
        cards, current, last = [], [], []
        for html in batch.column("html").to_pylist():
            found, cur, lst = parse_search_page(html) if html is not None else ([], None, None)
            cards.append([{"title": t, "href": h, "length_text": n, "channel_href": c}
                          for t, h, n, c in found])
            current.append(cur)
            last.append(lst)
        yield pa.RecordBatch.from_arrays(
            [batch.column("crawl_id"), batch.column("run_type"), batch.column("page_no"),
             batch.column("fetched_at"), batch.column("body_hash"), batch.column("file"),
             pa.array(current, pa.string()), pa.array(last, pa.string()),
             pa.array(cards, pa.list_(card_type))],
            names=["crawl_id", "run_type", "page_no", "fetched_at", "body_hash", "file",
                   "current_text", "last_text", "cards"],
        )


def _parse_detail_batches(batches):
    import pyarrow as pa

    from reelcat.sources.html_fields import parse_detail_date

    for batch in _slices(batches):
        dates = [parse_detail_date(h) if h is not None else None
                 for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("url"), batch.column("fetched_at"), batch.column("body_hash"), batch.column("file"),
             pa.array(dates, pa.string())],
            names=["url", "fetched_at", "body_hash", "file", "date_text"],
        )


def spread_for_python(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` spread over all cores when its scan has fewer splits than cores.

    The Python parse is the costly step, so a small input read as one or two
    splits would leave most cores idle.  Large inputs already have many more
    splits than cores; they are left as read, so their bodies never shuffle.
    Rows are spread by a hash of ``keys``, which is deterministic, so a
    retried task gets the same rows without sorting the bodies first (as
    round-robin spreading would).
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as read.
        return df
    if splits >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)


def _file_or_none(file: Column | None) -> Column:
    return (F.lit(None).cast("bigint") if file is None else file).alias("file")


def search_page_fetches(search_pages: DataFrame, file: Column | None = None) -> DataFrame:
    """One row per fetch with a body: pager texts, the cards in page order, and ``file`` as given."""
    ship_package(search_pages.sparkSession)
    limit_batches(search_pages.sparkSession)
    bodies = (search_pages.where(F.col("html").isNotNull())
              .select("crawl_id", "run_type", "page_no", "fetched_at",
                      F.xxhash64("html").alias("body_hash"), _file_or_none(file), "html"))
    spread = spread_for_python(bodies, "crawl_id", "page_no", "fetched_at")
    return spread.mapInArrow(_parse_search_batches, SEARCH_FETCH_SCHEMA)


def search_page_facts(search_pages: DataFrame) -> DataFrame:
    """Parse ``search_pages``; one row per page, as :func:`first_page_fetches` gives."""
    return first_page_fetches(search_page_fetches(search_pages))


def first_page_fetches(fetches: DataFrame) -> DataFrame:
    """One row per ``(crawl_id, page_no)``: the earliest fetch with a body.

    Columns: crawl_id, run_type, page_no, fetched_at, current_page, last_page,
    cards (array of the four raw card strings, in document order).
    """
    first = (fetches.groupBy("crawl_id", "page_no")
             .agg(F.min_by(F.struct("run_type", "fetched_at", "current_text", "last_text", "cards"),
                           F.struct("fetched_at", "body_hash")).alias("f")))
    return first.select(
        "crawl_id", F.col("f.run_type").alias("run_type"), "page_no",
        F.col("f.fetched_at").alias("fetched_at"),
        ascii_int("f.current_text").alias("current_page"),
        ascii_int("f.last_text").alias("last_page"),
        F.col("f.cards").alias("cards"),
    )


def cards_of(facts: DataFrame) -> DataFrame:
    """Explode page facts into one row per card with its 0-based position."""
    return facts.select(
        "crawl_id", "run_type", "page_no", "fetched_at",
        F.posexplode("cards").alias("pos", "card"),
    ).select("crawl_id", "run_type", "page_no", "pos", "card.title", "card.href",
             "card.length_text", "card.channel_href", "fetched_at")


def extract_cards(search_pages: DataFrame) -> DataFrame:
    """One row per result card of each fetched search page, in page order."""
    return cards_of(search_page_facts(search_pages)).drop("fetched_at")


def extract_paging(search_pages: DataFrame) -> DataFrame:
    """Current and last page number of each fetched search page (NULL if unreadable)."""
    return search_page_facts(search_pages).select(
        "crawl_id", "run_type", "page_no", "current_page", "last_page")


def detail_fetches(detail_pages: DataFrame, file: Column | None = None) -> DataFrame:
    """One row per fetched clip page with a body: its date text, and ``file`` as given."""
    ship_package(detail_pages.sparkSession)
    limit_batches(detail_pages.sparkSession)
    bodies = (detail_pages.where(F.col("html").isNotNull())
              .select("url", "fetched_at", F.xxhash64("html").alias("body_hash"), _file_or_none(file), "html"))
    return spread_for_python(bodies, "url", "fetched_at").mapInArrow(_parse_detail_batches, DETAIL_FETCH_SCHEMA)


def extract_detail_dates(detail_pages: DataFrame) -> DataFrame:
    """Parse ``detail_pages``; one row per clip page, as :func:`first_detail_fetches` gives."""
    return first_detail_fetches(detail_fetches(detail_pages))


def first_detail_fetches(fetches: DataFrame) -> DataFrame:
    """The date text of each clip page, from its earliest fetch with a body."""
    first = (fetches.groupBy("url")
             .agg(F.min_by(F.struct("fetched_at", "date_text"),
                           F.struct("fetched_at", "body_hash")).alias("f")))
    return first.select("url", F.col("f.fetched_at").alias("fetched_at"),
                        F.col("f.date_text").alias("date_text"))
