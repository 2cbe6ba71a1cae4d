"""Writing result tables and feeds, and reading them back.

A run writes into its own folder (see :func:`reelcat.session.new_run_dir`), so
re-running never touches another run's files.  Reading a written table back
also cuts the lineage: later steps start from the stored rows instead of
recomputing the whole chain, and survive the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_FIELDS = ["clip_id", "clip_type", "url", "length", "channel_path", "home_team_name",
               "away_team_name", "year", "month", "day"]
FEED_SCHEMA = ", ".join(f"{c} string" for c in FEED_FIELDS)
JSON_FEED_SCHEMA = ("clip_id string, clip_type string, url string, length bigint, channel_path string, "
                    "home_team_name string, away_team_name string, year int, month int, day int")


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored(spark: SparkSession, df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back."""
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


FEED_ORDER = ["crawl_id", "page_no", "pos"]
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}


def _feed_text(catalog: DataFrame) -> DataFrame:
    return catalog.select(*FEED_ORDER, *[F.col(c).cast("string").alias(c) for c in FEED_FIELDS])


def write_feed(catalog: DataFrame, path: str) -> str:
    """Write the catalog as one CSV feed file with a header line, into the new folder ``path``.

    Rows are ordered by ``(crawl_id, page_no, pos)``; values are written as
    they are (no trimming), with embedded quotes doubled.  ``catalog`` must
    carry ``crawl_id``, ``page_no`` and ``pos``.  The one task that writes the
    file also sorts it, so the order does not depend on which executor held
    which rows; the sort spills to disk.  An existing folder is an error.
    """
    ordered = _feed_text(catalog).repartition(1).sortWithinPartitions(*FEED_ORDER).select(*FEED_FIELDS)
    ordered.write.options(**CSV_FORMAT, emptyValue='""', lineSep="\n").csv(path)
    return path


def write_run_feeds(catalog: DataFrame, path: str) -> str:
    """Write a feed file per crawl, each in a folder named for its crawl, under the new folder ``path``."""
    (_feed_text(catalog).repartition("crawl_id").sortWithinPartitions(*FEED_ORDER)
     .select("crawl_id", *FEED_FIELDS)
     .write.partitionBy("crawl_id").options(**CSV_FORMAT, emptyValue='""', lineSep="\n").csv(path))
    return path


def _csv_reader(spark: SparkSession):
    # No text stands for NULL, so a quoted empty value reads back as empty text.
    return spark.read.options(**CSV_FORMAT, multiLine=True, nullValue="\u0000", mode="PERMISSIVE")


def read_csv_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a feed of one or more CSV files as text columns bound by header name.

    ``feed_line`` orders the rows: file by file by name, then by line.  It is
    a pair, as each file is read whole by one task (``multiLine``) and only
    the order within a file follows ``monotonically_increasing_id``.  A
    repeated header line is kept as a row, for
    :func:`reelcat.operators.clips.read_feed` to drop.
    """
    raw = _csv_reader(spark).csv(path)
    cols = [F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in FEED_FIELDS]
    line = F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"))
    return raw.select(line.alias("feed_line"), *cols)


def read_run_feeds(spark: SparkSession, path: str) -> DataFrame:
    """All files of :func:`write_run_feeds` as one feed, in order of crawl, then line.

    ``feed_line`` is the pair (crawl_id, line).
    """
    raw = _csv_reader(spark).schema(f"{FEED_SCHEMA}, crawl_id string").csv(path)
    line = F.struct("crawl_id", F.monotonically_increasing_id().alias("line"))
    return raw.select(line.alias("feed_line"), *FEED_FIELDS)


def write_json_feed(catalog: DataFrame, path: str) -> str:
    """Write the catalog as JSON lines, one object per clip, Unicode kept."""
    (catalog.select(*[F.col(c) for c in FEED_FIELDS]).write.mode("overwrite")
     .option("ignoreNullFields", False).json(path))
    return path


def read_json_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(JSON_FEED_SCHEMA).json(path)
