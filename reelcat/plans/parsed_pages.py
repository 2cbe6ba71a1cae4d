"""Parsed pages, kept between jobs so that each fetched page is parsed once.

Under the shared checkpoint folder, every page table has a folder of parsed
rows and a list of the input files they come from.  A job parses only the files
that are not listed yet.  Rows count only while their file is still there
unchanged, so the result is always that of parsing the whole table anew.

Each update writes folders of its own, rows first and then the list.  An update
that was cut short is thus not listed and its files are parsed again; the same
row may then be stored twice, which picking one fetch per page evens out.
"""

from __future__ import annotations

import inspect
import uuid
import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.operators.lookup import lookup_side
from reelcat.plans import sinks
from reelcat.session import shared_dir
from reelcat.sources import html_fields

CHANGED = "_metadata.file_modification_time"


def file_version() -> Column:
    """Names an input file as it is now."""
    return F.xxhash64("_metadata.file_path", CHANGED, "_metadata.file_size")


def parsed_fetches(spark: SparkSession, table: str, parse: Callable[[DataFrame, Column], DataFrame], schema: str,
                   part: str = "all", rows: Column | None = None) -> DataFrame:
    """The rows that ``parse`` makes of the page table at path ``table``, parsing new files only.

    ``parse(pages, file)`` returns rows of ``schema``, whose column ``file``
    holds the given expression.  ``rows`` restricts what is parsed; ``part``
    names that restriction, and each part is kept on its own.
    """
    # Another table, or a changed parser, has a store of its own.
    key = zlib.crc32((table + inspect.getsource(html_fields)).encode())
    store = shared_dir(spark, f"parsed_pages/{key:08x}-{part}")
    for name, columns in (("rows", schema), ("files", "file long")):
        spark.createDataFrame([], columns).write.mode("ignore").parquet(f"{store}/{name}/update=none")
    pages = spark.read.parquet(table)
    files = pages.select(file_version().alias("file"), F.col(CHANGED).alias("changed")).distinct()
    listed = spark.read.schema("file long").parquet(f"{store}/files").select("file")
    update = f"update={uuid.uuid4().hex}"
    new = sinks.stored(spark, files.join(listed, "file", "left_anti"), f"{store}/new_files/{update}")
    oldest = new.agg(F.min("changed")).first()[0]
    if oldest is not None:
        # The time reaches the scan, which skips files last changed before it; the join leaves out listed files among the rest.
        fresh = (pages.where(F.col(CHANGED) >= F.lit(oldest)).withColumn("file", file_version())
                 .join(lookup_side(new.select("file")), "file", "left_semi"))
        sinks.write_table(parse(fresh if rows is None else fresh.where(rows), F.col("file")), f"{store}/rows/{update}")
        sinks.write_table(new.select("file"), f"{store}/files/{update}")
    return spark.read.schema(schema).parquet(f"{store}/rows").drop("update").join(files, "file", "left_semi")
