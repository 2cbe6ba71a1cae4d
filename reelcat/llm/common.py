"""Reading, storing and numbering rows; shared by the operators of this package."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcat.session import new_run_dir
from reelcat.sources.pages import ship_package

#: ASCII white space and its complement, as regular expressions.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps start from the files, so a lost executor costs no earlier work,
    and all of them see the same rows.
    """
    ship_package(df.sparkSession)
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of the few rows that a plan made on the driver consists of."""
    return spark.createDataFrame(rows, schema)


def number_within(rows: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 without a gap, in no particular order.

    A key may hold any share of the rows.  Rows are therefore spread over cells
    by a hash of ``order``; each cell is numbered on its own and starts where
    the cells before it end.  ``rows`` must give the same rows whenever it is
    read (a stored table); no ``key`` may be null.
    """
    cells = max(1, isqrt(rows.count()) // 8)
    celled = rows.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    before = Window.partitionBy(key).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = celled.groupBy(key, "_cell").agg(F.count("*").alias("_n")).select(
        key, "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(key, "_cell").orderBy(*order))
    return (celled.withColumn("_place", place).join(starts, [key, "_cell"])
            .withColumn(name, F.col("_start") + F.col("_place") - 1)
            .drop("_cell", "_place", "_start"))


def keep_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``, once each; rows without a doc_id go."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
