"""Exact medians per key, without sorting or gathering a whole key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcat.operators.lookup import lookup_side

#: A sketch places a rank within 1 / ACCURACY of the rows; the middle is looked for in five times that.
ACCURACY = 10_000
MARGIN = 5 / ACCURACY


def medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, median)`` of a numeric column; for an even number of rows, the mean of the middle two.

    A sketch brackets the middle of each key.  Rows below the bracket are only
    counted, and just the values inside it (about a thousandth) are put in
    order.  ``rows`` is read several times, so pass a stored table.  Null values
    do not count, and a key without any other has no median.
    """
    known = rows.where(F.col(value).isNotNull()).select(key, value)
    brackets = known.groupBy(key).agg(
        F.count("*").alias("n"), F.percentile_approx(value, [0.5 - MARGIN, 0.5 + MARGIN], ACCURACY).alias("near"))
    placed = known.join(lookup_side(brackets), key)
    low, high = F.col("near")[0], F.col("near")[1]
    before = placed.groupBy(key, "n").agg(F.count_if(F.col(value) < low).alias("before"))
    running = Window.partitionBy(key).orderBy(value)
    inside = (placed.where(F.col(value).between(low, high)).groupBy(key, value).agg(F.count("*").alias("times"))
              .join(before, key).withColumn("last", F.col("before") + F.sum("times").over(running)))

    def at(rank):  # the value, on the row that covers this rank
        return F.sum(F.when((F.col("last") >= rank) & (F.col("last") - F.col("times") < rank), F.col(value)))

    n = F.col("n")
    return inside.groupBy(key).agg(((at(F.floor((n + 1) / 2)) + at(F.floor(n / 2) + 1)) / 2).alias("median"))
