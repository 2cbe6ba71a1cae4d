"""Workers that parse pages get them in batches of limited size, however large the pages are."""

import pyarrow as pa
from pyspark.sql import functions as F

from reelcat.sources import pages


def test_batches_of_large_pages_are_limited_by_bytes(spark):
    def batch_bytes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], names=["size"])

    # Made-up pages of 100 kB each.
    large = spark.range(0, 200, 1, 1).select(
        F.col("id").cast("string").alias("url"), F.lit(None).cast("timestamp").alias("fetched_at"),
        F.repeat(F.lit("<p>page</p>"), 9_100).alias("html"))
    assert pages.detail_fetches(large).count() == 200
    largest = large.mapInArrow(batch_bytes, "size long").agg(F.max("size")).first()[0]
    assert largest <= 2 * pages.BATCH_BYTES
