"""Whether archiving keeps up with new clips, from streams of landed cards and of archive files.

All that matters of either stream is a first time: when a clip was first
accepted, and since when a file lies in the temp or the output folder.  Earliest
times do not depend on the order in which rows arrive.  Each stream keeps them
as its state and appends those that a batch changed, so a repeated batch or a
restart adds nothing new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcat.functions.expressions import utc_day
from reelcat.operators import archive as A
from reelcat.plans.catalog import Inputs
from reelcat.session import new_run_dir
from reelcat.sources.tables import TABLE_SCHEMAS
from reelcat.streaming.incremental import BYTES_PER_TRIGGER, accepted_clips, landing_path, read_landed_stream, run_available


def _keep_first_times(first_times: DataFrame, schema: str, out_dir: str) -> DataFrame:
    """Run a stream of changed first times, and return all that it has written so far."""
    spark, sink = first_times.sparkSession, f"{out_dir}/first_times"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{sink}/batch_id=-1")

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    run_available(first_times.writeStream.outputMode("update").foreachBatch(write), f"{out_dir}/checkpoint")
    return spark.read.schema(schema).parquet(sink)


def clip_starts(spark: SparkSession, tables_dir: str, landing: str, out_dir: str, files_per_trigger: int | None) -> DataFrame:
    """url, video_file, accepted_at: since when each clip is accepted under each of its file names."""
    inputs = Inputs(spark, tables_dir)
    clips = accepted_clips(read_landed_stream(spark, landing, files_per_trigger), inputs)
    named = A.with_file_names(clips, A.league_name(inputs.channels()))
    return _keep_first_times(named.groupBy("url", "video_file").agg(F.min("landed_at").alias("accepted_at")),
                             "url string, video_file string, accepted_at timestamp", out_dir)


def file_starts(spark: SparkSession, landing: str, out_dir: str, files_per_trigger: int | None) -> DataFrame:
    """video_file, archived_at, published_at: since when a file is in either folder, and in the output folder."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["archive_files"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    there = reader.parquet(landing_path(landing)).where((F.col("size_bytes") > 0) & F.col("location").isin("tmp", "output"))
    published = F.when(F.col("location") == "output", F.col("modified_at"))
    return _keep_first_times(there.groupBy(F.col("file_name").alias("video_file")).agg(
        F.min("modified_at").alias("archived_at"), F.min(published).alias("published_at")),
        "video_file string, archived_at timestamp, published_at timestamp", out_dir)


def backlog_by_day(clips: DataFrame, files: DataFrame) -> DataFrame:
    """day, accepted, to_download, to_publish, for each day from the first to the last that brought a new clip."""
    first_files = files.groupBy("video_file").agg(F.min("archived_at").alias("archived_at"), F.min("published_at").alias("published_at"))
    per_clip = clips.join(first_files, "video_file", "left").groupBy("url").agg(
        *[utc_day(F.min(c)).alias(c) for c in ("accepted_at", "archived_at", "published_at")])

    def event(day: Column, *changes: int) -> Column:
        return F.struct(day.alias("day"), *[F.lit(n).alias(c) for n, c in zip(changes, ("accepted", "to_download", "to_publish"))])

    start = F.col("accepted_at")
    # A clip waits from its first day until the day its file is there, which may have been before.
    until = [F.when(F.col(c).isNotNull(), F.greatest(c, start)) for c in ("archived_at", "published_at")]
    events = per_clip.select(F.explode(F.array(event(start, 1, 1, 1), event(until[0], 0, -1, 0), event(until[1], 0, 0, -1))).alias("e"))
    per_day = events.select("e.*").where(F.col("day").isNotNull()).groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("accepted", "to_download", "to_publish")])
    span = per_clip.agg(F.min("accepted_at").alias("first"), F.max("accepted_at").alias("last")).where(F.col("first").isNotNull())
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day")  # one row per day
    return days.join(per_day, "day", "left").select(
        "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("accepted", "to_download", "to_publish")])


def run_archive_backlog(spark: SparkSession, tables_dir: str, cards: str, files: str, out_dir: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Take in the cards and files that landed since the last run, and report the backlog by day."""
    return backlog_by_day(clip_starts(spark, tables_dir, cards, f"{out_dir}/clips", files_per_trigger),
                          file_starts(spark, files, f"{out_dir}/files", files_per_trigger))


def archive_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: clips accepted so far, and how many wait for download or publication; a second run resumes the streams."""
    out = new_run_dir(spark, "archive_backlog")
    paths = [Inputs(spark, tables_dir).t.path(name) for name in ("landed_cards", "archive_files")]
    run_archive_backlog(spark, tables_dir, *paths, out)
    return run_archive_backlog(spark, tables_dir, *paths, out)
