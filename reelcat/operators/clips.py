"""Clip-level steps: deduplication, dates, the full-game feed and opponents.

Every "first row per key" here is a ``min_by`` aggregate, which Spark combines
map-side before the shuffle, so a key listed many times costs one row per
task, not one group gathered in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat import profile as P
from reelcat.functions import expressions as X

CLIP_FIELDS = ["clip_id", "clip_type", "url", "length", "channel_path", "home_team_name",
               "away_team_name"]


def dedupe_clips(clips: DataFrame) -> DataFrame:
    """One clip per ``(crawl_id, url)``: the one with the smallest ``(page_no, pos)``."""
    others = [c for c in clips.columns if c not in ("crawl_id", "url")]
    first = (clips.groupBy("crawl_id", "url")
             .agg(F.min_by(F.struct(*others), F.struct("page_no", "pos")).alias("c")))
    return first.select("crawl_id", "url", *[F.col(f"c.{c}").alias(c) for c in others]) \
        .select(*clips.columns)


def duplicate_listings(clips: DataFrame) -> DataFrame:
    """Clips dropped by :func:`dedupe_clips`, with the position of the one kept."""
    first = (clips.groupBy("crawl_id", "url")
             .agg(F.min(F.struct("page_no", "pos")).alias("first")))
    return (clips.join(first, ["crawl_id", "url"])
            .where((F.col("page_no") != F.col("first.page_no")) | (F.col("pos") != F.col("first.pos")))
            .select("crawl_id", "page_no", "pos", "url",
                    F.col("first.page_no").alias("first_page"), F.col("first.pos").alias("first_pos")))


def parse_dates(detail_dates: DataFrame) -> DataFrame:
    """Calendar date and parts of each clip page's date text (all NULL if unreadable)."""
    d = X.date_from_text("date_text")
    dated = detail_dates.select("url", d.alias("clip_date"))
    return dated.select("url", "clip_date",
                        F.year("clip_date").alias("year"), F.month("clip_date").alias("month"),
                        F.dayofmonth("clip_date").alias("day"))


def undated_clips(detail_dates: DataFrame) -> DataFrame:
    """Clip pages whose date text does not parse."""
    return (detail_dates.where(X.date_from_text("date_text").isNull())
            .select("url", "date_text"))


def attach_dates(clips: DataFrame, dates: DataFrame) -> DataFrame:
    """Clips paired with their page's date; clips without a page drop out."""
    return clips.join(dates.select("url", "clip_date", "year", "month", "day"), "url", "inner")


def read_feed_rows(game_feed: DataFrame) -> DataFrame:
    """Typed feed rows plus a ``drop_reason`` for rows unusable for lookups."""
    cols = ["clip_id", "clip_type", "url", "length", "channel_path", "home_team_name",
            "away_team_name", "year", "month", "day"]
    header = F.lit(True)
    for c in cols:
        header = header & F.coalesce(F.col(c) == F.lit(c), F.lit(False))
    digits = r"\A[0-9]+\z"
    y = F.when(F.col("year").rlike(digits), F.col("year").try_cast("int"))
    m = F.when(F.col("month").rlike(digits), F.col("month").try_cast("int"))
    d = F.when(F.col("day").rlike(digits), F.col("day").try_cast("int"))
    clip_date = X.date_from_parts(y, m, d)
    length = F.when(F.col("length").rlike(r"\A[+-]?[0-9]+\z"), F.col("length").try_cast("bigint"))
    return game_feed.select(
        F.col("feed_line").alias("feed_order"), "clip_id", "clip_type", "url",
        length.alias("length"), "channel_path", "home_team_name", "away_team_name",
        clip_date.alias("clip_date"), y.alias("year"), m.alias("month"), d.alias("day"),
        F.when(header, F.lit("header")).when(clip_date.isNull(), F.lit("bad_date")).alias("drop_reason"),
    )


def read_feed(game_feed: DataFrame) -> DataFrame:
    """Feed rows with a valid date, typed, in file order (``feed_order``)."""
    return read_feed_rows(game_feed).where(F.col("drop_reason").isNull()).drop("drop_reason")


def feed_quarantine(game_feed: DataFrame) -> DataFrame:
    """Feed rows dropped by :func:`read_feed`, with the reason."""
    return (read_feed_rows(game_feed).where(F.col("drop_reason").isNotNull())
            .select(F.col("feed_order").alias("feed_line"), F.col("drop_reason").alias("reason")))


def first_opponents(feed: DataFrame) -> DataFrame:
    """``(home_team_name, clip_date, feed_away, feed_hit)``: away team of the first feed row per game.

    ``feed_hit`` is always true; after a left join it tells a feed row whose
    opponent is NULL apart from no feed row at all.
    """
    return (feed.groupBy("home_team_name", "clip_date")
            .agg(F.min_by("away_team_name", "feed_order").alias("feed_away"))
            .withColumn("feed_hit", F.lit(True)))


def opponent_from_feed() -> Column:
    """After joining :func:`first_opponents`: the feed's opponent, or the unknown team when none."""
    return F.when(F.col("feed_hit").isNull(), F.lit(P.UNKNOWN_TEAM)).otherwise(F.col("feed_away"))


def feed_conflicts(feed: DataFrame) -> DataFrame:
    """Home team and date pairs whose feed rows name more than one opponent."""
    return (feed.groupBy("home_team_name", "clip_date")
            .agg(F.count_distinct("away_team_name").alias("opponents"),
                 F.min_by("away_team_name", "feed_order").alias("first_opponent"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("opponents") >= 2))
