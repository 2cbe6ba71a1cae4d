"""Replay past crawls as the daily runs they would have been.

A crawler set up with default arguments keeps only games of the last three days,
and its condensed-game runs know an opponent only from the full games that
earlier runs exported.  The replay applies both limits to every crawl, to tell
which games that routine archives and which it never gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat import profile as P
from reelcat.functions import expressions as X
from reelcat.operators import cards as C
from reelcat.operators import clips as K
from reelcat.operators.lookup import lookup_side
from reelcat.operators.paging import CRAWLS_BROADCAST_MAX
from reelcat.operators.validate import Requested, label_rejects
from reelcat.params import LOOKBACK_DAYS
from reelcat.plans import sinks
from reelcat.plans.catalog import CATALOG_COLUMNS, Inputs, kept_cards, standard_params
from reelcat.session import new_run_dir


class RecentDays(Requested):
    """Default arguments of each run type, with the window that ends on a row's own ``run_day``."""

    start = property(lambda self: F.date_sub("run_day", LOOKBACK_DAYS))
    end = property(lambda self: F.col("run_day"))


def run_starts(search_pages: DataFrame) -> DataFrame:
    """``(crawl_id, started_at)``: the first fetch of each crawl, failed ones included."""
    return search_pages.groupBy("crawl_id").agg(F.min("fetched_at").alias("started_at"))


def first_opponents_so_far(feed: DataFrame, starts: DataFrame) -> DataFrame:
    """The first full game of each home team and date, and when the run that exported it started.

    ``feed`` holds the feed files of all runs, with ``feed_order`` as the pair
    (crawl_id, line).  Files count in the order in which their runs started, so
    a later run sees this row or, if it started no later, none at all.
    """
    ordered = feed.withColumn("crawl_id", F.col("feed_order.crawl_id")).join(
        lookup_side(starts, CRAWLS_BROADCAST_MAX), "crawl_id")
    first = F.min_by(F.struct("away_team_name", "started_at"), F.struct("started_at", "feed_order"))
    return ordered.groupBy("home_team_name", "clip_date").agg(first.alias("first")).select(
        "home_team_name", "clip_date", F.col("first.away_team_name").alias("feed_away"),
        F.col("first.started_at").alias("feed_start"))


def replay_runs(clips: DataFrame, starts: DataFrame, channels: DataFrame, feeds_dir: str) -> DataFrame:
    """Clips that each run accepts, given its dated ``clips`` with ``started_at`` and ``run_day``.

    Full-game runs write one feed file each into the new folder ``feeds_dir``;
    condensed-game runs read those of runs that started before them.
    """
    asked = RecentDays(standard_params())

    def accepted(rows: DataFrame) -> DataFrame:
        return label_rejects(rows, channels, asked).where(F.col("reject_code").isNull())

    full = accepted(clips.where(F.col("run_type") == P.FULL_GAME))
    sinks.write_run_feeds(full.select(*CATALOG_COLUMNS, "page_no", "pos"), feeds_dir)
    feed = K.read_feed(sinks.read_run_feeds(clips.sparkSession, feeds_dir))
    condensed = clips.where((F.col("run_type") == P.CONDENSED_GAME) & F.col("clip_date").isNotNull()).join(
        lookup_side(first_opponents_so_far(feed, starts)), ["home_team_name", "clip_date"], "left")
    away = F.when(F.col("feed_start") < F.col("started_at"), F.col("feed_away")).otherwise(F.lit(P.UNKNOWN_TEAM))
    condensed = condensed.withColumn("away_team_name", away).select(*clips.columns)
    return full.select(*clips.columns).unionByName(accepted(condensed).select(*clips.columns))


def daily_runs_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clips that daily runs with default arguments would have archived, by the run that first took them.

    Every crawl is a run on the day of its first fetch.  One row per link, with
    the number of runs that accept it.
    """
    out = new_run_dir(spark, "daily_runs_replay")
    inputs = Inputs(spark, tables_dir).store_parsed(out)
    starts = sinks.stored(spark, run_starts(inputs.search_pages()), f"{out}/run_starts")
    records = C.build_clips(C.card_fields(kept_cards(inputs, None)), inputs.aliases(), inputs.channels())
    dated = K.attach_dates(K.dedupe_clips(records), inputs.dates()).join(
        lookup_side(starts, CRAWLS_BROADCAST_MAX), "crawl_id").withColumn("run_day", X.korea_day("started_at"))
    clips = sinks.stored(spark, dated, f"{out}/dated_clips")
    taken = replay_runs(clips, starts, inputs.channels(), f"{out}/run_feeds")
    kept = ["crawl_id", "started_at", "clip_type", "clip_date", "home_team_name", "away_team_name"]
    return (taken.groupBy("url").agg(F.count_distinct("crawl_id").alias("runs"),
                                     F.min_by(F.struct(*kept), F.struct("started_at", "crawl_id")).alias("first"))
            .select("url", "runs", "first.*"))
