"""Give clips rejected for an unknown date or opponent a second try.

The catalogs take a clip's date from the first fetch of its page and a condensed
game's opponent from the home team's channel.  Both rules lose clips whose date
can be told otherwise: the first fetch showed a relative time ("3 hours ago") or
nothing, or the visiting team uploaded the clip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat import profile as P
from reelcat.functions import expressions as X
from reelcat.operators.lookup import lookup_side
from reelcat.operators.validate import Requested, label_rejects
from reelcat.params import RunParams
from reelcat.plans.catalog import CATALOG_COLUMNS, Inputs, crawl_stages, fill_condensed_opponents, standard_params

RECOVERABLE = ("date_unknown", "away_unknown")


def page_days(fetches: DataFrame) -> DataFrame:
    """``(url, page_day)`` from all fetches of each clip page.

    The earliest readable calendar date counts; without one, the earliest
    relative time, taken back from the moment of its fetch.
    """
    def earliest(day: Column) -> Column:
        return F.min(F.when(day.isNotNull(), F.struct("fetched_at", day.alias("day"))))

    days = fetches.groupBy("url").agg(earliest(X.date_from_text("date_text")).alias("shown"),
                                      earliest(X.relative_day("date_text", "fetched_at")).alias("relative"))
    return days.select("url", F.coalesce("shown.day", "relative.day").alias("page_day"))


def games_of_visitors(feed: DataFrame) -> DataFrame:
    """The first feed game of each visiting team and date: (visitor, clip_date, game)."""
    return feed.groupBy(F.col("away_team_name").alias("visitor"), "clip_date").agg(
        F.min_by(F.struct("home_team_name", "away_team_name"), "feed_order").alias("game"))


def recover(labelled: DataFrame, fetches: DataFrame, feed: DataFrame, channels: DataFrame,
            params: dict[str, RunParams]) -> DataFrame:
    """Clips of ``labelled`` that pass every rule on a second try, with the code they first failed by.

    ``labelled`` holds validated clips, ``fetches`` the date text of every fetch
    of the clip pages.  Only clips with a code in ``RECOVERABLE`` are tried.
    """
    failed = (labelled.where(F.col("reject_code").isin(*RECOVERABLE))
              .withColumnRenamed("reject_code", "first_code").drop("reject_message"))
    day = F.coalesce("clip_date", "page_day")
    dated = failed.join(page_days(fetches), "url", "left").withColumn("clip_date", day).drop("page_day").withColumns(
        {"year": F.year("clip_date"), "month": F.month("clip_date"), "day": F.dayofmonth("clip_date")})
    filled = fill_condensed_opponents(dated, feed)
    visitors = lookup_side(games_of_visitors(feed)).withColumnRenamed("clip_date", "game_date")
    away = F.col("away_team_name")
    by_visitor = ((F.col("run_type") == P.CONDENSED_GAME) & (away.isNull() | (away == P.UNKNOWN_TEAM))
                  & (F.col("visitor") == F.col("home_team_name")) & (F.col("game_date") == F.col("clip_date")))
    teams = {side: F.when(F.col("game").isNotNull(), F.col(f"game.{side}")).otherwise(F.col(side))
             for side in ("home_team_name", "away_team_name")}
    tried = filled.join(visitors, by_visitor, "left").withColumns(teams).select(*filled.columns)
    return label_rejects(tried, channels, Requested(params)).where(F.col("reject_code").isNull()).select(
        *CATALOG_COLUMNS, F.col("first_code").alias("reject_code"))


def recovered_clips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clips that both catalogs reject, won back by later fetches, relative times and visitors' uploads."""
    inputs, params = Inputs(spark, tables_dir), standard_params()
    labelled = crawl_stages(inputs, params).labelled
    return recover(labelled, inputs.detail_fetches(), inputs.feed(), inputs.channels(), params)
