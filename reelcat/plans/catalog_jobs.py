"""Catalog jobs: the two standing runs, their rejects, filters and feeds.

Jobs that must leave tables behind (catalog, rejects, quarantine, feed) write
them into a fresh run folder under the shared checkpoint folder and return
the stored rows read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelcat import profile as P
from reelcat.operators import archive as A
from reelcat.operators import clips as K
from reelcat.operators.validate import Requested, keep_passing
from reelcat.params import catalog_params
from reelcat.plans import sinks
from reelcat.plans.catalog import (CATALOG_COLUMNS, CatalogStages, Inputs, rejects_of,
                                   crawl_stages, shared_budget, standard_params, stages_from_cards)
from reelcat.session import new_run_dir

# DuckDB statements of the feed jobs, over the input tables as views; tests
# compare the Spark jobs with them.
_TYPED_FEED_SQL = """
WITH parts AS (
  SELECT *,
         CASE WHEN regexp_full_match(year, '[0-9]+') THEN try_cast(year AS INTEGER) END AS y,
         CASE WHEN regexp_full_match(month, '[0-9]+') THEN try_cast(month AS INTEGER) END AS m,
         CASE WHEN regexp_full_match(day, '[0-9]+') THEN try_cast(day AS INTEGER) END AS d
  FROM game_feed
), typed AS (
  SELECT feed_line AS feed_order, clip_id, clip_type, url,
         CASE WHEN regexp_full_match(length, '[+-]?[0-9]+') THEN try_cast(length AS BIGINT) END AS length,
         channel_path, home_team_name, away_team_name,
         CASE WHEN y BETWEEN 1 AND 9999 THEN try(make_date(y, m, d)) END AS clip_date, y AS year, m AS month, d AS day,
         coalesce(clip_id = 'clip_id' AND clip_type = 'clip_type' AND url = 'url' AND length = 'length'
                  AND channel_path = 'channel_path' AND home_team_name = 'home_team_name'
                  AND away_team_name = 'away_team_name' AND year = 'year' AND month = 'month'
                  AND day = 'day', false) AS is_header
  FROM parts
)
"""

USABLE_FEED_ROWS_SQL = _TYPED_FEED_SQL + """
SELECT feed_order, clip_id, clip_type, url, length, channel_path, home_team_name, away_team_name,
       clip_date, year, month, day
FROM typed
WHERE clip_date IS NOT NULL AND NOT is_header
"""

DROPPED_FEED_ROWS_SQL = _TYPED_FEED_SQL + """
SELECT feed_order AS feed_line, CASE WHEN is_header THEN 'header' ELSE 'bad_date' END AS reason
FROM typed
WHERE clip_date IS NULL OR is_header
"""

FEED_OPPONENT_CONFLICTS_SQL = _TYPED_FEED_SQL + """
SELECT home_team_name, clip_date, count(DISTINCT away_team_name) AS opponents,
       arg_min_null(away_team_name, feed_order) AS first_opponent, count(*) AS rows
FROM typed
WHERE clip_date IS NOT NULL AND NOT is_header
GROUP BY home_team_name, clip_date
HAVING count(DISTINCT away_team_name) >= 2
"""

CATALOG_FIELDS = [c for c in CATALOG_COLUMNS if c != "crawl_id"]


def _stages(spark, tables_dir, run_type=None, store_in=None, **param_changes) -> tuple[CatalogStages, dict]:
    """Stages of both standing runs, restricted to ``run_type`` when given.

    With ``store_in`` the parsed pages are stored there first, for jobs that
    write several outputs from one parse.
    """
    params = {t: catalog_params(t, **param_changes) for t in P.RUN_TYPES}
    inputs = Inputs(spark, tables_dir)
    if store_in:
        inputs.store_parsed(store_in, through=shared_budget(params))
    return crawl_stages(inputs, params, run_type), params


def _outcome_counts(codes: list[str], outcome: Column) -> list[Column]:
    """One count per run type and outcome code, named ``run_type/code``."""
    return [F.count_if((F.col("run_type") == run_type) & (outcome == code)).alias(f"{run_type}/{code}")
            for run_type in P.RUN_TYPES for code in codes]


def run_catalog(spark: SparkSession, stages: CatalogStages, out_dir: str, with_feed: bool) -> dict:
    """Write a run's tables; returns their paths.

    ``labelled`` (every dated clip with its outcome) and the malformed cards
    are stored first; the catalog, rejects and feed are then derived from the
    stored rows, so nothing upstream is computed twice.  How many cards came to
    which outcome (``outcomes``, as :func:`reject_summary` gives it) is counted
    while they are written.
    """
    paths = {name: f"{out_dir}/{folder}" for name, folder in (
        ("labelled", "labelled"), ("malformed", "malformed_cards"), ("catalog", "catalog"), ("rejects", "rejects"),
        ("outcomes", "outcomes"))}
    clips, cards = Observation(), Observation()
    codes = [P.ACCEPTED, *[code for code, _ in P.REJECT_RULES]]
    labelled = sinks.stored(spark, stages.labelled.observe(
        clips, *_outcome_counts(codes, F.coalesce("reject_code", F.lit(P.ACCEPTED)))), paths["labelled"])
    malformed = sinks.stored(spark, stages.malformed.select(
        "crawl_id", "run_type", "page_no", "pos", "url", "malformed_reason").observe(
        cards, *_outcome_counts([P.MALFORMED], F.lit(P.MALFORMED))), paths["malformed"])
    counts = [(*name.split("/"), n) for name, n in (clips.get | cards.get).items() if n]
    sinks.write_table(spark.createDataFrame(counts, "run_type string, outcome string, clips bigint"), paths["outcomes"])
    accepted = labelled.where(F.col("reject_code").isNull())
    sinks.write_table(accepted.select(*CATALOG_COLUMNS, "page_no", "pos"), paths["catalog"])
    sinks.write_table(rejects_of(labelled, malformed), paths["rejects"])
    if with_feed:
        paths["feed"] = sinks.write_feed(spark.read.parquet(paths["catalog"]), f"{out_dir}/feed_csv")
    return paths


def full_game_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated full-game catalog of the full-game crawls, one row per crawl and link.

    Writes the catalog, the rejects, the malformed-card quarantine and the CSV
    feed that condensed-game runs read back.
    """
    out = new_run_dir(spark, "full_game_catalog")
    stages, _ = _stages(spark, tables_dir, P.FULL_GAME, store_in=out)
    paths = run_catalog(spark, stages, out, with_feed=True)
    return spark.read.parquet(paths["catalog"]).select(*CATALOG_COLUMNS)


def condensed_game_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated condensed-game catalog, opponents taken from the exported feed.

    Writes the catalog, the rejects, the malformed-card quarantine and the
    quarantine of feed rows unusable for the opponent lookup.
    """
    out = new_run_dir(spark, "condensed_game_catalog")
    stages, _ = _stages(spark, tables_dir, P.CONDENSED_GAME, store_in=out)
    paths = run_catalog(spark, stages, out, with_feed=False)
    # Feed rows the opponent lookup could not use, kept next to the run's rejects.
    sinks.write_table(K.feed_quarantine(Inputs(spark, tables_dir).t("game_feed")), f"{out}/feed_quarantine")
    return spark.read.parquet(paths["catalog"]).select(*CATALOG_COLUMNS)


def condensed_from_written_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condensed-game catalog whose opponents come from the CSV feed the full-game run wrote.

    This is the hand-over between the two runs as a crawler does it: the
    full-game run exports its accepted clips as the CSV feed, and the
    condensed run reads that file back by header name for its opponent
    lookup, instead of a previously exported feed table.
    """
    out = new_run_dir(spark, "condensed_from_written_feed")
    params = {t: catalog_params(t) for t in P.RUN_TYPES}
    inputs = Inputs(spark, tables_dir).store_parsed(out, through=shared_budget(params))
    full = crawl_stages(inputs, params, P.FULL_GAME)
    feed_path = sinks.write_feed(full.accepted.select(*CATALOG_COLUMNS, "page_no", "pos"), f"{out}/feed_csv")
    inputs.use_feed(sinks.read_csv_feed(spark, feed_path))
    condensed = crawl_stages(inputs, params, P.CONDENSED_GAME)
    return sinks.stored(spark, condensed.catalog(), f"{out}/catalog")


def clip_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every card of both runs that did not reach the catalog, with its first failed rule."""
    stages, _ = _stages(spark, tables_dir)
    out = new_run_dir(spark, "clip_rejects")
    return sinks.stored(spark, stages.rejects(), f"{out}/rejects")


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per run type and outcome over both runs."""
    stages, _ = _stages(spark, tables_dir)
    accepted = stages.accepted.select("run_type", F.lit(P.ACCEPTED).alias("outcome"))
    rejected = stages.rejects().select("run_type", F.col("reject_code").alias("outcome"))
    return (accepted.unionByName(rejected).groupBy("run_type", "outcome")
            .agg(F.count(F.lit(1)).alias("clips")))


def validate_clips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dated clip of both runs labelled with its first failed rule (NULL if accepted)."""
    stages, _ = _stages(spark, tables_dir)
    return stages.labelled.select("crawl_id", "url", "run_type", "reject_code", "reject_message")


def _filter(spark, tables_dir, rule, columns, team=None):
    stages, params = _stages(spark, tables_dir, team_name=team)
    kept = keep_passing(stages.dated, Inputs(spark, tables_dir).channels(), Requested(params), rule)
    return kept.select(*columns)


def filter_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated clips whose type is the one their run asked for."""
    return _filter(spark, tables_dir, "type_mismatch", ["crawl_id", "url", "clip_type"])


def filter_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated clips within their run's length bounds."""
    return _filter(spark, tables_dir, "length", ["crawl_id", "url", "length"])


def filter_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated clips uploaded by a listed team or league channel."""
    return _filter(spark, tables_dir, "bad_channel", ["crawl_id", "url", "channel_path"])


def filter_date_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated clips with a known date inside the run's window."""
    return _filter(spark, tables_dir, "date_window", ["crawl_id", "url", "clip_date"])


def filter_known_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated clips whose home and away teams are both known."""
    return _filter(spark, tables_dir, "known_teams", ["crawl_id", "url", "home_team_name", "away_team_name"])


# Team asked for by the team filter job.
FILTER_TEAM = "JB Foxes"


def filter_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated clips in which the requested team plays, home or away."""
    return _filter(spark, tables_dir, "team_mismatch",
                   ["crawl_id", "url", "home_team_name", "away_team_name"], team=FILTER_TEAM)


def fill_opponent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condensed-crawl clips with the away team of their first feed game."""
    stages, _ = _stages(spark, tables_dir, P.CONDENSED_GAME)
    return stages.dated.select("crawl_id", "url", "home_team_name", "clip_date", "away_team_name")


def team_games_with_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full games one team played between two dates, with their archive file names."""
    stages, _ = _stages(spark, tables_dir, P.FULL_GAME, team_name=FILTER_TEAM,
                        start_date=dt.date(2021, 4, 1), end_date=dt.date(2021, 10, 31))
    show = A.league_name(Inputs(spark, tables_dir).channels())
    paths = A.archive_paths(stages.catalog(), show)
    return paths.select("url", "clip_id", "clip_date", "home_team_name", "away_team_name",
                        "video_file", "thumbnail_file")


def drop_failed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-game catalog rows whose thumbnail step never failed."""
    stages, _ = _stages(spark, tables_dir, P.FULL_GAME)
    failures = Inputs(spark, tables_dir).t("thumbnail_failures", "clip_id")
    return A.drop_failed(stages.catalog(), failures).select(*CATALOG_COLUMNS)


def write_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the full-game catalog as the CSV feed and return the file read back."""
    stages, _ = _stages(spark, tables_dir, P.FULL_GAME)
    rows = stages.accepted.select(*CATALOG_COLUMNS, "page_no", "pos")
    path = sinks.write_feed(rows, f"{new_run_dir(spark, 'write_feed')}/feed_csv")
    return sinks.read_csv_feed(spark, path).select(*sinks.FEED_FIELDS)


def schedule_from_run_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The opponent of each home team and date, from the feed files that many runs left.

    Every full-game crawl writes a feed file of its own; all files are read
    back as one feed, in order of crawl and line.  The first row of a home team
    and date counts; ``opponents`` tells how many different ones the files name.
    """
    stages, _ = _stages(spark, tables_dir, P.FULL_GAME)
    path = sinks.write_run_feeds(stages.accepted, f"{new_run_dir(spark, 'run_feeds')}/feeds")
    first = F.min_by(F.struct("away_team_name", "clip_id", F.col("feed_order.crawl_id").alias("crawl_id")), "feed_order")
    return (K.read_feed(sinks.read_run_feeds(spark, path)).groupBy("home_team_name", "clip_date")
            .agg(first.alias("first"), F.count_distinct("away_team_name").alias("opponents"))
            .select("home_team_name", "clip_date", "first.away_team_name", "first.clip_id", "first.crawl_id",
                    "opponents"))


def write_feed_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the full-game catalog as a JSON-lines feed and return it read back."""
    stages, _ = _stages(spark, tables_dir, P.FULL_GAME)
    path = sinks.write_json_feed(stages.catalog(), f"{new_run_dir(spark, 'write_feed_json')}/feed_json")
    return sinks.read_json_feed(spark, path)


def write_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both catalogs in one table partitioned by clip type, year and month.

    The table is written twice; the second write replaces only the partitions
    it touches (dynamic partition overwrite), so the row set stays the same.
    """
    stages, _ = _stages(spark, tables_dir)
    out = f"{new_run_dir(spark, 'write_catalog_table')}/catalog"
    rows = sinks.stored(spark, A.unique_clips(stages.catalog(), key=("clip_type", "url")), f"{out}_input")
    for _ in range(2):
        # Rows of one table partition meet in one task (one file) unless the
        # partition is large: then adaptive execution splits it over several
        # tasks, so a busy month is never written by a single task.
        (rows.select(*CATALOG_FIELDS).hint("rebalance", "clip_type", "year", "month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("clip_type", "year", "month").parquet(out))
    return spark.read.parquet(out).select(*CATALOG_FIELDS)


def catalog_from_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog of both types from landed cards (no page budget), per crawl.

    Repeated deliveries of a card count once.  Writes the malformed-card
    quarantine and the rejects next to the catalog.
    """
    out = new_run_dir(spark, "catalog_from_cards")
    inputs = Inputs(spark, tables_dir).store_parsed(out, search=False)
    cards = landed_card_rows(inputs.landed_cards())
    stages = stages_from_cards(cards, inputs, standard_params())
    paths = run_catalog(spark, stages, out, with_feed=False)
    return spark.read.parquet(paths["catalog"]).select(*CATALOG_COLUMNS)


def landed_card_rows(landed: DataFrame) -> DataFrame:
    """One row per card ``(crawl_id, page_no, pos)`` of the landed deliveries.

    Deliveries equal in every column but ``landed_at`` are one card; the
    earliest delivery stands for it.
    """
    key = ["crawl_id", "page_no", "pos"]
    rest = ["run_type", "title", "href", "length_text", "channel_href"]
    first = landed.groupBy(*key).agg(F.min_by(F.struct(*rest, "landed_at"),
                                              F.struct("landed_at", *rest)).alias("c"))
    return first.select(*key, *[F.col(f"c.{c}").alias(c) for c in rest], F.col("c.landed_at").alias("landed_at"))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the exported feed in file order; writes the quarantine of dropped rows."""
    feed = Inputs(spark, tables_dir).t("game_feed")
    out = new_run_dir(spark, "read_feed")
    rows = sinks.stored(spark, K.read_feed_rows(feed), f"{out}/feed_rows")
    sinks.write_table(rows.where(F.col("drop_reason").isNotNull())
                      .select(F.col("feed_order").alias("feed_line"), F.col("drop_reason").alias("reason")),
                      f"{out}/feed_quarantine")
    return rows.where(F.col("drop_reason").isNull()).drop("drop_reason")


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows unusable for opponent lookup: repeated headers and bad dates."""
    return K.feed_quarantine(Inputs(spark, tables_dir).t("game_feed"))


def feed_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home team and date pairs of the feed naming more than one opponent."""
    return K.feed_conflicts(Inputs(spark, tables_dir).feed())
