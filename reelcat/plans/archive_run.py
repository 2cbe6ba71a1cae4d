"""Archive games with a user's own arguments: full games first, then condensed games.

The condensed run takes its opponents from the feed that the full-game run has
just written, so a first run needs no earlier feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat import profile as P
from reelcat.operators import archive as A
from reelcat.params import RunParams, resolve_params
from reelcat.plans import sinks
from reelcat.plans.catalog import CATALOG_COLUMNS, Inputs, crawl_stages
from reelcat.session import new_run_dir
from reelcat.sources.archive_listing import folder_exists, list_archive

ACTIONS = ["download", "tag", "thumbnail", "move_video", "move_thumbnail"]

#: One team's games of two seasons, with short condensed clips only.
TEAM_ARGUMENTS = {"team_name": "JB Foxes", "start_date": "2020-06-01", "end_date": "2022/06/30",
                  "max_num_pages": "12", "do_dry_run": "no"}
SHORT_CLIPS = {"max_clip_length": "900"}


def run_catalog(inputs: Inputs, params: RunParams, out_dir: str, feed_path: str) -> DataFrame:
    """Accepted clips of one run; also writes them as a CSV feed into the new folder ``feed_path``."""
    accepted = crawl_stages(inputs, {params.clip_type: params}, params.clip_type).accepted
    rows = sinks.stored(inputs.spark, accepted.select(*CATALOG_COLUMNS, "page_no", "pos"),
                        f"{out_dir}/{params.clip_type}")
    sinks.write_feed(rows, feed_path)
    return rows


def check_folders(params: RunParams) -> None:
    """Refuse a run that would change files if one of its folders is missing."""
    folders = {"tmp_dir_path": params.tmp_dir, "output_dir_path": params.output_dir}
    if params.dry_run or not any(folders.values()):
        return
    for name, folder in folders.items():
        if folder is None or not folder_exists(folder):
            raise ValueError(f"a run that changes files needs an existing folder as {name}, but got {folder!r}")


def present_files(inputs: Inputs, params: RunParams) -> DataFrame:
    """What the archive holds: the run's own folders as they are now, or the inventory table if it names none.

    A dry run has no actions, so it looks at neither.
    """
    if params.dry_run:
        return inputs.spark.createDataFrame([], "file_name string, in_tmp boolean, in_output boolean")
    if params.tmp_dir is None:
        return A.scan_archive(inputs.t("archive_files", "location", "file_name", "size_bytes"))
    return A.scan_archive(list_archive(inputs.spark, params.tmp_dir, params.output_dir))


def archive_games(spark: SparkSession, tables_dir: str, full_game: dict[str, str], condensed_game: dict[str, str],
                  full_game_feed: str, condensed_game_feed: str) -> DataFrame:
    """Run both catalogs and return each accepted clip's file names and pending actions.

    ``full_game`` and ``condensed_game`` hold raw argument texts by the names
    of :func:`reelcat.params.resolve_params`; a bad one raises ``ValueError``
    before any page is read.  The feeds are written to the two paths given,
    which must not exist yet.  A dry run writes its feed but has no actions.
    A run given ``tmp_dir_path`` and ``output_dir_path`` is planned against those
    folders, and moves nothing if both are the same.
    """
    inputs = Inputs(spark, tables_dir)
    teams = [row.team_name for row in inputs.aliases().select("team_name").distinct().collect()]
    full = resolve_params(P.FULL_GAME, known_teams=teams, **full_game)
    condensed = resolve_params(P.CONDENSED_GAME, known_teams=teams, **condensed_game)
    check_folders(full)
    check_folders(condensed)

    out = new_run_dir(spark, "archive_run")
    full_clips = run_catalog(inputs, full, out, full_game_feed)
    inputs.use_feed(sinks.read_csv_feed(spark, full_game_feed))
    condensed_clips = run_catalog(inputs, condensed, out, condensed_game_feed)

    show = A.league_name(inputs.channels())
    full_plan, condensed_plan = (
        A.archive_plan(A.archive_paths(clips, show), present_files(inputs, params), params.dry_run, params.same_dirs)
        for clips, params in ((full_clips, full), (condensed_clips, condensed)))
    plan = full_plan.unionByName(condensed_plan).select("clip_type", "url", "video_file", "thumbnail_file",
                                                        *[F.col(a) for a in ACTIONS])
    return sinks.stored(spark, plan, f"{out}/plan")


def archive_team_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive one team's full and condensed games; see :func:`archive_games`."""
    feeds = new_run_dir(spark, "archive_run_feeds")
    return archive_games(spark, tables_dir, TEAM_ARGUMENTS, TEAM_ARGUMENTS | SHORT_CLIPS,
                         f"{feeds}/full_game", f"{feeds}/condensed_game")
