"""Archive jobs: file names, tags, presence and the work lists of a run.

The catalog side is the accepted rows of both standing runs; the archive side
is the ``archive_files`` listing.  Each job computes the plan it needs from the
tables and stores it before deriving its work list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcat.operators import archive as A
from reelcat.plans import sinks
from reelcat.plans.catalog import Inputs, both_catalogs
from reelcat.session import new_run_dir
from reelcat.sources.archive_listing import list_archive

# DuckDB statements of the archive listing jobs, over the input tables as
# views; tests compare the Spark jobs with them.
FILE_PRESENCE_SQL = """
SELECT file_name,
       bool_or(location = 'tmp' AND size_bytes > 0) AS in_tmp,
       bool_or(location = 'output' AND size_bytes > 0) AS in_output
FROM archive_files
GROUP BY file_name
"""

EMPTY_FILES_SQL = """
SELECT location, file_name, max(modified_at) AS modified_at
FROM archive_files
WHERE size_bytes = 0
GROUP BY location, file_name
"""

VIDEOS_IN_BOTH_PLACES_SQL = """
SELECT file_name,
       max(CASE WHEN location = 'tmp' THEN size_bytes END) AS tmp_bytes,
       max(CASE WHEN location = 'output' THEN size_bytes END) AS output_bytes
FROM archive_files
WHERE size_bytes > 0 AND suffix(file_name, '.mp4')
GROUP BY file_name
HAVING tmp_bytes IS NOT NULL AND output_bytes IS NOT NULL
"""


def _paths(spark, tables_dir):
    inputs = Inputs(spark, tables_dir)
    show = A.league_name(inputs.channels())
    return A.archive_paths(both_catalogs(spark, tables_dir), show), show, inputs


def archive_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video and thumbnail file names and paths of each accepted clip."""
    paths, _, _ = _paths(spark, tables_dir)
    return paths.select("url", "clip_type", "video_file", "thumbnail_file", "tmp_video", "output_video",
                        "tmp_thumbnail", "output_thumbnail")


def media_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four MP4 tags of each accepted clip's video."""
    paths, show, _ = _paths(spark, tables_dir)
    return A.media_tags(paths, show)


def stored_plan(spark: SparkSession, tables_dir: str, same_dirs=False, dry_run=False) -> DataFrame:
    """Compute the archive plan, write it to a run folder and read it back."""
    paths, _, inputs = _paths(spark, tables_dir)
    presence = A.scan_archive(inputs.t("archive_files", "location", "file_name", "size_bytes"))
    plan = A.archive_plan(paths, presence, dry_run=dry_run, same_dirs=same_dirs)
    return sinks.stored(spark, plan, f"{new_run_dir(spark, 'archive_plan')}/plan")


def plan_for_folders(spark: SparkSession, tables_dir: str, tmp_dir: str, output_dir: str,
                     dry_run: bool = False) -> DataFrame:
    """The archive plan against the live temp and output folders rather than a listing table.

    The same folder for both means one directory (no moves); the plan is
    written to a run folder and read back.
    """
    paths, _, _ = _paths(spark, tables_dir)
    presence = A.scan_archive(list_archive(spark, tmp_dir, output_dir))
    plan = A.archive_plan(paths, presence, dry_run=dry_run, same_dirs=tmp_dir == output_dir)
    return sinks.stored(spark, plan, f"{new_run_dir(spark, 'archive_plan')}/plan").select(*A.PLAN_COLUMNS)


def archive_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five pending actions per accepted clip video; the plan table is written."""
    return stored_plan(spark, tables_dir).select(*A.PLAN_COLUMNS)


def archive_plan_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive plan of a dry run: every accepted clip listed, no action taken."""
    return stored_plan(spark, tables_dir, dry_run=True).select(*A.PLAN_COLUMNS)


def archive_plan_same_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive plan when temp and output are one folder."""
    return stored_plan(spark, tables_dir, same_dirs=True).select(*A.PLAN_COLUMNS)


def work_lists(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All work of a run by kind (download, tag, thumbnail, publish), from one stored plan."""
    inputs = Inputs(spark, tables_dir)
    plan = stored_plan(spark, tables_dir)
    return {
        "download": A.download_worklist(plan),
        "tag": A.tag_worklist(plan, A.league_name(inputs.channels())),
        "thumbnail": A.thumbnail_worklist(plan),
        "publish": A.publish_worklist(plan, inputs.t("thumbnail_failures", "clip_id")),
    }


def download_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clips to download, with source link and target path."""
    return A.download_worklist(stored_plan(spark, tables_dir))


def tag_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags to write into each video that is, or will be, in temp."""
    return A.tag_worklist(stored_plan(spark, tables_dir), A.league_name(Inputs(spark, tables_dir).channels()))


def thumbnail_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames to grab for videos that lack a thumbnail."""
    return A.thumbnail_worklist(stored_plan(spark, tables_dir))


def publish_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temp-to-output moves, skipping clips whose thumbnail failed."""
    plan = stored_plan(spark, tables_dir)
    failures = Inputs(spark, tables_dir).t("thumbnail_failures", "clip_id")
    return A.publish_worklist(plan, failures)


def season_archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and clip type: clips, published, and work still pending."""
    return A.season_archive_report(stored_plan(spark, tables_dir))


def archive_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive files that belong to no accepted clip."""
    paths, _, inputs = _paths(spark, tables_dir)
    return A.archive_orphans(inputs.t("archive_files", "location", "file_name", "size_bytes"), paths)


def archive_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived files to rename rather than download again, because their game was corrected."""
    paths, show, inputs = _paths(spark, tables_dir)
    return A.archive_renames(inputs.t("archive_files", "location", "file_name", "size_bytes"), paths, show)


def game_library(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive's table of contents: each game's clips, and what of them is published."""
    inputs = Inputs(spark, tables_dir)
    presence = A.scan_archive(inputs.t("archive_files", "location", "file_name", "size_bytes"))
    return A.game_library(both_catalogs(spark, tables_dir), presence, A.league_name(inputs.channels()))


def scan_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file name: present (non-empty) in temp and in output."""
    return A.scan_archive(Inputs(spark, tables_dir).t("archive_files", "location", "file_name", "size_bytes"))


def zero_byte_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty archive files, which are treated as missing."""
    return A.zero_byte_files(Inputs(spark, tables_dir).t("archive_files"))


def truncated_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived videos too small for their playing time, which a run takes for complete as the file exists."""
    inputs, out = Inputs(spark, tables_dir), new_run_dir(spark, "truncated_videos")
    catalog = sinks.stored(spark, both_catalogs(spark, tables_dir), f"{out}/catalog")
    files = inputs.t("archive_files", "location", "file_name", "size_bytes")
    rates = A.video_rates(files, catalog, A.league_name(inputs.channels()))
    return A.truncated_videos(sinks.stored(spark, rates, f"{out}/video_rates"))


def stale_temp_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos present in both temp and output, with their sizes."""
    return A.stale_temp_videos(Inputs(spark, tables_dir).t("archive_files", "location", "file_name", "size_bytes"))
