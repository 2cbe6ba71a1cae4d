"""Media archive: file names, tags, what is present, and the work still to do.

Instead of probing the file system once per clip, the archive is a listing
table ``archive_files(location, file_name, size_bytes, modified_at)``.  It is
reduced once to one presence row per file name (an aggregate that combines
map-side) and joined to the catalog by file name.  Each pending action is a
boolean column; the work lists are filters and unpivots of that plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat import profile as P
from reelcat.functions.expressions import date_from_parts, ymd_dashed, ymd_dotted
from reelcat.operators.lookup import lookup_side
from reelcat.operators.median import medians

CATALOG_FIELDS = ["clip_id", "clip_type", "url", "length", "channel_path", "home_team_name",
                  "away_team_name", "year", "month", "day"]
PLAN_COLUMNS = ["url", "clip_id", "video_file", "thumbnail_file", "download", "tag", "thumbnail",
                "move_video", "move_thumbnail"]
#: What a plan row carries besides, so that tags need no catalog.
TITLE_FIELDS = ["clip_date", "home_team_name", "away_team_name"]


def league_name(channels: DataFrame) -> str:
    """Show name of archived files: the team name of the league channel.

    This is one value from the fixed channel table, read like a setting.
    """
    row = (channels.where(F.col("is_league")).select("team_name")
           .orderBy("team_name").limit(1).collect())
    if not row:
        raise ValueError("team_channels has no league channel")
    return row[0][0]


def unique_clips(catalog: DataFrame, key=("url",)) -> DataFrame:
    """One catalog row per ``key`` (crawls accepting the same clip agree on its fields)."""
    others = [c for c in CATALOG_FIELDS if c not in key]
    first = catalog.groupBy(*key).agg(F.min(F.struct(*others)).alias("c"))
    return first.select(*key, *[F.col(f"c.{c}").alias(c) for c in others])


def display_title(clip_type="clip_type"):
    title = F.concat(F.col("away_team_name"), F.lit(" at "), F.col("home_team_name"))
    return F.when(F.col(clip_type) == P.CONDENSED_GAME, F.concat(title, F.lit(P.CONDENSED_TITLE_SUFFIX))) \
        .otherwise(title)


def with_file_names(clips: DataFrame, show: str) -> DataFrame:
    """Add the date and the media-server names of the video and thumbnail of each clip."""
    clip_date = date_from_parts("year", "month", "day")
    stem = F.concat(F.lit(show + " - S"), F.col("year").cast("string"), F.lit("E"), F.col("clip_id"),
                    F.lit(" - "), ymd_dotted(clip_date), F.lit(" - "), display_title())
    return clips.select("*", F.concat(stem, F.lit(P.VIDEO_SUFFIX)).alias("video_file"),
                        F.concat(stem, F.lit(P.THUMBNAIL_SUFFIX)).alias("thumbnail_file"),
                        clip_date.alias("clip_date"))


def archive_paths(catalog: DataFrame, show: str) -> DataFrame:
    """Video and thumbnail names and their temp and output paths, one row per url."""
    return with_file_names(unique_clips(catalog), show).select(
        "url", "clip_type", "video_file", "thumbnail_file",
        F.concat(F.lit(P.TMP_PREFIX), "video_file").alias("tmp_video"),
        F.concat(F.lit(P.OUTPUT_PREFIX), "video_file").alias("output_video"),
        F.concat(F.lit(P.TMP_PREFIX), "thumbnail_file").alias("tmp_thumbnail"),
        F.concat(F.lit(P.OUTPUT_PREFIX), "thumbnail_file").alias("output_thumbnail"),
        "clip_id", "clip_date", "year", "home_team_name", "away_team_name",
    )


def media_tags(paths: DataFrame, show: str) -> DataFrame:
    """The four MP4 tags of each clip's video (show twice, title, release day)."""
    title = display_title()
    tags = F.array(
        F.struct(F.lit(P.TAG_ARTIST).alias("tag"), F.lit(show).alias("value")),
        F.struct(F.lit(P.TAG_TV_SHOW).alias("tag"), F.lit(show).alias("value")),
        F.struct(F.lit(P.TAG_TITLE).alias("tag"), title.alias("value")),
        F.struct(F.lit(P.TAG_DAY).alias("tag"), ymd_dashed("clip_date").alias("value")),
    )
    return (paths.select("url", "video_file", F.explode(tags).alias("t"))
            .select("url", "video_file", "t.tag", "t.value"))


def scan_archive(files: DataFrame) -> DataFrame:
    """Per file name: present (non-empty) in temp, in output."""
    present = F.col("size_bytes") > 0
    return files.groupBy("file_name").agg(
        F.bool_or(present & (F.col("location") == "tmp")).alias("in_tmp"),
        F.bool_or(present & (F.col("location") == "output")).alias("in_output"),
    )


def zero_byte_files(files: DataFrame) -> DataFrame:
    """Empty archive files, which count as missing."""
    return (files.where(F.col("size_bytes") == 0)
            .groupBy("location", "file_name").agg(F.max("modified_at").alias("modified_at")))


def video_rates(files: DataFrame, catalog: DataFrame, show: str) -> DataFrame:
    """Bytes per second of playing time of each archived video of an accepted clip.

    One row per location and file name.  Where crawls disagree on a clip's
    length, the greatest counts; videos of length 0 are left out.
    """
    names = archive_paths(catalog, show).select("video_file").distinct()
    lengths = (with_file_names(catalog.select(*CATALOG_FIELDS), show).groupBy("video_file", "clip_type")
               .agg(F.max("length").alias("length")).where(F.col("length") > 0)
               .join(names, "video_file", "left_semi").withColumnRenamed("video_file", "file_name"))
    sizes = (files.where(F.col("size_bytes") > 0).groupBy("location", "file_name")
             .agg(F.max("size_bytes").alias("size_bytes")))
    return sizes.join(lengths, "file_name").select(
        "location", "file_name", "clip_type", "size_bytes", "length",
        (F.col("size_bytes") / F.col("length")).alias("bytes_per_second"))


def truncated_videos(rates: DataFrame) -> DataFrame:
    """Videos with less than a tenth of the bytes per second that is typical (the median) of their type.

    ``rates`` are stored rows of :func:`video_rates`.
    """
    typical = medians(rates, "clip_type", "bytes_per_second").withColumnRenamed("median", "typical")
    return rates.join(lookup_side(typical), "clip_type").where(F.col("bytes_per_second") * 10 < F.col("typical")).select(
        *rates.columns, "typical")


def stale_temp_videos(files: DataFrame) -> DataFrame:
    """Videos present in both temp and output, with their sizes at each."""
    present = F.col("size_bytes") > 0
    sizes = (files.where(F.col("file_name").endswith(P.VIDEO_SUFFIX) & present)
             .groupBy("file_name").agg(
                 F.max(F.when(F.col("location") == "tmp", F.col("size_bytes"))).alias("tmp_bytes"),
                 F.max(F.when(F.col("location") == "output", F.col("size_bytes"))).alias("output_bytes")))
    return sizes.where(F.col("tmp_bytes").isNotNull() & F.col("output_bytes").isNotNull())


def archive_plan(paths: DataFrame, presence: DataFrame, dry_run: bool = False,
                 same_dirs: bool = False) -> DataFrame:
    """Five pending actions per video file, carrying each stage's effect forward."""
    per_file = (paths.groupBy("video_file")
                .agg(F.min(F.struct("url", "clip_id", "thumbnail_file", "clip_type", "year", *TITLE_FIELDS)).alias("p"))
                .select("video_file", "p.*"))
    video = presence.select(F.col("file_name").alias("video_file"),
                            F.col("in_tmp").alias("vt"), F.col("in_output").alias("vo"))
    thumb = presence.select(F.col("file_name").alias("thumbnail_file"),
                            F.col("in_tmp").alias("tt"), F.col("in_output").alias("to"))
    joined = per_file.join(video, "video_file", "left").join(thumb, "thumbnail_file", "left")
    vt = F.coalesce("vt", F.lit(False))
    vo = F.coalesce("vo", F.lit(False))
    tt = F.coalesce("tt", F.lit(False))
    to = F.coalesce("to", F.lit(False))
    if same_dirs:
        vt = vo = vt | vo
        tt = to = tt | to
    download = ~vt & ~vo
    tag = vt | download
    thumbnail = tag & ~tt & ~to
    move_video = tag & ~vo
    move_thumbnail = (tt | thumbnail) & ~to
    if same_dirs:
        move_video = move_thumbnail = F.lit(False)
    flags = [download, tag, thumbnail, move_video, move_thumbnail]
    if dry_run:
        flags = [F.lit(False)] * 5
    names = ["download", "tag", "thumbnail", "move_video", "move_thumbnail"]
    return joined.select("url", "clip_id", "video_file", "thumbnail_file",
                         *[f.alias(n) for f, n in zip(flags, names)], "clip_type", "year", *TITLE_FIELDS,
                         vo.alias("published"))


def download_worklist(plan: DataFrame) -> DataFrame:
    return plan.where("download").select(
        "url", "clip_id", F.concat(F.lit(P.TMP_PREFIX), "video_file").alias("target"))


def tag_worklist(plan: DataFrame, show: str) -> DataFrame:
    """Tags to write per video that is, or will be, in temp: the plan's clip's four tags."""
    return media_tags(plan.where("tag"), show).select(
        F.concat(F.lit(P.TMP_PREFIX), "video_file").alias("file"), "tag", "value")


def thumbnail_worklist(plan: DataFrame) -> DataFrame:
    return plan.where("thumbnail").select(
        F.concat(F.lit(P.TMP_PREFIX), "video_file").alias("source"),
        F.concat(F.lit(P.TMP_PREFIX), "thumbnail_file").alias("target"),
        F.lit(P.THUMBNAIL_AT).alias("at"), F.lit(P.THUMBNAIL_WIDTH).alias("width"),
        F.lit(P.THUMBNAIL_FRAMES).alias("frames"))


def drop_failed(rows: DataFrame, failures: DataFrame) -> DataFrame:
    """Rows whose clip_id has no thumbnail failure."""
    return rows.join(failures.select("clip_id").distinct(), "clip_id", "left_anti")


def publish_worklist(plan: DataFrame, failures: DataFrame) -> DataFrame:
    """Temp-to-output moves of videos and thumbnails, skipping failed clips."""
    ok = drop_failed(plan, failures)
    moves = ok.select(F.explode(F.array(
        F.when(F.col("move_video"), F.struct(F.lit("video").alias("asset"), F.col("video_file").alias("name"))),
        F.when(F.col("move_thumbnail"), F.struct(F.lit("thumbnail").alias("asset"),
                                                 F.col("thumbnail_file").alias("name"))),
    )).alias("m")).where(F.col("m").isNotNull())
    return moves.select("m.asset", F.concat(F.lit(P.TMP_PREFIX), "m.name").alias("src"),
                        F.concat(F.lit(P.OUTPUT_PREFIX), "m.name").alias("dst"))


def archive_orphans(files: DataFrame, paths: DataFrame) -> DataFrame:
    """Archive files that belong to no catalog clip."""
    names = (paths.select(F.col("video_file").alias("file_name"))
             .unionByName(paths.select(F.col("thumbnail_file").alias("file_name"))))
    return (files.join(names, "file_name", "left_anti")
            .groupBy("location", "file_name").agg(F.max("size_bytes").alias("size_bytes")))


def archive_renames(files: DataFrame, paths: DataFrame, show: str) -> DataFrame:
    """Archived files whose clip now has another name, with that name.

    A file name holds its clip's id between the season and the next " - ".  An
    id may itself hold " - ", so every reading of the name is looked up.
    ``taken`` tells that the new name is already present at the location.
    """
    present = files.where(F.col("size_bytes") > 0).select("location", "file_name").distinct()
    start = show + " - S"
    suffix = F.right("file_name", F.lit(4))
    named = (present.where(F.col("file_name").startswith(start) & suffix.isin(P.VIDEO_SUFFIX, P.THUMBNAIL_SUFFIX)
                           & F.substring("file_name", len(start) + 1, 5).rlike(r"\A[0-9]{4}E\z"))
             .withColumn("suffix", suffix)
             .withColumn("rest", F.substring("file_name", len(start) + 6, 2**31 - 1)))
    ends = F.filter(F.sequence(F.lit(1), F.greatest(F.length("rest"), F.lit(1))),
                    lambda i: F.substring(F.col("rest"), i, F.lit(3)) == " - ")
    ids = F.transform(ends, lambda i: F.substring(F.col("rest"), F.lit(1), i - 1))
    current = paths.select("clip_id", F.explode(F.array("video_file", "thumbnail_file")).alias("new_name")) \
        .withColumn("suffix", F.right("new_name", F.lit(4)))
    renamed = (named.select("location", "file_name", "suffix", F.explode(ids).alias("clip_id"))
               .join(current, ["clip_id", "suffix"]).groupBy("location", "file_name")
               .agg(F.min("new_name").alias("new_name"),
                    F.bool_or(F.col("new_name") == F.col("file_name")).alias("is_current"))
               .where(~F.col("is_current")))
    there = present.select("location", F.col("file_name").alias("new_name"), F.lit(True).alias("there"))
    return renamed.join(there, ["location", "new_name"], "left").select(
        "location", "file_name", "new_name", F.coalesce("there", F.lit(False)).alias("taken"))


def game_library(catalog: DataFrame, presence: DataFrame, show: str) -> DataFrame:
    """Per game (date, home, away): links of its full and condensed clips, and which kind is published.

    Crawls that accepted the same clip list it once; a kind without clips has
    an empty list.  A kind is published when the video of one of its clips is
    in the output folder.
    """
    game = ["clip_date", "home_team_name", "away_team_name"]
    clips = with_file_names(catalog.drop("crawl_id"), show).select(*game, "clip_type", "url", "video_file").distinct()
    output = presence.where("in_output").select(F.col("file_name").alias("video_file"), F.lit(True).alias("out"))
    found = clips.join(output, "video_file", "left")

    def links(kind):
        return F.array_sort(F.collect_set(F.when(F.col("clip_type") == kind, F.col("url"))))

    def published(kind):
        return F.bool_or((F.col("clip_type") == kind) & F.col("out").isNotNull())
    return found.groupBy(*game).agg(
        links(P.FULL_GAME).alias("full_clips"), links(P.CONDENSED_GAME).alias("condensed_clips"),
        published(P.FULL_GAME).alias("full_published"), published(P.CONDENSED_GAME).alias("condensed_published"))


def season_archive_report(plan: DataFrame) -> DataFrame:
    """Per season and clip type: clips, published, and pending downloads, thumbnails, moves."""
    def count_if(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")
    return plan.groupBy("year", "clip_type").agg(
        F.count(F.lit(1)).alias("clips"),
        count_if(F.col("published")).alias("published"),
        count_if(F.col("download")).alias("downloads"),
        count_if(F.col("thumbnail")).alias("thumbnails"),
        count_if(F.col("move_video") | F.col("move_thumbnail")).alias("moves"),
    )
