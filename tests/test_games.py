"""Jobs about games rather than clips, against row-by-row versions built on ``brute``."""

import datetime as dt

import pytest
from reelcat.operators import archive as A
from reelcat.plans import archive_run, sinks

SHOW_FILE = "{show} - S{c[year]}E{c[clip_id]} - {c[clip_date]:%Y.%m.%d} - {c[away_team_name]} at {c[home_team_name]}"


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _sorted(rows):
    return sorted(rows, key=repr)


def _video(clip, show):
    mark = " (condensed)" if clip["clip_type"] == "condensed_game" else ""
    return SHOW_FILE.format(show=show, c=clip) + mark + ".mp4"


def _game(clip):
    return clip["clip_date"], clip["home_team_name"], clip["away_team_name"]


@pytest.mark.parametrize("bad", [{"team_name": "No Such Team"}, {"start_date": "June 1"}, {"max_num_pages": "many"}])
def test_archive_run_refuses_bad_arguments_before_reading_pages(spark, odd, tmp_path, bad):
    for name in ("team_aliases", "team_channels"):  # there are no pages to read
        (tmp_path / f"{name}.parquet").symlink_to(f"{odd}/{name}.parquet")
    with pytest.raises(ValueError):
        archive_run.archive_games(spark, str(tmp_path), {}, bad, str(tmp_path / "a"), str(tmp_path / "b"))
    assert not (tmp_path / "a").exists()


def test_archive_renames(spark):
    paths = spark.createDataFrame(
        [("7", "L - S2021E7 - new.mp4", "L - S2021E7 - new.jpg"), ("a - b", "L - S2021Ea - b - x.mp4", "L - S2021Ea - b - x.jpg")],
        "clip_id string, video_file string, thumbnail_file string")
    files = spark.createDataFrame(
        [("tmp", "L - S2021E7 - old.mp4", 5), ("tmp", "L - S2021E7 - new.mp4", 5), ("output", "L - S2020E7 - .jpg", 1),
         ("output", "L - S2021E7 - empty.mp4", 0), ("tmp", "L - S2021E7 - old.MP4", 5), ("tmp", "L - S21E7 - old.mp4", 5),
         ("tmp", "L - S2021E8 - old.mp4", 5), ("tmp", "L - S2021E7.mp4", 5), ("tmp", "L - S2021Ea - b - y - z.mp4", 5)],
        "location string, file_name string, size_bytes long")
    assert _rows(A.archive_renames(files, paths, "L")) == _sorted([
        ("tmp", "L - S2021E7 - old.mp4", "L - S2021E7 - new.mp4", True),
        ("output", "L - S2020E7 - .jpg", "L - S2021E7 - new.jpg", False),
        ("tmp", "L - S2021Ea - b - y - z.mp4", "L - S2021Ea - b - x.mp4", False)])


def test_feed_of_several_files_keeps_name_and_line_order(spark, tmp_path):
    for name, ids in (("c.csv", "56"), ("a.csv", "12" * 500), ("b.csv", "34")):  # sizes differ from name order
        (tmp_path / name).write_text("clip_id\n" + "".join(f"{i}\n" for i in ids))
    feed = sinks.read_csv_feed(spark, str(tmp_path))
    assert "".join(r.clip_id for r in feed.orderBy("feed_line").collect()) == "12" * 500 + "3456"


def test_written_feed_is_one_ordered_file(spark, tmp_path):
    clips = spark.range(5000).repartition(16).selectExpr(
        "'c' AS crawl_id", "CAST(id DIV 10 AS INT) AS page_no", "CAST(id % 10 AS INT) AS pos",
        *[f"CAST(id AS STRING) AS {c}" for c in sinks.FEED_FIELDS])
    sinks.write_feed(clips, str(tmp_path / "feed"))
    (part,) = (tmp_path / "feed").glob("*.csv")
    lines = part.read_text().splitlines()
    assert lines[0] == ",".join(sinks.FEED_FIELDS)
    assert [int(line.split(",")[0]) for line in lines[1:]] == list(range(5000))
