"""Replayed daily runs, recovered clips and truncated videos, against row-by-row versions built on ``brute``."""

import datetime as dt
import re
import statistics

import pytest
from reelcat.operators.median import medians
from reelcat.plans import catalog_jobs, recovery, replay
from reelcat.plans.catalog import Inputs, crawl_stages, standard_params

KST = dt.timedelta(hours=9)
CATALOG = ["crawl_id", "clip_id", "clip_type", "url", "length", "channel_path", "home_team_name", "away_team_name",
           "year", "month", "day"]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _naive(ts):
    return ts.replace(tzinfo=None)


def test_condensed_runs_know_only_earlier_feeds(spark, tmp_path):
    day, at = dt.date(2021, 5, 16), lambda hour: dt.datetime(2021, 5, 16, hour)
    clip = lambda crawl, kind, hour, pos, away: (
        crawl, kind, 1, pos, f"u{crawl}{pos}", str(pos), kind, 4000 if kind == "full_game" else 600, "/a", "A", away, day, 2021, 5, 16,
        at(hour), day)
    clips = spark.createDataFrame([
        clip("late", "full_game", 9, 0, "C"), clip("early", "full_game", 3, 1, "B"), clip("before", "condensed_game", 2, 0, None),
        clip("same", "condensed_game", 3, 0, None), clip("after", "condensed_game", 10, 0, None)],
        "crawl_id string, run_type string, page_no int, pos int, url string, clip_id string, clip_type string, length bigint, "
        "channel_path string, home_team_name string, away_team_name string, clip_date date, year int, month int, day int, "
        "started_at timestamp, run_day date")
    channels = spark.createDataFrame([("/a", "A", False)], "channel_path string, team_name string, is_league boolean")
    taken = replay.replay_runs(clips, clips.select("crawl_id", "started_at").distinct(), channels, str(tmp_path / "feeds"))
    assert _rows(taken.select("crawl_id", "away_team_name")) == [("after", "B"), ("early", "B"), ("late", "C")]


def test_page_days(spark):
    at = lambda hour: dt.datetime(2021, 5, 16, hour)
    fetches = [("shown", at(1), "3시간 전"), ("shown", at(2), "2021.05.14."), ("shown", at(2), "2021.05.13."), ("shown", at(3), "2021.05.01."),
               ("hours", at(1), " 11시간 전 "), ("hours", at(5), "1분 전"), ("days", at(15), "9999일 전"), ("night", at(15), "0분 전"),
               ("none", at(1), "12345분 전"), ("none", at(1), "3 시간 전"), ("none", at(1), None), ("none", at(1), "2021.02.30.")]
    days = recovery.page_days(spark.createDataFrame(fetches, "url string, fetched_at timestamp, date_text string"))
    assert dict(map(tuple, days.collect())) == {
        "shown": dt.date(2021, 5, 13), "hours": dt.date(2021, 5, 15), "none": None, "night": dt.date(2021, 5, 17),
        "days": dt.date(2021, 5, 17) - dt.timedelta(days=9999)}


def test_medians(spark):
    groups = {"odd": [5.0, 1.0, 3.0], "even": [4.0, 1.0, 2.0, 10.0], "one": [7.0], "same": [2.0] * 9 + [1.0, 5.0],
              "many": [float(i * 7919 % 30_011) for i in range(30_000)]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("odd", None), ("null", None)]
    got = medians(spark.createDataFrame(rows, "k string, v double"), "k", "v")
    assert dict(map(tuple, got.collect())) == {k: statistics.median(v) for k, v in groups.items()}


def test_catalog_runs_leave_their_outcome_counts(spark, tables, tmp_path):
    stages = crawl_stages(Inputs(spark, tables), standard_params())
    paths = catalog_jobs.run_catalog(spark, stages, str(tmp_path / "run"), with_feed=False)
    assert _rows(spark.read.parquet(paths["outcomes"])) == _rows(catalog_jobs.reject_summary(spark, tables))
