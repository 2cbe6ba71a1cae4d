"""Properties that must hold whatever the data.

* validation accepts exactly the clips that all six single-rule filters keep;
* the opponent lookup never changes the number of clips;
* titles, durations and links agree with Python's own ``re`` and ``urllib``
  on generated text;
* after a plan has been carried out, planning again finds nothing to do.
"""

import re
import urllib.parse

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelcat.functions import expressions as X
from reelcat.operators import archive as A
from reelcat.plans import archive_jobs, catalog_jobs, extraction

KEY = ["crawl_id", "url"]


def _keys(df):
    return {tuple(r) for r in df.select(*KEY).collect()}


def test_validation_is_the_conjunction_of_the_filters(spark, sf001):
    labelled = catalog_jobs.validate_clips(spark, sf001)
    accepted = _keys(labelled.where(F.col("reject_code").isNull()))
    kept = None
    for job in (catalog_jobs.filter_type, catalog_jobs.filter_length, catalog_jobs.filter_channel,
                catalog_jobs.filter_date_window, catalog_jobs.filter_known_teams):
        keys = _keys(job(spark, sf001))
        kept = keys if kept is None else kept & keys
    assert accepted == kept
    assert labelled.count() == extraction.attach_dates(spark, sf001).count()


def test_opponent_lookup_keeps_row_count(spark, sf001):
    dated = extraction.attach_dates(spark, sf001).where(F.col("run_type") == "condensed_game")
    assert catalog_jobs.fill_opponent(spark, sf001).count() == dated.count()


# Characters that matter to the title, duration and link rules, plus others.
TITLE_CHARS = st.sampled_from(list("AJB누리-[]전체HL풀영상  \n\t-x1"))
FULL = re.compile(r"([^\-\s]+)-([^\-\s]+) 풀영상")
COND = re.compile(r"\[?전체HL\]? -?(.+)")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(TITLE_CHARS, max_size=12), min_size=50, max_size=50))
def test_titles_match_python(spark, titles):
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [tuple(r) for r in df.select(X.title_type("t"), X.title_alias("t", 1), X.title_alias("t", 2)).collect()]
    for t, row in zip(titles, got):
        m = FULL.fullmatch(t)
        if m:
            want = ("full_game", m.group(1), m.group(2))
        elif COND.fullmatch(t):
            want = ("condensed_game", None, None)
        else:
            want = ("unknown", None, None)
        assert row == want, t


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(st.sampled_from(list("0123:9a ")), max_size=9), min_size=50, max_size=50))
def test_durations_match_python(spark, texts):
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(X.duration_seconds("t")).collect()]
    for t, v in zip(texts, got):
        parts = t.split(":")
        ok = len(parts) in (2, 3) and all(re.fullmatch(r"[0-9]+", p) for p in parts)
        if ok:
            nums = [int(p) for p in parts]
            nums = [0] * (3 - len(nums)) + nums
            assert v == nums[0] * 3600 + nums[1] * 60 + nums[2], t
        else:
            assert v is None, t


LINK_PARTS = st.sampled_from(["/v/", "v/", "12", "//h.example.net", "https:", "?q=1", "#f", ";p=2", "/", "list",
                              "/v/3", "a b", "%20"])


def _urllib_path(link):
    """urllib's path of ``link``, with ;params dropped whatever the scheme.

    urllib splits off ;params only for schemes it knows (``uses_params``), so
    for ``listhttps:;p=2`` it keeps ``;p=2``.  The link rule drops the final
    ;params segment for every scheme, as urllib does for the ones it knows.
    """
    parsed = urllib.parse.urlparse(link)
    path = parsed.path
    if parsed.scheme not in urllib.parse.uses_params:
        semi = path.find(";", path.rfind("/") + 1)
        if semi >= 0:
            path = path[:semi]
    return path


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(LINK_PARTS, max_size=5).map("".join), min_size=50, max_size=50))
def test_link_paths_match_urllib(spark, links):
    got = [r[0] for r in spark.createDataFrame([(u,) for u in links], "u string")
           .select(X.link_path("u")).collect()]
    for u, p in zip(links, got):
        assert p == _urllib_path(u), u


def test_params_dropped_for_any_scheme(spark):
    links = ["listhttps:;p=2", "https:;p=2", "x/a;p=2", "https://h/a;p=2/b", "ftp:a;b"]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in links], "u string")
           .select(X.link_path("u")).collect()]
    assert got == ["", "", "x/a", "/a;p=2/b", "a"]


def test_second_plan_after_carrying_out_the_first_is_empty(spark, sf001):
    plan = archive_jobs.archive_plan(spark, sf001).collect()
    files = {(r["location"], r["file_name"]): r["size_bytes"]
             for r in spark.read.parquet(f"{sf001}/archive_files.parquet").collect()}
    for p in plan:
        video, thumb = p["video_file"], p["thumbnail_file"]
        if p["download"]:
            files[("tmp", video)] = 100
        if p["thumbnail"]:
            files[("tmp", thumb)] = 10
        if p["move_video"]:
            files[("output", video)] = files.pop(("tmp", video))
        if p["move_thumbnail"]:
            files[("output", thumb)] = files.pop(("tmp", thumb))
    listing = spark.createDataFrame([(loc, name, size) for (loc, name), size in files.items()],
                                    "location string, file_name string, size_bytes bigint")
    paths = spark.createDataFrame([(p["url"], p["clip_id"], p["video_file"], p["thumbnail_file"], "x", 2020, None, "Home", "Away")
                                   for p in plan],
                                  "url string, clip_id string, video_file string, thumbnail_file string, "
                                  "clip_type string, year int, clip_date date, home_team_name string, away_team_name string")
    again = A.archive_plan(paths, A.scan_archive(listing)).collect()
    assert len(again) == len(plan)
    for r in again:
        assert not (r["download"] or r["thumbnail"] or r["move_video"] or r["move_thumbnail"]), r["video_file"]


# Made-up crawls: per page, whether it was fetched and what its pager shows
# (None for a missing pager number), with gaps and stops on both sides of the budget.
PAGE = st.tuples(st.booleans(), st.sampled_from([None, 1, 2, 3]), st.sampled_from([None, 3, 9]))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(PAGE, min_size=1, max_size=9), min_size=1, max_size=12),
       st.integers(min_value=1, max_value=6))
def test_pages_past_the_budget_never_change_what_is_kept(spark, crawls, budget):
    from reelcat.operators.paging import kept_pages

    rows = [(f"c{i}", "full_game", p + 1, cur, last)
            for i, pages in enumerate(crawls)
            for p, (fetched, cur, last) in enumerate(pages) if fetched]
    if not rows:
        return
    facts = spark.createDataFrame(
        rows, "crawl_id string, run_type string, page_no int, current_page int, last_page int")

    def kept(df):
        return sorted(tuple(r) for r in kept_pages(df, budget).select("crawl_id", "page_no").collect())

    assert kept(facts.where(F.col("page_no") <= budget)) == kept(facts)
