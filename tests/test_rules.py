"""Small, hand-built cases for each rule: titles, links, durations, dates, the
HTML walker, run parameters, the nine validation rules, file names and the
archive plan, the opponent lookup, the page budget and the CSV feed.

All names, links and pages here are made up for the tests.
"""

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from reelcat import profile as P
from reelcat.functions import expressions as X
from reelcat.operators import archive as A
from reelcat.operators import clips as K
from reelcat.operators.paging import kept_pages
from reelcat.operators.validate import Requested, label_rejects
from reelcat.plans.catalog import fill_condensed_opponents
from reelcat.plans import sinks
from reelcat.session import new_run_dir
from reelcat.sources.html_fields import parse_detail_date, parse_search_page


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


# ---------------------------------------------------------------- titles

@pytest.mark.parametrize("title,ctype,away,home", [
    ("JB-누리 풀영상", P.FULL_GAME, "JB", "누리"),
    ("A-B-C 풀영상", P.UNKNOWN, None, None),
    ("JB-누리  풀영상", P.UNKNOWN, None, None),
    ("JB-누리 풀영상\n", P.UNKNOWN, None, None),
    ("JB X-누리 풀영상", P.UNKNOWN, None, None),
    ("JB-누리 풀영상 ", P.UNKNOWN, None, None),
    ("[전체HL] 누리 vs JB", P.CONDENSED_GAME, None, None),
    ("전체HL a", P.CONDENSED_GAME, None, None),
    ("[전체HL -a", P.CONDENSED_GAME, None, None),
    ("전체HL] -", P.CONDENSED_GAME, None, None),
    ("[전체HL]a", P.UNKNOWN, None, None),
    ("[전체HL] ", P.UNKNOWN, None, None),
    ("[전체HL] a\nb", P.UNKNOWN, None, None),
])
def test_titles(spark, title, ctype, away, home):
    df = spark.createDataFrame([(title,)], "t string")
    row = df.select(X.title_type("t"), X.title_alias("t", 1), X.title_alias("t", 2)).first()
    assert tuple(row) == (ctype, away, home)


# ---------------------------------------------------------------- links

def test_links(spark):
    hrefs = ["/v/1?q=a#f", "/v/5;p=1?x", "//h.example.net/v/6", "/v/2/list/3",
             "https://other.example.com/v/7?from=search", "v/8", "?only=query", None]
    df = spark.createDataFrame([(h,) for h in hrefs], "h string")
    rows = df.select(X.clip_id_of(X.link_path("h")), X.canonical_url(X.link_path("h"))).collect()
    assert [tuple(r) for r in rows] == [
        ("1", "https://tv.example.org/v/1"),
        ("5", "https://tv.example.org/v/5"),
        ("6", "https://tv.example.org/v/6"),
        ("2/list/3", "https://tv.example.org/v/2/list/3"),
        ("7", "https://tv.example.org/v/7"),
        ("v/8", "https://tv.example.org/v/8"),
        (None, None),
        (None, None),
    ]


def test_channel_path_keeps_slash_and_case(spark):
    got = _one_col(spark, ["/foxesvod/", "/FoxesVod?x=1", "https://tv.example.org/foxesvod#a"], X.link_path)
    assert got == ["/foxesvod/", "/FoxesVod", "/foxesvod"]


# ---------------------------------------------------------------- durations

def test_durations(spark):
    texts = ["2:30:00", "15:05", "75:99", "0:00", "45", "1:2:3:4", "a:b", "", None, "1: 2", "LIVE"]
    assert _one_col(spark, texts, X.duration_seconds) == [9000, 905, 4599, 0] + [None] * 7


def test_durations_round_trip(spark):
    seconds = [0, 59, 60, 3599, 3600, 9000, 86399, 400000]
    texts = [f"{s // 3600}:{s % 3600 // 60:02d}:{s % 60:02d}" for s in seconds]
    assert _one_col(spark, texts, X.duration_seconds) == seconds


# ---------------------------------------------------------------- dates

def test_dates(spark):
    texts = ["2020.05.16.", "2020-05-16", "2020/05/16", "2020. 5. 16.", "  2020.05.16.  ",
             "2020.02.30.", "junk", "3시간 전", "n/a", "", None, "2020.05.16..", "20.05.16", "0000.01.01"]
    want = [dt.date(2020, 5, 16)] * 5 + [None] * 9
    assert _one_col(spark, texts, X.date_from_text) == want


def test_dates_from_parts(spark):
    df = spark.createDataFrame([(2020, 5, 16), (2020, 2, 30), (0, 1, 1), (10000, 1, 1), (1, 1, 1), (None, 1, 1)],
                               "y int, m int, d int")
    got = [r[0] for r in df.select(X.date_from_parts("y", "m", "d")).collect()]
    assert got == [dt.date(2020, 5, 16), None, None, None, dt.date(1, 1, 1), None]


# ---------------------------------------------------------------- HTML walker

SEARCH_PAGE = """
<html><body>
<div class="recommend"><div class="thl"><div class="thl_a">
  <div class="inner"><dl><dt><a href="/v/999" title="outside">x</a></dt></dl></div>
</div></div></div>
<div id="clip_list">
 <div class="thl extra"><div class="thl_a">
  <a class="cds_thm" href="#"><img src=t.jpg><span class="tm_b">2:30:00</span></a>
  <div class="inner"><dl>
    <dt><a title="JB-누리 풀영상" href="/v/10?from=search&amp;x=1">ignored</a></dt>
    <dd><span class="ch_txt"><a href="/owlsvod">ignored</a></span></dd>
  </dl></div>
 </div></div>
 <div class="thl"><div class="thl_a">
  <div class="inner"><dl><dt><a href="/v/11" title="&#54400;영상">t</a></dt><dd>no channel</dd></dl></div>
 </div></div>
 <div class="thl"><div class="thl_ab"><div class="inner"><dl><dt><a href="/v/12" title="no">x</a></dt></dl></div></div></div>
</div>
<div id="clipPaging"><div class="paging_wrap">
  <strong class="page"><span class="num"> 1 </span></strong>
  <a data-page="3" class="btn next_end"></a>
</div></div>
</body></html>
"""


def test_search_page_walker():
    cards, current, last = parse_search_page(SEARCH_PAGE)
    assert cards == [
        ("JB-누리 풀영상", "/v/10?from=search&x=1", "2:30:00", "/owlsvod"),
        ("풀영상", "/v/11", None, None),
    ]
    assert (current, last) == (" 1 ", "3")


def test_search_page_without_cards_or_pager():
    assert parse_search_page("<div id='clip_list'></div>") == ([], None, None)
    assert parse_search_page("") == ([], None, None)
    assert parse_search_page("<p>broken <div") == ([], None, None)


@pytest.mark.parametrize("html,want", [
    ('<div id="clipInfoArea"><div class="watch_title"><div class="title_info">'
     '<span class="date">2020.05.16.</span></div></div></div>', "2020.05.16."),
    ('<div id="clipInfoArea"><div class="watch_title"><div class="title_info"><div class="title_info">'
     '<span class="date"> 2020-05-16 </span></div></div></div></div>', " 2020-05-16 "),
    ('<div id="clipInfoArea"><div class="watch_title"><span class="date">x</span></div></div>', None),
    ('<div id="clipInfoArea"><div class="watch_title"><div class="title_info">'
     '<span class="date"></span><span class="date">2</span></div></div></div>', None),
    ("<p>no date</p>", None),
])
def test_detail_page_walker(html, want):
    assert parse_detail_date(html) == want


# ---------------------------------------------------------------- run parameters

TODAY = dt.date(2020, 5, 20)


# ---------------------------------------------------------------- validation

CLIP_SCHEMA = ("clip_id string, clip_type string, url string, length bigint, channel_path string, "
               "home_team_name string, away_team_name string, year int, month int, day int")
GAME_DAY, LATER_DAY = dt.date(2021, 8, 7), dt.date(2021, 8, 24)


def _clip(number, clip_type, length, channel, home, away, day):
    return (str(number), clip_type, f"https://tv.example.org/v/{number}", length, channel, home, away,
            day.year, day.month, day.day)


FULL = _clip(501, "full_game", 9000, "/owlsvod", "Nuri Owls", "JB Foxes", GAME_DAY)
COND = _clip(502, "condensed_game", 900, "/foxesvod", "JB Foxes", "Nuri Owls", LATER_DAY)


def _channels(spark):
    return spark.createDataFrame([("/owlsvod", "Nuri Owls", False), ("/foxesvod", "JB Foxes", False),
                                  ("/hanulball", "Hanul Baseball League", True)],
                                 "channel_path string, team_name string, is_league boolean")


def _outcome(spark, record, params):
    clips = spark.createDataFrame([record], CLIP_SCHEMA)
    row = label_rejects(clips, _channels(spark), Requested(params)).first()
    return row["reject_code"], row["reject_message"]


def _with(record, **changes):
    names = [f.split()[0] for f in CLIP_SCHEMA.split(", ")]
    values = dict(zip(names, record))
    values.update(changes)
    return tuple(values[n] for n in names)


DAY = dt.timedelta(days=1)
CONDENSED_RUN = dict(clip_type="condensed_game", min_length=None, max_length=3600, start_date=LATER_DAY, end_date=LATER_DAY)


# ---------------------------------------------------------------- archive names and plan

SHOW = "Hanul Baseball League"


def test_file_names(spark):
    paths = A.archive_paths(spark.createDataFrame([FULL, COND], CLIP_SCHEMA), SHOW)
    rows = {r["clip_id"]: r for r in paths.collect()}
    assert rows["501"]["video_file"] == \
        "Hanul Baseball League - S2021E501 - 2021.08.07 - JB Foxes at Nuri Owls.mp4"
    assert rows["502"]["thumbnail_file"] == \
        "Hanul Baseball League - S2021E502 - 2021.08.24 - Nuri Owls at JB Foxes (condensed).jpg"
    assert rows["501"]["tmp_video"].startswith("tmp/")
    assert rows["501"]["output_thumbnail"].startswith("output/")


def test_media_tags(spark):
    paths = A.archive_paths(spark.createDataFrame([FULL], CLIP_SCHEMA), SHOW)
    tags = {r["tag"]: r["value"] for r in A.media_tags(paths, SHOW).collect()}
    assert tags == {"©ART": SHOW, "tvsh": SHOW, "©nam": "JB Foxes at Nuri Owls", "©day": "2021-08-07"}


def _expected_flags(vt, vo, tt, to, same):
    if same:
        vt = vo = vt or vo
        tt = to = tt or to
    download = not vt and not vo
    tag = vt or download
    thumbnail = tag and not tt and not to
    move_video = (not same) and tag and not vo
    move_thumbnail = (not same) and (tt or thumbnail) and not to
    return download, tag, thumbnail, move_video, move_thumbnail


@pytest.mark.parametrize("same", [False, True])
def test_archive_plan_all_file_states(spark, same):
    states = list(itertools.product([False, True], repeat=4))
    clips = [_with(FULL, clip_id=str(i), url=f"https://tv.example.org/v/{i}") for i in range(len(states))]
    paths = A.archive_paths(spark.createDataFrame(clips, CLIP_SCHEMA), SHOW)
    names = {r["clip_id"]: (r["video_file"], r["thumbnail_file"]) for r in paths.collect()}
    files = []
    for i, (vt, vo, tt, to) in enumerate(states):
        video, thumb = names[str(i)]
        for present, loc, name in ((vt, "tmp", video), (vo, "output", video), (tt, "tmp", thumb), (to, "output", thumb)):
            # An empty file counts as missing; add one next to each missing file.
            files.append((loc, name, 10 if present else 0))
    listing = spark.createDataFrame(files, "location string, file_name string, size_bytes bigint")
    plan = A.archive_plan(paths, A.scan_archive(listing), same_dirs=same).collect()
    got = {r["clip_id"]: tuple(r[c] for c in ("download", "tag", "thumbnail", "move_video", "move_thumbnail"))
           for r in plan}
    for i, state in enumerate(states):
        assert got[str(i)] == _expected_flags(*state, same), state
    dry = A.archive_plan(paths, A.scan_archive(listing), dry_run=True).collect()
    assert all(not any(r[c] for c in ("download", "tag", "thumbnail", "move_video", "move_thumbnail")) for r in dry)


# ---------------------------------------------------------------- opponent lookup

def test_opponent_is_that_of_the_first_feed_game(spark):
    feed = spark.createDataFrame(
        [(9, "Nuri Owls", "MK Stallions", GAME_DAY), (4, "Nuri Owls", "JB Foxes", GAME_DAY),
         (5, "DH Titans", None, LATER_DAY)],
        "feed_order bigint, home_team_name string, away_team_name string, clip_date date")
    dated = spark.createDataFrame(
        [("two games", "condensed_game", "Nuri Owls", GAME_DAY, None), ("no game", "condensed_game", "JB Foxes", GAME_DAY, None),
         ("no date", "condensed_game", "Nuri Owls", None, "kept"), ("no opponent", "condensed_game", "DH Titans", LATER_DAY, None),
         ("full game", "full_game", "Nuri Owls", GAME_DAY, "kept")],
        "url string, run_type string, home_team_name string, clip_date date, away_team_name string")
    got = {r["url"]: r["away_team_name"] for r in fill_condensed_opponents(dated, feed).collect()}
    assert got == {"two games": "JB Foxes", "no game": "Unknown Team", "no date": "kept", "no opponent": None, "full game": "kept"}


def test_a_text_node_ends_at_the_next_tag():
    page = '<div id="clipInfoArea"><div class="watch_title"><div class="title_info"><span class="date">2020.05.16 < x<b>y</b></span>'
    assert parse_detail_date(page) == "2020.05.16 < x"


# ---------------------------------------------------------------- page budget

def test_page_budget(spark):
    rows = [("c1", p, p, 9) for p in (1, 2, 4)]
    rows += [("c2", p, p, 3) for p in (1, 2, 3)]
    rows += [("c3", 1, 1, None), ("c3", 2, 2, 5)]
    rows += [("c4", 2, 2, 5)]
    rows += [("c5", p, p, 99) for p in range(1, 9)]
    facts = spark.createDataFrame(rows, "crawl_id string, page_no int, current_page int, last_page int")
    kept = sorted(tuple(r) for r in kept_pages(facts, 5).select("crawl_id", "page_no").collect())
    assert kept == [("c1", 1), ("c1", 2), ("c2", 1), ("c2", 2), ("c2", 3), ("c3", 1)] + \
        [("c5", p) for p in range(1, 6)]
    unlimited = kept_pages(facts, 0).where("crawl_id = 'c5'").count()
    assert unlimited == 8


# ---------------------------------------------------------------- CSV feed

def test_feed_round_trip(spark):
    tricky = _with(FULL, home_team_name='Nuri "Owls" ', away_team_name="", channel_path=" /owlsvod")
    rows = [("c1", 1, 0) + FULL, ("c1", 1, 1) + tricky, ("c0", 2, 5) + COND]
    catalog = spark.createDataFrame(rows, "crawl_id string, page_no int, pos int, " + CLIP_SCHEMA)
    path = sinks.write_feed(catalog, f"{new_run_dir(spark, 'test_feed')}/feed")
    back = sinks.read_csv_feed(spark, path)
    feed = K.read_feed(back).orderBy("feed_order").collect()
    assert [r["clip_id"] for r in feed] == ["502", "501", "501"]
    assert feed[2]["home_team_name"] == 'Nuri "Owls" '
    assert feed[2]["away_team_name"] == ""
    assert feed[2]["channel_path"] == " /owlsvod"
    assert feed[1]["length"] == 9000 and feed[1]["clip_date"] == GAME_DAY


def test_text_before_the_first_tag_is_no_field():
    assert parse_detail_date("\n  <p>no date</p>") is None
    assert parse_search_page("\n<div id='clipPaging'></div>") == ([], None, None)



def test_utc_day_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 5, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
        assert df.select(X.utc_day("t")).first()[0] == dt.date(2021, 5, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


# ------------------------------------------------------- extraction health

def _page(cards, pager=True):
    """A made-up search page with the given (title, href, length) cards."""
    items = "".join(
        '<div class="thl"><div class="thl_a"><a class="cds_thm"><span class="tm_b">'
        f'{length}</span></a><div class="inner"><dl><dt><a title="{title}"'
        + (f' href="{href}"' if href is not None else "")
        + '>t</a></dt></dl></div></div></div>'
        for title, href, length in cards)
    paging = ('<div id="clipPaging"><div class="paging_wrap"><strong class="page"><span class="num">1'
              '</span></strong><a class="next_end" data-page="3">end</a></div></div>') if pager else ""
    return f'<html><body><div id="clip_list">{items}</div>{paging}</body></html>'


def test_extraction_health_counts_broken_pages(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from reelcat.plans import reports
    from reelcat.session import local_path, new_run_dir

    day = dt.datetime(2021, 6, 1, 12, tzinfo=dt.timezone.utc)
    # Made up for the test: one good page, one with a card that has no link,
    # one without cards, one without a pager, one failed fetch, and a later
    # refetch of the good page that does not count.
    pages = [
        ("c1", "full_game", 1, day, _page([("A-B 풀영상", "/v/1", "3:00:00"), ("A-B 풀영상", "/v/2", "3:01:00")])),
        ("c1", "full_game", 2, day, _page([("A-B 풀영상", "/v/3", "3:00:00"), ("x", None, "1:00")])),
        ("c1", "full_game", 3, day, _page([])),
        ("c2", "condensed_game", 1, day, _page([("전체HL A", "/v/4", "10:00")], pager=False)),
        ("c2", "condensed_game", 2, day, None),
        ("c1", "full_game", 1, day + dt.timedelta(days=1), _page([])),
    ]
    folder = local_path(new_run_dir(spark, "test_extraction_health"))
    os.makedirs(folder)
    table = pa.table({
        "crawl_id": [p[0] for p in pages], "run_type": [p[1] for p in pages],
        "page_no": pa.array([p[2] for p in pages], pa.int32()),
        "fetched_at": pa.array([p[3] for p in pages], pa.timestamp("us", tz="UTC")),
        "html": [p[4] for p in pages]})
    pq.write_table(table, f"{folder}/search_pages.parquet")
    got = {(r["fetch_day"], r["run_type"]): tuple(r)[2:]
           for r in reports.extraction_health(spark, folder).collect()}
    assert got == {
        (dt.date(2021, 6, 1), "full_game"): (3, 1, 0, 4, 1),
        (dt.date(2021, 6, 1), "condensed_game"): (1, 0, 1, 1, 0),
    }
