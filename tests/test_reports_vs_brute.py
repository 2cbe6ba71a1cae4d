"""Report, archive and intermediate jobs against row-by-row versions built on ``brute``.

Runs on the sf0.01 tables and on the small "odd" tables.
"""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from reelcat.plans import  reports


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def _sorted(rows):
    return sorted(rows, key=repr)


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


CAT = ["crawl_id", "clip_id", "clip_type", "url", "length", "channel_path", "home_team_name",
       "away_team_name", "year", "month", "day"]


def _landed_cards(tables):
    rows = pq.read_table(f"{tables}/landed_cards.parquet").to_pylist()
    return [dict(r, seen_at=r["landed_at"]) for r in rows]


def test_listing_disagreements(spark, sf0001):
    import os
    import shutil
    import tempfile
    import pyarrow as pa
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in os.listdir(sf0001):
        if name.endswith(".parquet") and name != "landed_cards.parquet":
            shutil.copy(os.path.join(sf0001, name), folder)
    landed = pq.read_table(f"{sf0001}/landed_cards.parquet")
    row = landed.slice(0, 1).to_pylist()[0]
    # Made-up deliveries of one new clip: same link (other host and query), other title or duration.
    extra = [dict(row, href="/v/77777777", title="JB-누리 풀영상", length_text="3:01:00"),
             dict(row, href="https://m.tv.example.org/v/77777777?x=1", title="JB-누리 풀영상", length_text="03:01:00"),
             dict(row, href="/v/77777777#t", title="JB-바다 풀영상", length_text="3:01:00"),
             dict(row, href="/v/88888888", title="[전체HL] a", length_text="7:24"),
             dict(row, href="/v/88888888?y", title="[전체HL] a", length_text="7:25")]
    pq.write_table(pa.concat_tables([landed, pa.Table.from_pylist(extra, schema=landed.schema)]),
                   f"{folder}/landed_cards.parquet")
    got = {r["url"]: (r["listings"], r["titles"], r["lengths"])
           for r in reports.listing_disagreements(spark, folder).collect()}
    assert got == {"https://tv.example.org/v/77777777": (3, 2, 1), "https://tv.example.org/v/88888888": (2, 1, 2)}


def _percentile(values, p):
    """The value at rank ceil(p * n) of the sorted values (exact for small inputs)."""
    import math

    ordered = sorted(values)
    return ordered[max(0, math.ceil(p * len(ordered)) - 1)]
