"""Spark jobs that SQL can state exactly, compared with their DuckDB statements.

Each input table is registered in DuckDB as a view under its own name; the
job's rows and the statement's rows must be equal as multisets.
"""

import datetime as dt
import math
import os

import duckdb
import pytest

from reelcat.plans import archive_jobs, catalog_jobs, extraction, reports

CASES = {
    "scan_archive": (archive_jobs.scan_archive, archive_jobs.FILE_PRESENCE_SQL),
    "zero_byte_files": (archive_jobs.zero_byte_files, archive_jobs.EMPTY_FILES_SQL),
    "stale_temp_videos": (archive_jobs.stale_temp_videos, archive_jobs.VIDEOS_IN_BOTH_PLACES_SQL),
    "read_feed": (catalog_jobs.read_feed, catalog_jobs.USABLE_FEED_ROWS_SQL),
    "feed_quarantine": (catalog_jobs.feed_quarantine, catalog_jobs.DROPPED_FEED_ROWS_SQL),
    "feed_conflicts": (catalog_jobs.feed_conflicts, catalog_jobs.FEED_OPPONENT_CONFLICTS_SQL),
    "late_cards": (reports.late_cards, reports.LATE_CARDS_SQL),
    "repeated_fetches": (extraction.repeated_fetches, extraction.REPEATED_FETCHES_SQL),
    "search_urls": (extraction.search_urls, extraction.SEARCH_ADDRESSES_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_statement(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    job, sql = CASES[name]
    columns, want = duck(tables, sql)
    got = job(spark, tables).select(*columns).collect()
    assert len(got) == len(want)
    assert _sorted(got) == _sorted(want)
