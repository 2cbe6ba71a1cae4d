"""Each fetched page is parsed once, whichever jobs need it."""

import shutil

import pyarrow as pa
import pytest

from reelcat import session
from reelcat.plans import catalog_jobs, reports, sinks
from reelcat.plans.catalog import Inputs
from reelcat.sources import html_fields, pages


@pytest.fixture
def parses(spark, monkeypatch, tmp_path):
    """Rows of each parse that jobs make, starting without any parsed pages."""
    monkeypatch.setattr(session, "_shared_root", lambda spark: str(tmp_path / "shared"))
    counts, write = [], sinks.write_table

    def counting(df, path, *args, **kwargs):
        write(df, path, *args, **kwargs)
        if "/parsed_pages/" in path and "/rows/" in path:
            counts.append(spark.read.parquet(path).count())
        return path
    monkeypatch.setattr(sinks, "write_table", counting)
    return counts


def test_a_second_job_parses_no_page(spark, sf001, parses):
    first = catalog_jobs.full_game_catalog(spark, sf001).collect()
    assert len(parses) == 2
    assert sorted(catalog_jobs.full_game_catalog(spark, sf001).collect()) == sorted(first)
    catalog_jobs.condensed_game_catalog(spark, sf001)
    assert len(parses) == 2
    reports.clip_sightings(spark, sf001).collect()  # needs pages beyond the usual budget too
    assert len(parses) == 3 and all(parses)


def test_only_new_files_are_parsed_and_removed_ones_are_forgotten(spark, parses, tmp_path):
    table = tmp_path / "tables" / "detail_pages.parquet"

    def land(name, *rows):  # clip pages made up for the test
        pages = [(url, f"<html>{date}</html>") for url, date in rows]
        df = spark.createDataFrame(pages, "url string, html string").selectExpr(
            "url", "timestamp'2020-01-01' as fetched_at", "html")
        df.coalesce(1).write.parquet(str(tmp_path / name))
        table.mkdir(parents=True, exist_ok=True)
        part = next((tmp_path / name).glob("part-*.parquet"))
        shutil.copy(part, table / f"{name}.parquet")

    def urls():
        return sorted(r.url for r in Inputs(spark, str(tmp_path / "tables")).detail_dates().collect())

    land("one", ("a", "2020.01.01"), ("b", "2020.01.02"))
    assert urls() == ["a", "b"] and parses == [2]
    land("two", ("c", "2020.01.03"))
    assert urls() == ["a", "b", "c"] and parses == [2, 1]
    land("three", ("d", "2020.01.04"), ("e", "2020.01.04"), ("f", "2020.01.04"))
    (table / "one.parquet").write_bytes((table / "three.parquet").read_bytes())
    assert urls() == ["c", "d", "e", "f"] and parses == [2, 1, 6]


@pytest.mark.parametrize("parse, reader, columns", [
    (pages._parse_search_batches, "parse_search_page", ["crawl_id", "run_type", "page_no", "fetched_at", "body_hash", "file", "html"]),
    (pages._parse_detail_batches, "parse_detail_date", ["url", "fetched_at", "body_hash", "file", "html"])])
def test_a_task_holds_few_pages_at_a_time(monkeypatch, parse, reader, columns):
    """Results leave before the next pages of a large batch are read; the pages are made up."""
    read, original = [], getattr(html_fields, reader)
    monkeypatch.setattr(html_fields, reader, lambda html: read.append(html) or original(html))
    rows = pa.record_batch([pa.array([str(i) for i in range(1000)])] * len(columns), names=columns)
    given = 0
    for part in parse(iter([rows])):
        given += part.num_rows
        assert len(read) == given <= 1000 and part.num_rows <= pages.PAGES_AT_ONCE
        assert part.column(0).to_pylist()[-1] == str(given - 1)
    assert given == 1000
