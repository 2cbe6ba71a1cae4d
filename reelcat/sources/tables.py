"""Readers for the input tables.

Each reader selects only the columns a job uses, so Parquet column pruning
and filter pushdown reach the scan.  Inputs live as ``<name>.parquet`` (a file
or a folder of files) under one tables folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_COLUMNS = {
    "search_pages": ("crawl_id", "run_type", "page_no", "fetched_at", "html"),
    "detail_pages": ("url", "fetched_at", "html"),
    "landed_cards": ("crawl_id", "run_type", "page_no", "pos", "title", "href",
                     "length_text", "channel_href", "landed_at"),
    "game_feed": ("feed_line", "clip_id", "clip_type", "url", "length", "channel_path",
                  "home_team_name", "away_team_name", "year", "month", "day"),
    "archive_files": ("location", "file_name", "size_bytes", "modified_at"),
    "thumbnail_failures": ("clip_id", "error", "failed_at"),
    "team_aliases": ("alias", "team_name"),
    "team_channels": ("channel_path", "team_name", "is_league"),
}

TABLE_SCHEMAS = {
    "search_pages": "crawl_id string, run_type string, page_no int, fetched_at timestamp, html string",
    "detail_pages": "url string, fetched_at timestamp, html string",
    "landed_cards": ("crawl_id string, run_type string, page_no int, pos int, title string, "
                     "href string, length_text string, channel_href string, landed_at timestamp"),
    "game_feed": ("feed_line bigint, clip_id string, clip_type string, url string, length string, "
                  "channel_path string, home_team_name string, away_team_name string, "
                  "year string, month string, day string"),
    "archive_files": "location string, file_name string, size_bytes bigint, modified_at timestamp",
    "thumbnail_failures": "clip_id string, error string, failed_at timestamp",
    "team_aliases": "alias string, team_name string",
    "team_channels": "channel_path string, team_name string, is_league boolean",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """One input table, restricted to ``columns`` (all known columns when none given)."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*(columns or TABLE_COLUMNS[name]))


class Tables:
    """Lazy access to the input tables of one tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __call__(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.dir, name, *columns)

    def path(self, name: str) -> str:
        return table_path(self.dir, name)
