"""Both catalogs, kept current while search pages and clip pages are still landing.

Pages land in any order: a later page of a crawl before an earlier one, a clip
page long before or after the card that lists it, a refetch before the first
fetch.  So nothing is decided for good when a page lands.  Three stored tables
carry what has landed so far: the earliest fetch of each search page, that of
each clip page, and the catalog.  Each batch of landed pages updates the first
two, then works out the catalog rows of the crawls it concerns anew, which
adds, corrects or withdraws clips.  Other crawls are not touched.

A crawl has at most a page budget of search pages to look at, so even one that
runs for years is worked out anew at a fixed cost.  A large batch concerns most
crawls, though.  So a run takes all that has landed as one batch: in several,
the same crawls would be worked out anew each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.functions.expressions import canonical_url, link_path
from reelcat.operators.paging import kept_pages
from reelcat.params import CATALOG_PAGES
from reelcat.plans import sinks
from reelcat.plans.bucketed_table import BucketedTable
from reelcat.plans.catalog import CATALOG_COLUMNS, Inputs, stages_from_cards, standard_params
from reelcat.session import new_run_dir
from reelcat.sources import pages as S
from reelcat.streaming.incremental import read_landed_stream, run_available

CATALOG_SCHEMA = ("crawl_id string, clip_id string, clip_type string, url string, length bigint, channel_path string, "
                  "home_team_name string, away_team_name string, year int, month int, day int")


def landed_pages(spark: SparkSession, search_pages: str, detail_pages: str, files_per_trigger: int | None) -> DataFrame:
    """Search pages and clip pages (without crawl_id) from two landing folders, as one stream."""
    search, clips = (read_landed_stream(spark, path, files_per_trigger, table, all_at_once=True).withColumn("kind", F.lit(kind))
                     for path, table, kind in ((search_pages, "search_pages", "search"), (detail_pages, "detail_pages", "clip")))
    return search.unionByName(clips, allowMissingColumns=True)


def earliest_fetches(fetches: DataFrame, page: list[str]) -> DataFrame:
    """One row per page: its earliest fetch."""
    rest = [c for c in fetches.columns if c not in page]
    first = fetches.groupBy(*page).agg(F.min_by(F.struct(*rest), F.struct("fetched_at", "body_hash")).alias("f"))
    return first.select(*page, "f.*").select(*fetches.columns)


class LiveCatalog:
    """The stored state and catalog under ``out_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str, buckets: int = 16) -> None:
        self.spark, self.out_dir = spark, out_dir
        self.inputs = Inputs(spark, tables_dir)
        self.search = BucketedTable(spark, f"{out_dir}/search_pages", S.SEARCH_FETCH_SCHEMA, ["crawl_id"], buckets)
        self.clips = BucketedTable(spark, f"{out_dir}/clip_pages", S.DETAIL_FETCH_SCHEMA, ["url"], buckets)
        self.catalog = BucketedTable(spark, f"{out_dir}/catalog", CATALOG_SCHEMA, ["crawl_id"], buckets)

    def _keep_earliest(self, table: BucketedTable, new: DataFrame, page: list[str], batch_id: int) -> None:
        buckets = table.buckets_of(new)
        if buckets:
            table.write(batch_id, buckets, earliest_fetches(table.before(batch_id, buckets).unionByName(new), page))

    def _listing(self, urls: DataFrame) -> DataFrame:
        """The crawls that list one of the clips."""
        links = self.search.read().select("crawl_id", F.explode("cards.href").alias("href"))
        return links.select("crawl_id", canonical_url(link_path("href")).alias("url")).join(urls, "url", "left_semi").select("crawl_id")

    def _rows_of(self, crawls: DataFrame, buckets: list[int]) -> DataFrame:
        """The catalog rows of the given crawls, from all that has landed."""
        facts = S.first_page_fetches(self.search.read(buckets).join(crawls, "crawl_id", "left_semi"))
        self.inputs.use_dates(S.first_detail_fetches(self.clips.read()))
        return stages_from_cards(S.cards_of(kept_pages(facts, CATALOG_PAGES)), self.inputs, standard_params()).catalog()

    def add(self, landed: DataFrame, batch_id: int) -> None:
        """Take in a batch of landed pages.  Repeating the latest batch changes nothing."""
        in_budget = F.col("page_no").between(1, CATALOG_PAGES)
        batch = new_run_dir(self.spark, "live_catalog_batch")
        search = sinks.stored(self.spark, S.search_page_fetches(landed.where((F.col("kind") == "search") & in_budget)),
                              f"{batch}/search")
        clips = sinks.stored(self.spark, S.detail_fetches(landed.where(F.col("kind") == "clip")), f"{batch}/clips")
        self._keep_earliest(self.search, search, ["crawl_id", "page_no"], batch_id)
        self._keep_earliest(self.clips, clips, ["url"], batch_id)
        concerned = sinks.stored(self.spark, search.select("crawl_id").unionByName(self._listing(clips.select("url"))).distinct(),
                                 f"{batch}/crawls")
        buckets = self.catalog.buckets_of(concerned)
        if buckets:
            others = self.catalog.before(batch_id, buckets).join(concerned, "crawl_id", "left_anti").select(*CATALOG_COLUMNS)
            self.catalog.write(batch_id, buckets, others.unionByName(self._rows_of(concerned, buckets)))


def run_live_catalog(spark: SparkSession, tables_dir: str, search_pages: str, detail_pages: str, out_dir: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Take in what has landed since the last run, and return the catalog as it now stands."""
    live = LiveCatalog(spark, tables_dir, out_dir)
    landed = landed_pages(spark, search_pages, detail_pages, files_per_trigger)
    run_available(landed.writeStream.foreachBatch(live.add), f"{out_dir}/checkpoint")
    return live.catalog.read().select(*CATALOG_COLUMNS)


def live_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both catalogs from search pages and clip pages read as streams; a second run resumes and finds nothing new."""
    out = new_run_dir(spark, "live_catalog")
    paths = [Inputs(spark, tables_dir).t.path(name) for name in ("search_pages", "detail_pages")]
    run_live_catalog(spark, tables_dir, *paths, out)
    return run_live_catalog(spark, tables_dir, *paths, out)
