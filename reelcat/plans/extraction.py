"""Jobs over the fetched pages: extracted fields, card rules and page control.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.operators import cards as C
from reelcat.operators import clips as K
from reelcat.operators import paging as G
from reelcat.params import CATALOG_PAGES
from reelcat.plans.catalog import Inputs, kept_cards
from reelcat.sources import pages as S

# League word of the search query used for search addresses.
LEAGUE_WORD = "HANUL"

# DuckDB statements of the fetch and address jobs over the input tables as
# views; tests compare the Spark jobs with them.
REPEATED_FETCHES_SQL = """
SELECT 'search' AS kind, crawl_id || '#' || CAST(page_no AS VARCHAR) AS page_key,
       count(*) AS fetches, count(DISTINCT html) AS bodies
FROM search_pages GROUP BY crawl_id, page_no HAVING count(*) >= 2
UNION ALL
SELECT 'detail' AS kind, url AS page_key, count(*) AS fetches, count(DISTINCT html) AS bodies
FROM detail_pages GROUP BY url HAVING count(*) >= 2
"""

SEARCH_ADDRESSES_SQL = """
SELECT run_type, page_no,
       'https://tv.example.org/search/clip?query='
       || url_encode(CASE run_type WHEN 'full_game' THEN '"풀영상" "HANUL리그"'
                                   WHEN 'condensed_game' THEN '"[전체HL]" "HANUL리그"' END)
       || '&sort=date&isTag=false&page=' || CAST(page_no AS VARCHAR) AS url
FROM (SELECT DISTINCT run_type, page_no FROM search_pages)
"""


def _all_cards(spark, tables_dir) -> DataFrame:
    """Cards of all fetched pages, from the parsed pages that jobs share."""
    return S.cards_of(Inputs(spark, tables_dir).page_facts()).drop("fetched_at")


def extract_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per result card of each fetched search page, with its four raw strings."""
    return S.extract_cards(Inputs(spark, tables_dir).search_pages())


def extract_detail_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date text shown on each fetched clip page (earliest fetch with a body)."""
    return S.extract_detail_dates(Inputs(spark, tables_dir).t("detail_pages"))


def extract_paging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current and last page numbers from each search page's pager."""
    return S.extract_paging(Inputs(spark, tables_dir).search_pages())


def page_budget(spark: SparkSession, tables_dir: str, budget: int = CATALOG_PAGES) -> DataFrame:
    """Pages each crawl follows from page 1 within the page budget."""
    return G.page_budget(Inputs(spark, tables_dir).page_facts(budget), budget)


def classify_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full game, condensed game or unknown per card title, with the full-game aliases."""
    return C.classify_titles(_all_cards(spark, tables_dir))


def canonicalize_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical clip link, clip id and channel path of each card."""
    return C.canonicalize_links(_all_cards(spark, tables_dir))


def parse_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's duration in seconds."""
    return C.parse_durations(_all_cards(spark, tables_dir))


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clip page's date as a calendar date and its parts."""
    return Inputs(spark, tables_dir).dates()


def undated_clips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clip pages whose date text cannot be read."""
    return K.undated_clips(Inputs(spark, tables_dir).detail_dates())


def malformed_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards with no title, no usable link or no readable duration."""
    return C.malformed_cards(C.card_fields(_all_cards(spark, tables_dir)))


def resolve_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long team names of the aliases in each full-game title."""
    inputs = Inputs(spark, tables_dir)
    return C.resolve_aliases(C.classify_titles(_all_cards(spark, tables_dir)), inputs.aliases())


def resolve_channel_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home team of each condensed-game card from its uploader channel."""
    inputs = Inputs(spark, tables_dir)
    return C.resolve_channel_team(C.card_fields(_all_cards(spark, tables_dir)), inputs.channels())


def build_clips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undated clip records of all well-formed cards (no page budget)."""
    inputs = Inputs(spark, tables_dir)
    fields = C.card_fields(_all_cards(spark, tables_dir))
    return C.build_clips(fields, inputs.aliases(), inputs.channels()).select(*C.CLIP_COLUMNS)


def _budget_clips(spark, tables_dir) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    fields = C.card_fields(kept_cards(inputs, CATALOG_PAGES))
    return C.build_clips(fields, inputs.aliases(), inputs.channels()).select(*C.CLIP_COLUMNS)


def dedupe_clips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clip per crawl and canonical link, the first listed (budget of 5 pages)."""
    return K.dedupe_clips(_budget_clips(spark, tables_dir))


def duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards dropped as repeats of a clip their crawl listed earlier."""
    return K.duplicate_listings(_budget_clips(spark, tables_dir))


def attach_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated clips with their clip page's date parts."""
    inputs = Inputs(spark, tables_dir)
    dated = K.attach_dates(K.dedupe_clips(_budget_clips(spark, tables_dir)), inputs.dates())
    return dated.select(*C.CLIP_COLUMNS, "year", "month", "day")


def search_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search address for each run type and page number in the crawls."""
    return G.search_urls(Inputs(spark, tables_dir).t("search_pages", "run_type", "page_no"), LEAGUE_WORD)


def crawl_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search pages still due per crawl, and clip pages never fetched with a body."""
    inputs = Inputs(spark, tables_dir)
    facts = inputs.page_facts()
    search = G.due_search_pages(inputs.t("search_pages", "crawl_id", "run_type", "fetched_at"), facts, LEAGUE_WORD)
    fields = C.card_fields(S.cards_of(G.kept_pages(facts, None)))
    urls = fields.where(F.col("malformed_reason").isNull()).select("url").distinct()
    fetched = inputs.detail_dates().select("url")  # one row per page with a body
    detail = (urls.join(fetched, "url", "left_anti")
              .select(F.lit("detail").alias("kind"), F.lit(None).cast("string").alias("crawl_id"),
                      F.lit(None).cast("string").alias("run_type"), F.lit(None).cast("int").alias("page_no"),
                      "url"))
    return search.unionByName(detail)


def _fetch_summary(df: DataFrame, kind: str) -> DataFrame:
    # Bodies are compared by two independent hashes and the length, so the
    # distinct count never has to shuffle the bodies themselves.
    return (df.groupBy("page_key")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count_distinct(F.xxhash64("html"), F.hash("html"), F.length("html")).alias("bodies"))
            .where(F.col("fetches") >= 2)
            .select(F.lit(kind).alias("kind"), "page_key", "fetches", "bodies"))


def repeated_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages fetched more than once, with fetch count and number of distinct bodies."""
    inputs = Inputs(spark, tables_dir)
    search = inputs.t("search_pages", "crawl_id", "page_no", "html").select(
        F.concat("crawl_id", F.lit("#"), F.col("page_no").cast("string")).alias("page_key"), "html")
    detail = inputs.t("detail_pages", "url", "html").select(F.col("url").alias("page_key"), "html")
    return _fetch_summary(search, "search").unionByName(_fetch_summary(detail, "detail"))
