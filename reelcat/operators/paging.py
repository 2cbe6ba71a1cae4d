"""Which search pages a crawl follows, and what it still has to fetch.

A crawler follows page k+1 only after reading page k's pager.  Rather than
walking each crawl's pages in order (a window over a whole crawl would put a
hot crawl in one task), the kept run is found with per-crawl aggregates:

* ``first_gap``: the smallest page number >= 1 that is missing;
* ``first_stop``: the smallest page whose pager does not continue;
* the budget.

Page k is kept when ``k < first_gap``, ``k <= first_stop`` and ``k <= budget``.
The aggregates combine map-side and leave one row per crawl.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat import profile as P
from reelcat.functions.expressions import percent_encode
from reelcat.operators.lookup import lookup_side

# Most crawls whose page limits are broadcast: about 40 bytes per crawl, so
# the broadcast table stays near 10 MB per executor.  Above it, the join
# shuffles and adaptive execution splits a hot crawl's partition.
CRAWLS_BROADCAST_MAX = 250_000


def _continues(current="current_page", last="last_page"):
    cur, lst = F.col(current), F.col(last)
    return cur.isNotNull() & lst.isNotNull() & (cur != lst)


def crawl_limits(facts: DataFrame, budget: int | None) -> DataFrame:
    """One row per crawl: ``(crawl_id, keep_through)``, the last page kept."""
    pages = facts.where(F.col("page_no") >= 1).select("crawl_id", "page_no", "current_page", "last_page")
    present = pages.select("crawl_id", "page_no")
    candidates = (present.select("crawl_id", (F.col("page_no") + 1).alias("page_no"))
                  .unionByName(present.select("crawl_id", F.lit(1).alias("page_no")))
                  )
    gaps = (candidates.join(present, ["crawl_id", "page_no"], "left_anti")
            .groupBy("crawl_id").agg(F.min("page_no").alias("first_gap")))
    stops = (pages.groupBy("crawl_id")
             .agg(F.min(F.when(~_continues(), F.col("page_no"))).alias("first_stop")))
    limit = F.least(F.col("first_gap") - 1, F.coalesce("first_stop", F.col("first_gap")))
    if budget is not None and budget > 0:
        limit = F.least(limit, F.lit(budget))
    return stops.join(gaps, "crawl_id", "left").select("crawl_id", limit.alias("keep_through"))


def kept_pages(facts: DataFrame, budget: int | None) -> DataFrame:
    """Page facts of the pages each crawl would have followed within ``budget``.

    A budget of ``None``, 0 or below means unlimited.
    """
    # One row per crawl: broadcast it when the crawl count allows, so the page
    # facts never shuffle by crawl (one crawl may hold a large share of pages);
    # beyond that, adaptive execution splits a skewed crawl's partition.
    limits = lookup_side(crawl_limits(facts, budget), max_rows=CRAWLS_BROADCAST_MAX)
    return (facts.join(limits, "crawl_id", "inner")
            .where((F.col("page_no") >= 1) & (F.col("page_no") <= F.col("keep_through")))
            .drop("keep_through"))


def page_budget(facts: DataFrame, budget: int | None) -> DataFrame:
    """``(crawl_id, run_type, page_no)`` of the kept pages."""
    return kept_pages(facts, budget).select("crawl_id", "run_type", "page_no")


def search_url(run_type, page_no, league: str):
    """Percent-encoded search address of one run type and page."""
    rt = F.col(run_type) if isinstance(run_type, str) else run_type
    query = F.when(rt == P.FULL_GAME, F.lit(P.SEARCH_QUERY[P.FULL_GAME].format(league=league))) \
        .when(rt == P.CONDENSED_GAME, F.lit(P.SEARCH_QUERY[P.CONDENSED_GAME].format(league=league)))
    page = F.col(page_no) if isinstance(page_no, str) else page_no
    return F.concat(F.lit(P.SITE_ROOT + P.SEARCH_PATH + "?query="), percent_encode(query),
                    F.lit(P.SEARCH_FIXED_PARAMS), page.cast("string"))


def search_urls(search_pages: DataFrame, league: str) -> DataFrame:
    """The search address of every ``(run_type, page_no)`` seen in the crawls."""
    pairs = search_pages.select("run_type", "page_no").distinct()
    return pairs.select("run_type", "page_no", search_url("run_type", "page_no", league).alias("url"))


def due_search_pages(search_pages: DataFrame, facts: DataFrame, league: str) -> DataFrame:
    """Next search page of every unfinished crawl (page 1 when none was read).

    ``search_pages`` supplies every crawl and the run type of its earliest
    fetch (its light columns only), ``facts`` the parsed pages with a body.  A
    broken pager ends a crawl.  A page whose fetch failed counts as not
    fetched, so it is due again.
    """
    crawls = search_pages.groupBy("crawl_id").agg(
        F.min(F.struct("fetched_at", "run_type"))["run_type"].alias("first_type"))
    kept = kept_pages(facts, None)
    last_kept = (kept.groupBy("crawl_id")
                 .agg(F.max_by(F.struct("current_page", "last_page", "run_type"), F.col("page_no")).alias("p")))
    joined = crawls.join(last_kept, "crawl_id", "left")
    cur, lst = F.col("p.current_page"), F.col("p.last_page")
    due = (F.when(F.col("p").isNull(), F.lit(1))
           .when(cur.isNotNull() & lst.isNotNull() & (cur != lst), cur + 1))
    return (joined.select("crawl_id", F.coalesce("p.run_type", "first_type").alias("run_type"), due.alias("page_no"))
            .where(F.col("page_no").isNotNull())
            .select(F.lit("search").alias("kind"), "crawl_id", "run_type", "page_no",
                    search_url("run_type", "page_no", league).alias("url")))
