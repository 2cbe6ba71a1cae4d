"""From crawled pages (or landed cards) to the validated clip catalog.

The chain, per crawl:

    search pages -> page facts -> page budget -> cards -> clip records
    -> one clip per (crawl, url) -> clip page dates -> [opponent from feed]
    -> first failed rule -> accepted catalog / rejects

Both run types go through one plan: each row's ``run_type`` picks its
requested clip type and bounds, and only condensed crawls take their opponent
from the full-game feed.  A job for one run type restricts the rows only after
deduplication: which fetch of a page counts, which pages a crawl follows and
which listing of a clip is first are decided over all fetched pages, whatever
run type a repeated fetch was made for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat import profile as P
from reelcat.operators import cards as C
from reelcat.operators import clips as K
from reelcat.operators.lookup import lookup_side
from reelcat.operators.paging import kept_pages
from reelcat.operators.validate import Requested, label_rejects
from reelcat.params import CATALOG_PAGES, RunParams, catalog_params
from reelcat.plans.parsed_pages import parsed_fetches
from reelcat.sources import pages as S
from reelcat.sources.tables import Tables

CATALOG_COLUMNS = ["crawl_id", "clip_id", "clip_type", "url", "length", "channel_path",
                   "home_team_name", "away_team_name", "year", "month", "day"]
REJECT_COLUMNS = ["crawl_id", "run_type", "page_no", "pos", "url", "reject_code", "reject_message"]


def standard_params(team_name=None, start_date=None, end_date=None) -> dict[str, RunParams]:
    """Parameters of the standing full-game and condensed-game runs."""
    extra = {}
    if start_date is not None:
        extra["start_date"] = start_date
    if end_date is not None:
        extra["end_date"] = end_date
    return {t: catalog_params(t, team_name=team_name, **extra) for t in P.RUN_TYPES}


class Inputs:
    """The input tables of a catalog run, read lazily with pruned columns.

    Pages are parsed once for all jobs (see :mod:`reelcat.plans.parsed_pages`).
    The fetch that counts of each page is picked and written once per
    ``Inputs`` on first use, as several steps read it (the page budget alone
    aggregates it three ways).  A lost executor thus never costs a parse.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self._facts: dict[bool, DataFrame] = {}
        self._detail_dates = None
        self._parsed_dir = None
        self._feed_source = None
        self._feed = None

    def search_pages(self) -> DataFrame:
        return self.t("search_pages")

    def _store(self, df: DataFrame, name: str) -> DataFrame:
        from reelcat.plans.sinks import stored
        from reelcat.session import new_run_dir
        if self._parsed_dir is None:
            self._parsed_dir = new_run_dir(self.spark, "parsed_pages")
        return stored(self.spark, df, f"{self._parsed_dir}/{name}")

    def page_facts(self, through: int | None = None) -> DataFrame:
        """One row per fetched search page (earliest fetch), stored on first use.

        ``through`` is the deepest page the caller can use: a crawl with a page
        budget never follows a page past it.  Pages within the usual budget and
        deeper ones are parsed apart, so usual runs never read nor parse the
        deeper ones (the ``page_no`` filter reaches the Parquet scan).  Callers
        still apply their own limit.
        """
        deep = through is None or not 0 < through <= CATALOG_PAGES
        if True in self._facts:
            return self._facts[True]
        if deep not in self._facts:
            page = F.col("page_no")
            fetches = self._parsed_search_pages(f"through_{CATALOG_PAGES}", page <= CATALOG_PAGES)
            if deep:
                fetches = fetches.unionByName(self._parsed_search_pages(
                    f"beyond_{CATALOG_PAGES}", (page > CATALOG_PAGES) | page.isNull()))
            self._facts[deep] = self._store(S.first_page_fetches(fetches), "all_page_facts" if deep else "page_facts")
        return self._facts[deep]

    def _parsed_search_pages(self, part: str, rows: Column) -> DataFrame:
        return parsed_fetches(self.spark, self.t.path("search_pages"), S.search_page_fetches,
                              S.SEARCH_FETCH_SCHEMA, part, rows)

    def detail_dates(self) -> DataFrame:
        """Date text per clip page (earliest fetch), stored on first use."""
        if self._detail_dates is None:
            self._detail_dates = self._store(S.first_detail_fetches(self.detail_fetches()), "detail_dates")
        return self._detail_dates

    def detail_fetches(self) -> DataFrame:
        """Date text of every fetch of the clip pages."""
        return parsed_fetches(self.spark, self.t.path("detail_pages"), S.detail_fetches, S.DETAIL_FETCH_SCHEMA)

    def use_dates(self, detail_dates: DataFrame) -> "Inputs":
        """Take the clip pages' date texts from ``detail_dates`` rather than from the table of clip pages."""
        self._detail_dates = detail_dates
        return self

    def dates(self) -> DataFrame:
        return K.parse_dates(self.detail_dates())

    def store_parsed(self, out_dir: str, search: bool = True, through: int | None = None) -> "Inputs":
        """Parse the fetched pages now, into ``out_dir`` next to a job's other outputs.

        ``through`` bounds the search pages parsed, as in :meth:`page_facts`.
        """
        self._parsed_dir = out_dir
        if search:
            self.page_facts(through)
        self.detail_dates()
        return self

    def feed(self) -> DataFrame:
        """Usable full-game feed rows, stored on first use.

        The rows come from the exported feed table, or from a feed set by
        :meth:`use_feed`.  Stored once, they are not re-read and re-typed by
        every step (or every micro-batch of a stream) that looks up opponents.
        """
        if self._feed is None:
            source = self._feed_source if self._feed_source is not None else self.t("game_feed")
            self._feed = self._store(K.read_feed(source), "feed")
        return self._feed

    def use_feed(self, feed_lines: DataFrame) -> "Inputs":
        """Take opponents from ``feed_lines`` (shaped as ``game_feed``), e.g. a feed this run wrote."""
        self._feed_source = feed_lines
        self._feed = None
        return self

    def aliases(self) -> DataFrame:
        return self.t("team_aliases")

    def channels(self) -> DataFrame:
        return self.t("team_channels")

    def landed_cards(self) -> DataFrame:
        return self.t("landed_cards")


@dataclass
class CatalogStages:
    """Intermediate tables of one catalog run, all lazy DataFrames."""

    fields: DataFrame      # every kept card with derived fields and malformed reason
    clips: DataFrame       # well-formed cards as clip records
    deduped: DataFrame     # one clip per (crawl_id, url)
    dated: DataFrame       # deduped clips with a clip page (opponent filled for condensed crawls)
    labelled: DataFrame    # dated clips with reject_code / reject_message

    @property
    def malformed(self) -> DataFrame:
        return self.fields.where(F.col("malformed_reason").isNotNull())

    @property
    def accepted(self) -> DataFrame:
        return self.labelled.where(F.col("reject_code").isNull())

    def catalog(self) -> DataFrame:
        return self.accepted.select(*CATALOG_COLUMNS)

    def rejects(self) -> DataFrame:
        return rejects_of(self.labelled, self.malformed)


def rejects_of(labelled: DataFrame, malformed: DataFrame) -> DataFrame:
    """Every card that did not reach the catalog: failed clips and malformed cards, with reasons."""
    failed = labelled.where(F.col("reject_code").isNotNull()).select(*REJECT_COLUMNS)
    broken = malformed.select(
        "crawl_id", "run_type", "page_no", "pos", "url",
        F.lit(P.MALFORMED).alias("reject_code"),
        F.concat(F.lit(P.MALFORMED_PREFIX + ": "), F.col("malformed_reason")).alias("reject_message"))
    return failed.unionByName(broken)


def fill_condensed_opponents(dated: DataFrame, feed: DataFrame) -> DataFrame:
    """Opponent lookup for rows of condensed-game crawls; other rows unchanged.

    The first-opponent table has one row per home team and day, so it is
    bounded by the teams and the season span, not by the crawl size; it is
    broadcast after a size check and the clips never shuffle for the lookup
    (undated clips, all with a NULL date, would otherwise meet in one task).
    """
    firsts = lookup_side(K.first_opponents(feed))
    joined = dated.join(firsts, ["home_team_name", "clip_date"], "left")
    use_feed = (F.col("run_type") == P.CONDENSED_GAME) & F.col("clip_date").isNotNull()
    away = F.when(use_feed, K.opponent_from_feed()).otherwise(F.col("away_team_name"))
    return joined.withColumn("away_team_name", away).select(*dated.columns)


def stages_from_cards(cards: DataFrame, inputs: Inputs, params: dict[str, RunParams],
                      run_type: str | None = None) -> CatalogStages:
    """The catalog chain from card rows onwards, for one run type or (``None``) for both.

    Other run types are left out after deduplication.  Only condensed games
    take their opponent from the feed, so a full-game run needs no feed: it is
    the run that writes the first one.
    """
    fields = C.card_fields(cards)
    clips = C.build_clips(fields, inputs.aliases(), inputs.channels())
    deduped = K.dedupe_clips(clips)
    if run_type is not None:
        fields, clips, deduped = (df.where(F.col("run_type") == run_type) for df in (fields, clips, deduped))
    dated = K.attach_dates(deduped, inputs.dates())
    if run_type != P.FULL_GAME:
        dated = fill_condensed_opponents(dated, inputs.feed())
    labelled = label_rejects(dated, inputs.channels(), Requested(params))
    return CatalogStages(fields=fields, clips=clips, deduped=deduped, dated=dated, labelled=labelled)


def kept_cards(inputs: Inputs, budget: int | None) -> DataFrame:
    """Cards of the pages each crawl follows within ``budget``."""
    return S.cards_of(kept_pages(inputs.page_facts(budget), budget))


def shared_budget(params: dict[str, RunParams]) -> int | None:
    """The one page budget of runs planned together."""
    budgets = {p.max_pages for p in params.values()}
    if len(budgets) != 1:
        raise ValueError("runs planned together must share one page budget")
    return budgets.pop()


def crawl_stages(inputs: Inputs, params: dict[str, RunParams], run_type: str | None = None) -> CatalogStages:
    """The catalog chain over crawled search pages, for one run type or for both."""
    return stages_from_cards(kept_cards(inputs, shared_budget(params)), inputs, params, run_type)


def both_catalogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows of the standing full-game and condensed-game runs."""
    return crawl_stages(Inputs(spark, tables_dir), standard_params()).catalog()
