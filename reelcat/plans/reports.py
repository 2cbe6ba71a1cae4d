"""Operational reports over crawls, cards, the feed and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcat import profile as P
from reelcat.functions import expressions as X
from reelcat.operators import cards as C
from reelcat.operators import clips as K
from reelcat.operators.lookup import lookup_side
from reelcat.operators.paging import kept_pages
from reelcat.params import CATALOG_END, CATALOG_PAGES, CATALOG_START, KST, LOOKBACK_DAYS, resolve_params
from reelcat.plans.catalog import Inputs, both_catalogs, crawl_stages, standard_params
from reelcat.sources import pages as S

# DuckDB statement of the late-card report over the input tables as views;
# tests compare the Spark job with it.
LATE_CARDS_SQL = """
WITH cards AS (SELECT DISTINCT crawl_id, page_no, pos, landed_at FROM landed_cards),
first_card AS (SELECT crawl_id, page_no, min(landed_at) AS t0 FROM cards GROUP BY crawl_id, page_no)
SELECT crawl_id, page_no, pos, landed_at,
       (epoch_us(landed_at) - epoch_us(t0)) / 3600000000.0 AS delay_hours
FROM cards JOIN first_card USING (crawl_id, page_no)
WHERE landed_at > t0 + INTERVAL 24 HOUR
"""


def _canonical_cards(df: DataFrame, seen_col: str) -> DataFrame:
    path = X.link_path("href")
    return df.select("crawl_id", X.canonical_url(path).alias("url"),
                     X.link_path("channel_href").alias("channel_path"), F.col(seen_col).alias("seen_at"))


def _distinct_landed(inputs: Inputs) -> DataFrame:
    return inputs.landed_cards().distinct()


def all_card_sightings(inputs: Inputs) -> DataFrame:
    """Cards of all parsed search pages and of the landed deliveries, canonicalized."""
    page_cards = S.cards_of(inputs.page_facts())
    return (_canonical_cards(page_cards, "fetched_at")
            .unionByName(_canonical_cards(_distinct_landed(inputs), "landed_at")))


def clip_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many crawls and cards listed each clip, and when it was first and last seen."""
    seen = all_card_sightings(Inputs(spark, tables_dir)).where(F.col("url").isNotNull())
    return seen.groupBy("url").agg(
        F.count_distinct("crawl_id").alias("crawls"), F.count(F.lit(1)).alias("cards"),
        F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"))


def approx_clips_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct clip links per uploader channel (HyperLogLog++, 1% error)."""
    seen = all_card_sightings(Inputs(spark, tables_dir))
    return (seen.where(F.col("url").isNotNull() & F.col("channel_path").isNotNull())
            .groupBy("channel_path")
            .agg(F.approx_count_distinct("url", 0.01).cast("double").alias("approx_clips")))


def length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile length per clip type (one row per link)."""
    inputs = Inputs(spark, tables_dir)
    fields = C.card_fields(S.cards_of(inputs.page_facts()))
    clips = fields.where(F.col("malformed_reason").isNull())
    per_url = clips.groupBy("clip_type", "url").agg(F.min("length").alias("length"))
    q = F.percentile_approx("length", [0.1, 0.5, 0.9], 10000)
    return (per_url.groupBy("clip_type").agg(F.count(F.lit(1)).alias("clips"), q.alias("q"))
            .select("clip_type", "clips", F.col("q")[0].cast("double").alias("p10"),
                    F.col("q")[1].cast("double").alias("p50"), F.col("q")[2].cast("double").alias("p90")))


def unknown_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aliases in full-game titles that the alias table does not know."""
    inputs = Inputs(spark, tables_dir)
    classified = C.classify_titles(S.extract_cards(inputs.search_pages()))
    full = classified.where(F.col("clip_type") == P.FULL_GAME)
    sides = full.select("crawl_id", "page_no", "pos",
                        F.explode(F.array("away_alias", "home_alias")).alias("alias"))
    known = inputs.aliases().select("alias")
    unknown = sides.join(lookup_side(known), "alias", "left_anti")
    per_card = unknown.distinct()
    return per_card.groupBy("alias").agg(F.count(F.lit(1)).alias("cards"),
                                         F.count_distinct("crawl_id").alias("crawls"))


def unlisted_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploader channels absent from the allow-list, with their card counts."""
    inputs = Inputs(spark, tables_dir)
    links = C.canonicalize_links(S.extract_cards(inputs.search_pages()))
    listed = inputs.channels().select("channel_path")
    return (links.where(F.col("channel_path").isNotNull())
            .join(lookup_side(listed), "channel_path", "left_anti")
            .groupBy("channel_path").agg(F.count(F.lit(1)).alias("cards")))


def late_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed cards that arrived more than a day after the first card of their page."""
    # Deliveries of one card at one instant are one row, whatever else they carry.
    landed = (Inputs(spark, tables_dir).t("landed_cards", "crawl_id", "page_no", "pos", "landed_at")
              .distinct())
    t0 = landed.groupBy("crawl_id", "page_no").agg(F.min("landed_at").alias("t0"))
    delay = (F.unix_micros("landed_at") - F.unix_micros("t0")) / F.lit(3_600_000_000.0)
    return (landed.join(t0, ["crawl_id", "page_no"])
            .where(F.col("landed_at") > F.col("t0") + F.expr("INTERVAL 24 HOURS"))
            .select("crawl_id", "page_no", "pos", "landed_at", delay.alias("delay_hours")))


def crawl_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl: pages fetched and kept, cards, malformed cards and accepted clips."""
    inputs = Inputs(spark, tables_dir)
    raw = inputs.t("search_pages", "crawl_id", "run_type", "page_no", "fetched_at")
    base = raw.groupBy("crawl_id").agg(F.min("run_type").alias("run_type"),
                                       F.count_distinct("page_no").alias("pages_fetched"),
                                       F.max("fetched_at").alias("last_fetch"))
    kept = kept_pages(inputs.page_facts(CATALOG_PAGES), CATALOG_PAGES)
    page_counts = kept.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("pages_kept"),
                                               F.sum(F.size("cards")).cast("bigint").alias("cards"))
    stages = crawl_stages(inputs, standard_params())
    malformed = stages.malformed.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("malformed"))
    accepted = stages.accepted.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("accepted"))
    out = (base.join(page_counts, "crawl_id", "left").join(malformed, "crawl_id", "left")
           .join(accepted, "crawl_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("crawl_id", "run_type", "pages_fetched",
                      F.coalesce("pages_kept", zero).alias("pages_kept"),
                      F.coalesce("cards", zero).alias("cards"),
                      F.coalesce("malformed", zero).alias("malformed"),
                      F.coalesce("accepted", zero).alias("accepted"), "last_fetch")


def team_season_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and season: games with an accepted full clip, a condensed clip, and both."""
    cat = both_catalogs(spark, tables_dir).select(
        "clip_type", "home_team_name", "away_team_name", "year",
        X.date_from_parts("year", "month", "day").alias("clip_date"))
    games = (cat.groupBy("home_team_name", "away_team_name", "clip_date", "year")
             .agg(F.bool_or(F.col("clip_type") == P.FULL_GAME).alias("has_full"),
                  F.bool_or(F.col("clip_type") == P.CONDENSED_GAME).alias("has_condensed")))
    per_team = games.select(F.explode(F.array("home_team_name", "away_team_name")).alias("team"),
                            "home_team_name", "away_team_name", "clip_date", "year",
                            "has_full", "has_condensed").distinct()

    def count_if(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")
    return per_team.groupBy("team", "year").agg(
        count_if(F.col("has_full")).alias("full_games"),
        count_if(F.col("has_condensed")).alias("condensed_games"),
        count_if(F.col("has_full") & F.col("has_condensed")).alias("both"))


def full_without_condensed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed games (full-game rows) with no accepted condensed clip yet."""
    inputs = Inputs(spark, tables_dir)
    feed = (inputs.feed().where(F.col("clip_type") == P.FULL_GAME)
            .select("home_team_name", "clip_date", "away_team_name").distinct())
    cond = (crawl_stages(inputs, standard_params(), P.CONDENSED_GAME).accepted
            .select("home_team_name", "clip_date", "away_team_name"))
    return feed.join(cond, ["home_team_name", "clip_date", "away_team_name"], "left_anti")


def backfill_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest runs of default length that cover every game without a condensed clip.

    Each run starts on the first day with a missing game that no earlier run
    covers.  Runs are chosen over the days of the catalog's window, one entry a
    day, so that step does not grow with the games.
    """
    per_day = (full_without_condensed(spark, tables_dir)
               .where(F.col("clip_date").between(F.lit(CATALOG_START), F.lit(CATALOG_END)))
               .groupBy("clip_date").agg(F.count(F.lit(1)).alias("games")))
    days = F.array_sort(F.collect_list("clip_date"))
    starts = F.aggregate(days, F.array().cast("array<date>"), lambda runs, day: F.when(
        F.coalesce(day <= F.date_add(F.try_element_at(runs, F.lit(-1)), LOOKBACK_DAYS), F.lit(False)), runs)
        .otherwise(F.array_append(runs, day)))
    runs = (per_day.agg(starts.alias("starts")).select(F.explode("starts").alias("start_date"))
            .withColumn("end_date", F.date_add("start_date", LOOKBACK_DAYS)))
    covered = runs.withColumn("clip_date", F.explode(F.sequence("start_date", "end_date")))
    return covered.join(per_day, "clip_date").groupBy("start_date", "end_date").agg(F.sum("games").alias("games"))


def alias_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams that unknown aliases in full-game titles probably mean, by the feed's games.

    A clip whose title has one known and one unknown alias supports the team
    that met the known one on the clip's date, on the same sides.  ``clips``
    counts the supporting links; ``best`` marks an alias's most supported teams.
    """
    inputs = Inputs(spark, tables_dir)
    fields = C.card_fields(S.cards_of(inputs.page_facts()))
    full = fields.where((F.col("clip_type") == P.FULL_GAME) & F.col("url").isNotNull())
    titles = full.select("url", "away_alias", "home_alias").distinct()
    names = inputs.aliases().distinct()
    known = titles
    for side in ("home", "away"):
        known = known.join(lookup_side(names.select(F.col("alias").alias(f"{side}_alias"), F.col("team_name").alias(side),
                                                    F.lit(True).alias(f"{side}_known"))), f"{side}_alias", "left")
    home_known, away_known = F.col("home_known").isNotNull(), F.col("away_known").isNotNull()
    dates = inputs.dates().where(F.col("clip_date").isNotNull()).select("url", "clip_date")
    open_side = (known.where(home_known != away_known).join(dates, "url")
                 .select("url", "clip_date", home_known.alias("home_is_known"),
                         F.coalesce("home", "away").alias("known_team"),
                         F.when(home_known, F.col("away_alias")).otherwise(F.col("home_alias")).alias("alias")))
    games = inputs.feed().select("clip_date", "home_team_name", "away_team_name").distinct()
    sides = games.select("clip_date", F.explode(F.array(
        F.struct(F.lit(True).alias("home_is_known"), F.col("home_team_name").alias("known_team"),
                 F.col("away_team_name").alias("team_name")),
        F.struct(F.lit(False).alias("home_is_known"), F.col("away_team_name").alias("known_team"),
                 F.col("home_team_name").alias("team_name")))).alias("s")).select("clip_date", "s.*")
    support = (open_side.join(sides, ["clip_date", "home_is_known", "known_team"])
               .join(lookup_side(names.select("team_name").distinct()), "team_name", "left_semi")
               .groupBy("alias", "team_name").agg(F.count_distinct("url").alias("clips")))
    most = F.max("clips").over(Window.partitionBy("alias"))
    return support.withColumn("best", F.col("clips") == most).select("alias", "team_name", "clips", "best")


def unclipped_feed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and year: feed game days without any listed clip, and why.

    A day inside the dates that some crawl listed is a missing upload; any
    other day was reached by no crawl.  Cards of parsed pages and landed
    deliveries count alike, whatever their duration text.
    """
    inputs = Inputs(spark, tables_dir)
    columns = ["crawl_id", "run_type", "page_no", "pos", "title", "href", "length_text", "channel_href"]
    cards = S.cards_of(inputs.page_facts()).select(*columns).unionByName(inputs.t("landed_cards", *columns))
    fields = C.card_fields(cards).withColumn("malformed_reason", F.nullif("malformed_reason", F.lit("bad_length")))
    clips = (C.build_clips(fields, inputs.aliases(), inputs.channels())
             .select("crawl_id", "url", "clip_type", "home_team_name", "away_team_name").distinct())
    dated = K.attach_dates(clips, inputs.dates().where(F.col("clip_date").isNotNull()))
    feed = inputs.feed()
    played = dated.where(F.col("clip_type").isin(P.FULL_GAME, P.CONDENSED_GAME)).join(
        lookup_side(K.first_opponents(feed)), ["home_team_name", "clip_date"], "left")
    away = F.when(F.col("clip_type") == P.CONDENSED_GAME, K.opponent_from_feed()).otherwise(F.col("away_team_name"))
    clipped = played.select(F.explode(F.array("home_team_name", away)).alias("team"),
                            F.col("clip_date").alias("day")).distinct().withColumn("clipped", F.lit(True))

    # Days reached by a crawl: the furthest end among the crawls that start by that day.  One row a calendar day.
    spans = dated.groupBy("crawl_id").agg(F.min("clip_date").alias("day"), F.max("clip_date").alias("end"))
    teams = lookup_side(inputs.aliases().select(F.col("team_name").alias("team")).distinct())
    game_days = (feed.select(F.explode(F.array("home_team_name", "away_team_name")).alias("team"),
                             F.col("clip_date").alias("day")).distinct().join(teams, "team", "left_semi"))
    calendar = (spans.select("day", "end").unionByName(game_days.select("day", F.lit(None).cast("date").alias("end")))
                .groupBy("day").agg(F.max("end").alias("end")))
    reached = calendar.select("day", F.coalesce(F.max("end").over(Window.orderBy("day")) >= F.col("day"), F.lit(False))
                              .alias("reached"))
    unclipped = F.col("clipped").isNull()
    return (game_days.join(clipped, ["team", "day"], "left").join(reached, "day")
            .groupBy("team", F.year("day").alias("year"))
            .agg(F.count(F.lit(1)).alias("game_days"), F.count_if(unclipped).alias("unclipped_days"),
                 F.count_if(unclipped & F.col("reached")).alias("missing_uploads"),
                 F.count_if(unclipped & ~F.col("reached")).alias("unreached_days")))


def visiting_channel_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condensed clips uploaded by the visiting team's channel, unresolvable by the feed lookup."""
    inputs = Inputs(spark, tables_dir)
    stages = crawl_stages(inputs, standard_params(), P.CONDENSED_GAME)
    dated = K.attach_dates(stages.deduped, inputs.dates()).where(
        (F.col("clip_type") == P.CONDENSED_GAME) & F.col("clip_date").isNotNull())
    feed = inputs.feed()
    as_home = feed.select(F.col("home_team_name").alias("team"), "clip_date").distinct()
    as_away = (feed.groupBy(F.col("away_team_name").alias("team"), "clip_date")
               .agg(F.min_by("home_team_name", "feed_order").alias("feed_home")))
    cands = dated.select("crawl_id", "url", F.col("home_team_name").alias("team"), "clip_date")
    return (cands.join(as_home, ["team", "clip_date"], "left_anti")
            .join(as_away, ["team", "clip_date"], "inner")
            .select("crawl_id", "url", F.col("team").alias("channel_team"), "clip_date", "feed_home"))


def run_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved parameters of each crawl's run, from its run type and the standing arguments.

    One row per crawl of the search pages; the team list for validation comes
    from the alias table.
    """
    inputs = Inputs(spark, tables_dir)
    crawls = (inputs.t("search_pages", "crawl_id", "run_type").groupBy("crawl_id")
              .agg(F.min("run_type").alias("run_type")))
    rows = []
    for run_type in P.RUN_TYPES:
        p = resolve_params(run_type, end_date="2022-10-31", start_date="2020-05-01",
                           max_num_pages=str(CATALOG_PAGES), do_dry_run="false")
        rows.append((run_type, p.start_date, p.end_date, p.team_name, p.min_length, p.max_length,
                     p.max_pages, p.dry_run))
    resolved = spark.createDataFrame(
        rows, "run_type string, start_date date, end_date date, team_name string, min_length bigint, "
              "max_length bigint, max_pages int, dry_run boolean")
    return crawls.join(F.broadcast(resolved), "run_type", "left").select(
        "crawl_id", "run_type", "start_date", "end_date", "team_name", "min_length", "max_length",
        "max_pages", "dry_run")


def listing_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clip links whose listings disagree on title or duration.

    The catalog keeps one listing per link and crawl, trusting that every
    listing of a clip shows the same title and duration; this lists the links
    where they differ, over all parsed cards and all landed deliveries.
    Durations are compared in seconds, so ``7:24`` and ``07:24`` agree.
    """
    inputs = Inputs(spark, tables_dir)
    columns = ["href", "title", "length_text"]
    cards = S.cards_of(inputs.page_facts()).select(*columns).unionByName(
        inputs.t("landed_cards", *columns))
    listed = cards.select(X.canonical_url(X.link_path("href")).alias("url"), "title",
                          X.duration_seconds("length_text").alias("length"))
    return (listed.where(F.col("url").isNotNull()).groupBy("url")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count_distinct("title").alias("titles"),
                 F.count_distinct("length").alias("lengths"))
            .where((F.col("titles") > 1) | (F.col("lengths") > 1)))


def feed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full games the current catalog adds to the exported feed, and feed games it lacks.

    A game is (home team, date, opponent), compared exactly.  ``added`` games
    have an accepted full-game clip but no full-game feed row; ``missing``
    games have a feed row but no accepted clip in this run.
    """
    inputs = Inputs(spark, tables_dir)
    game = ["home_team_name", "clip_date", "away_team_name"]
    catalog = (crawl_stages(inputs, standard_params(), P.FULL_GAME).accepted
               .select(*game).distinct())
    feed = inputs.feed().where(F.col("clip_type") == P.FULL_GAME).select(*game).distinct()
    added = catalog.join(feed, game, "left_anti").select(F.lit("added").alias("change"), *game)
    missing = feed.join(catalog, game, "left_anti").select(F.lit("missing").alias("change"), *game)
    return added.unionByName(missing)


def extraction_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC fetch day and run type: how well the search pages were read.

    A change in the site's page layout breaks field extraction silently. Pages
    still arrive, but they yield no cards, no readable pager, or cards without
    a title, link or duration.  The counts run over the fetch that counts for
    each page (its earliest with a body, as in ``extract_cards``), on all
    pages, so a jump on one day dates the layout change.  The cards arrays are
    summed and filtered in place, without exploding them into rows.
    """
    facts = Inputs(spark, tables_dir).page_facts()
    incomplete = F.filter("cards", lambda c: c["title"].isNull() | c["href"].isNull()
                          | c["length_text"].isNull())
    no_pager = F.col("current_page").isNull() | F.col("last_page").isNull()
    return (facts.groupBy(X.utc_day("fetched_at").alias("fetch_day"), "run_type")
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.sum((F.size("cards") == 0).cast("bigint")).alias("pages_without_cards"),
                 F.sum(no_pager.cast("bigint")).alias("pages_without_pager"),
                 F.sum(F.size("cards")).cast("bigint").alias("cards"),
                 F.sum(F.size(incomplete)).cast("bigint").alias("incomplete_cards")))


def upload_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploader channel and clip type: how many days after game day clips are first listed.

    A standing run only accepts clips dated within the few days ending on the
    day it runs (Korea time), so a clip first listed later is never caught by
    the daily runs.  For every well-formed card of every parsed search page,
    a clip's first listing is the earliest fetch of a page that listed it
    under that channel.  ``days_after`` is the Korea-time day of that fetch
    minus the date on the clip's page.  Clips without a readable date are
    left out.  ``within_window`` counts clips first listed no later than the
    default window allows, so a run on that day still accepts them.
    """
    inputs = Inputs(spark, tables_dir)
    fields = C.card_fields(S.cards_of(inputs.page_facts()))
    clips = fields.where(F.col("malformed_reason").isNull() & F.col("channel_path").isNotNull())
    first = (clips.groupBy("channel_path", "clip_type", "url")
             .agg(F.min("fetched_at").alias("first_listed")))
    dates = inputs.dates().where(F.col("clip_date").isNotNull()).select("url", "clip_date")
    offset_micros = int(KST.utcoffset(None).total_seconds()) * 1_000_000
    listed_day = X.utc_day(F.timestamp_micros(F.unix_micros("first_listed") + F.lit(offset_micros)))
    delays = (first.join(dates, "url")
              .select("channel_path", "clip_type", F.datediff(listed_day, "clip_date").alias("days_after")))
    q = F.percentile_approx("days_after", [0.5, 0.9], 10000)
    return (delays.groupBy("channel_path", "clip_type")
            .agg(F.count(F.lit(1)).alias("clips"),
                 F.sum((F.col("days_after") <= LOOKBACK_DAYS).cast("bigint")).alias("within_window"),
                 q.alias("q"), F.max("days_after").alias("max_days_after"))
            .select("channel_path", "clip_type", "clips", "within_window",
                    F.col("q")[0].alias("median_days_after"), F.col("q")[1].alias("p90_days_after"),
                    "max_days_after"))
