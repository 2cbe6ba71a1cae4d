"""Per-card rules: title classes, canonical links, durations, team lookups.

A card is one row ``(crawl_id, run_type, page_no, pos, title, href,
length_text, channel_href)``, whether it came from a parsed search page or was
landed by a separate fetcher.  Everything here is a projection or a lookup
join, so no step shuffles the cards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat import profile as P
from reelcat.functions import expressions as X
from reelcat.operators.lookup import lookup_side

CARD_KEY = ["crawl_id", "page_no", "pos"]
CLIP_COLUMNS = ["crawl_id", "run_type", "page_no", "pos", "clip_id", "clip_type", "url", "length",
                "channel_path", "home_team_name", "away_team_name"]


def classify_titles(cards: DataFrame) -> DataFrame:
    """Clip type of each titled card, with the away and home alias of full games."""
    return cards.where(F.col("title").isNotNull()).select(
        *CARD_KEY,
        X.title_type("title").alias("clip_type"),
        X.title_alias("title", 1).alias("away_alias"),
        X.title_alias("title", 2).alias("home_alias"),
    )


def canonicalize_links(cards: DataFrame) -> DataFrame:
    """Canonical clip link, clip id and channel path of each card."""
    path = X.link_path("href")
    return cards.select(
        *CARD_KEY,
        X.clip_id_of(path).alias("clip_id"),
        X.canonical_url(path).alias("url"),
        X.link_path("channel_href").alias("channel_path"),
    )


def parse_durations(cards: DataFrame) -> DataFrame:
    """Duration text of each card in seconds (NULL when unreadable)."""
    return cards.select(*CARD_KEY, X.duration_seconds("length_text").alias("length"))


def card_fields(cards: DataFrame) -> DataFrame:
    """All derived fields of each card, plus the reason it is malformed, if any.

    Columns added: clip_type, away_alias, home_alias, clip_id, url,
    channel_path, length, malformed_reason ('no_title', 'no_link',
    'bad_length' or NULL).
    """
    path = X.link_path("href")
    derived = cards.select(
        "*",
        X.title_type("title").alias("clip_type"),
        X.title_alias("title", 1).alias("away_alias"),
        X.title_alias("title", 2).alias("home_alias"),
        X.clip_id_of(path).alias("clip_id"),
        X.canonical_url(path).alias("url"),
        X.link_path("channel_href").alias("channel_path"),
        X.duration_seconds("length_text").alias("length"),
    )
    return derived.withColumn(
        "malformed_reason",
        F.when(F.col("title").isNull(), F.lit("no_title"))
        .when(F.col("url").isNull(), F.lit("no_link"))
        .when(F.col("length").isNull(), F.lit("bad_length")),
    )


def malformed_cards(fields: DataFrame) -> DataFrame:
    """Cards that cannot become clips, with the first applicable reason."""
    return (fields.where(F.col("malformed_reason").isNotNull())
            .select(*CARD_KEY, F.col("malformed_reason").alias("reason")))


def _alias_names(aliases: DataFrame, side: str) -> DataFrame:
    return aliases.select(F.col("alias").alias(f"{side}_alias"),
                          F.col("team_name").alias(f"{side}_alias_team"))


def resolve_aliases(classified: DataFrame, aliases: DataFrame) -> DataFrame:
    """Long team names of the two aliases of each full-game title."""
    full = classified.where(F.col("clip_type") == P.FULL_GAME)
    out = (full.join(lookup_side(_alias_names(aliases, "home")), "home_alias", "left")
           .join(lookup_side(_alias_names(aliases, "away")), "away_alias", "left"))
    return out.select(
        *CARD_KEY,
        F.coalesce("home_alias_team", F.lit(P.UNKNOWN_TEAM)).alias("home_team_name"),
        F.coalesce("away_alias_team", F.lit(P.UNKNOWN_TEAM)).alias("away_team_name"),
    )


def channel_teams(channels: DataFrame) -> DataFrame:
    """``(channel_path, channel_team)``, marked for broadcast when small."""
    small = channels.select("channel_path", F.col("team_name").alias("channel_team"))
    return lookup_side(small)


def resolve_channel_team(fields: DataFrame, channels: DataFrame) -> DataFrame:
    """Home team of each condensed-game card, from its uploader channel."""
    condensed = fields.where(F.col("clip_type") == P.CONDENSED_GAME)
    out = condensed.join(channel_teams(channels), "channel_path", "left")
    return out.select(*CARD_KEY, "channel_path",
                      F.coalesce("channel_team", F.lit(P.UNKNOWN_TEAM)).alias("home_team_name"))


def build_clips(fields: DataFrame, aliases: DataFrame, channels: DataFrame) -> DataFrame:
    """The undated clip record of every well-formed card.

    Full games take both teams from the title aliases, condensed games the home
    team from the uploader channel (away stays NULL until the opponent lookup),
    and unknown titles get the unknown-team name on both sides.
    """
    good = fields.where(F.col("malformed_reason").isNull())
    alias_home = _alias_names(aliases, "home")
    alias_away = _alias_names(aliases, "away")
    small_home = lookup_side(alias_home)
    small_away = lookup_side(alias_away)
    joined = (good.join(small_home, "home_alias", "left")
              .join(small_away, "away_alias", "left")
              .join(channel_teams(channels), "channel_path", "left"))
    ctype = F.col("clip_type")
    home = (F.when(ctype == P.FULL_GAME, F.coalesce("home_alias_team", F.lit(P.UNKNOWN_TEAM)))
            .when(ctype == P.CONDENSED_GAME, F.coalesce("channel_team", F.lit(P.UNKNOWN_TEAM)))
            .otherwise(F.lit(P.UNKNOWN_TEAM)))
    away = (F.when(ctype == P.FULL_GAME, F.coalesce("away_alias_team", F.lit(P.UNKNOWN_TEAM)))
            .when(ctype == P.CONDENSED_GAME, F.lit(None).cast("string"))
            .otherwise(F.lit(P.UNKNOWN_TEAM)))
    extra = [c for c in ("fetched_at", "landed_at") if c in good.columns]
    return joined.select(
        "crawl_id", "run_type", "page_no", "pos", "clip_id", "clip_type", "url",
        F.col("length").cast("bigint").alias("length"), "channel_path",
        home.alias("home_team_name"), away.alias("away_team_name"), *extra,
    )
