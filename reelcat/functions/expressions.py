"""Column expressions for the per-row rules of the catalog.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelcat import profile as P
from reelcat.params import KST


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_c(col), P.EDGE_SPACE_PATTERN, "")


def link_path(col) -> Column:
    """Path part of a raw link: no scheme, host, query, fragment or ;params."""
    path = F.regexp_extract(_c(col), P.LINK_PATH_PATTERN, 1)
    path = F.regexp_replace(path, P.LINK_PARAMS_PATTERN, "")
    return F.when(_c(col).isNotNull(), path)


def clip_id_of(path) -> Column:
    """Clip id: the link path with every ``/v/`` removed; NULL for an empty path."""
    p = _c(path)
    return F.when(p != "", F.replace(p, F.lit(P.CLIP_ID_STRIP), F.lit("")))


def canonical_url(path) -> Column:
    """Canonical clip link on the site's own host; NULL for an empty path."""
    p = _c(path)
    return F.when(
        p != "",
        F.concat(F.lit(P.SITE_ROOT), F.when(p.startswith("/"), p).otherwise(F.concat(F.lit("/"), p))),
    )


def title_type(title) -> Column:
    """``full_game``, ``condensed_game`` or ``unknown`` from the whole title."""
    t = _c(title)
    return (
        F.when(t.rlike(P.FULL_TITLE_PATTERN), F.lit(P.FULL_GAME))
        .when(t.rlike(P.CONDENSED_TITLE_PATTERN), F.lit(P.CONDENSED_GAME))
        .otherwise(F.lit(P.UNKNOWN))
    )


def title_alias(title, group: int) -> Column:
    """Away (group 1) or home (group 2) alias of a full-game title, else NULL."""
    t = _c(title)
    return F.when(t.rlike(P.FULL_TITLE_PATTERN), F.regexp_extract(t, P.FULL_TITLE_PATTERN, group))


def duration_seconds(text) -> Column:
    """``H:M:S`` or ``M:S`` to seconds, parts not range-checked; NULL otherwise."""
    t = _c(text)
    parts = F.split(t, ":")
    n = F.size(parts)

    def as_long(i):
        return F.element_at(parts, i).try_cast("bigint")

    hours = F.when(n == 3, as_long(1)).otherwise(F.lit(0).cast("bigint"))
    minutes = F.when(n == 3, as_long(2)).otherwise(as_long(1))
    seconds = F.when(n == 3, as_long(3)).otherwise(as_long(2))
    total = F.try_add(F.try_add(F.try_multiply(hours, F.lit(3600)), F.try_multiply(minutes, F.lit(60))), seconds)
    return F.when(t.rlike(P.DURATION_PATTERN), total)


def date_from_text(text) -> Column:
    """Calendar date of a numeric year-first date text, or NULL.

    Years run from 1 to 9999, as in Python's calendar: Spark would accept a
    year 0, which Python readers of the result cannot load.
    """
    t = strip_space(text)
    y = F.regexp_extract(t, P.DATE_PATTERN, 1)
    m = F.regexp_extract(t, P.DATE_PATTERN, 2)
    d = F.regexp_extract(t, P.DATE_PATTERN, 3)
    joined = F.concat_ws("-", y, m, d)
    return F.when(t.rlike(P.DATE_PATTERN) & (y != "0000"), F.try_to_date(joined, "yyyy-M-d"))


def relative_day(text, seen_at) -> Column:
    """Day in Korea that a relative time ("3 hours ago"), shown at ``seen_at``, means; NULL for other texts."""
    t = strip_space(text)
    unit = F.regexp_extract(t, P.RELATIVE_TIME_PATTERN, 2)
    minutes = F.coalesce(*[F.when(unit == name, F.lit(size)) for name, size in P.RELATIVE_UNIT_MINUTES.items()])
    ago = F.regexp_extract(t, P.RELATIVE_TIME_PATTERN, 1).try_cast("int") * minutes
    return F.when(t.rlike(P.RELATIVE_TIME_PATTERN), korea_day(_c(seen_at) - F.make_dt_interval(mins=ago)))


def date_from_parts(year, month, day) -> Column:
    """Date from integer parts; NULL when any part is missing or invalid (years 1 to 9999)."""
    y, m, d = _c(year), _c(month), _c(day)
    joined = F.concat_ws("-", F.lpad(y.cast("string"), 4, "0"), m.cast("string"), d.cast("string"))
    known = y.isNotNull() & m.isNotNull() & d.isNotNull() & y.between(1, 9999)
    return F.when(known, F.try_to_date(joined, "yyyy-M-d"))


def ascii_int(text) -> Column:
    """Trimmed text of ASCII digits as an int; NULL for anything else."""
    t = strip_space(text)
    return F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast("int"))


def percent_encode(text) -> Column:
    """UTF-8 percent-encoding that keeps only letters, digits and ``_.-~``."""
    enc = F.url_encode(_c(text))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def ymd_dotted(date) -> Column:
    return F.date_format(_c(date), "yyyy.MM.dd")


def ymd_dashed(date) -> Column:
    return F.date_format(_c(date), "yyyy-MM-dd")


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(micros_per_day)).cast("int"))


def korea_day(ts) -> Column:
    """Calendar day of a timestamp in Korea Standard Time, in which the site shows its dates."""
    return utc_day(_c(ts) + F.lit(KST.utcoffset(None)))
