"""The nine ordered validation rules, as one ``CASE`` per row.

Each rule is written as "fails when ..." with NULL treated as failing where a
value is required, so a NULL never slips past its rule.  The first failing rule
names the row's ``reject_code``; accepted rows have a NULL code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat import profile as P
from reelcat.operators.lookup import lookup_side
from reelcat.params import RunParams


def _lit(value):
    return F.lit(value)


class Requested:
    """Requested values of a run as columns, either fixed or chosen by ``run_type``."""

    def __init__(self, by_type: dict[str, RunParams] | RunParams):
        self.by_type = by_type

    def _pick(self, attr: str, cast: str) -> Column:
        if isinstance(self.by_type, RunParams):
            return _lit(getattr(self.by_type, attr)).cast(cast)
        expr = None
        for run_type, params in self.by_type.items():
            value = _lit(getattr(params, attr)).cast(cast)
            expr = (F.when(F.col("run_type") == run_type, value) if expr is None
                    else expr.when(F.col("run_type") == run_type, value))
        return expr

    @property
    def clip_type(self):
        return self._pick("clip_type", "string")

    @property
    def min_length(self):
        return self._pick("min_length", "bigint")

    @property
    def max_length(self):
        return self._pick("max_length", "bigint")

    @property
    def start(self):
        return self._pick("start_date", "date")

    @property
    def end(self):
        return self._pick("end_date", "date")

    @property
    def team(self):
        return self._pick("team_name", "string")


def _seen(column: str, unit: str = "") -> Column:
    return F.coalesce(F.concat(F.col(column).cast("string"), F.lit(unit)), F.lit("nothing"))


def rule_failures(req: Requested) -> list[tuple[str, Column, Column]]:
    """``(code, fails, message)`` for each rule, in order.

    A message is the rule's fixed prefix, then what the clip has and what the run allows.
    """
    prefix = dict(P.REJECT_RULES)

    def rule(code: str, fails: Column, has: Column | None = None, allows: Column | None = None):
        parts = [F.lit(prefix[code])]
        if has is not None:
            parts += [F.lit(": has "), has, F.lit("; run allows "), allows]
        return code, fails, F.concat(*parts)

    home, away, length = F.col("home_team_name"), F.col("away_team_name"), F.col("length")
    least, most, team = req.min_length, req.max_length, req.team
    dated = F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull()
    return [
        rule("type_mismatch", ~F.col("clip_type").eqNullSafe(req.clip_type), _seen("clip_type"), req.clip_type),
        rule("too_short", least.isNotNull() & ~F.coalesce(length >= least, F.lit(False)),
             _seen("length", " s"), F.concat(least.cast("string"), F.lit(" s or more"))),
        rule("too_long", most.isNotNull() & ~F.coalesce(length <= most, F.lit(False)),
             _seen("length", " s"), F.concat(most.cast("string"), F.lit(" s or less"))),
        rule("bad_channel", ~F.coalesce(F.col("channel_listed"), F.lit(False)),
             _seen("channel_path"), F.lit("the channels of team_channels")),
        rule("date_unknown", ~dated),
        rule("date_out_of_range", ~F.coalesce(F.col("clip_date").between(req.start, req.end), F.lit(False)),
             _seen("clip_date"), F.concat_ws(" to ", req.start.cast("string"), req.end.cast("string"))),
        rule("home_unknown", home.isNull() | (home == P.UNKNOWN_TEAM)),
        rule("away_unknown", away.isNull() | (away == P.UNKNOWN_TEAM)),
        rule("team_mismatch", team.isNotNull() & ~(home.eqNullSafe(team) | away.eqNullSafe(team)),
             F.concat_ws(" and ", _seen("home_team_name"), _seen("away_team_name")), team),
    ]


def with_channel_flag(clips: DataFrame, channels: DataFrame) -> DataFrame:
    """Add ``channel_listed``: the channel path is on the allow-list exactly."""
    listed = lookup_side(channels.select("channel_path").distinct()
                         .withColumn("channel_listed", F.lit(True)))
    return clips.join(listed, "channel_path", "left")


def with_date(clips: DataFrame) -> DataFrame:
    if "clip_date" in clips.columns:
        return clips
    from reelcat.functions.expressions import date_from_parts
    return clips.withColumn("clip_date", date_from_parts("year", "month", "day"))


def label_rejects(clips: DataFrame, channels: DataFrame, req: Requested) -> DataFrame:
    """Add ``reject_code`` and ``reject_message`` (both NULL when accepted)."""
    flagged = with_channel_flag(with_date(clips), channels)
    code, message = None, None
    for name, fails, text in rule_failures(req):
        code = F.when(fails, F.lit(name)) if code is None else code.when(fails, F.lit(name))
        message = F.when(fails, text) if message is None else message.when(fails, text)
    return (flagged.withColumn("reject_code", code).withColumn("reject_message", message)
            .drop("channel_listed"))


def keep_passing(clips: DataFrame, channels: DataFrame, req: Requested, rule: str) -> DataFrame:
    """Only the rows that pass one named rule (the single-rule filters)."""
    flagged = with_channel_flag(with_date(clips), channels)
    for name, fails, _ in rule_failures(req):
        if name == rule or (rule == "length" and name in ("too_short", "too_long")) \
                or (rule == "known_teams" and name in ("home_unknown", "away_unknown")) \
                or (rule == "date_window" and name in ("date_unknown", "date_out_of_range")):
            flagged = flagged.where(~fails)
    return flagged.drop("channel_listed")
