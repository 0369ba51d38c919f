"""Row-level column expressions: dates, actor parsing, classification, ratios.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Actor ids of organization-level (system) actions start with this prefix.
SYSTEM_ACTOR_PREFIX = "org-"

# Labels of the actor level.
SYSTEM_LEVEL = "system_level"
USER_LEVEL = "user_level"

# Event categories, in rule order, and the label for everything else.
ISSUE_MANAGEMENT = "Issue Management"
AI_FEATURES = "AI Features"
FRONTEND_NAVIGATION = "Frontend/Navigation"
KNOWLEDGE_BASE = "Knowledge Base"
OTHER = "Other"
CATEGORIES = (ISSUE_MANAGEMENT, AI_FEATURES, FRONTEND_NAVIGATION, KNOWLEDGE_BASE, OTHER)


@dataclass(frozen=True)
class CategoryRules:
    """Ordered ``(label, LIKE patterns)`` rules; the first matching rule wins.

    Matching is case-sensitive on the untrimmed name. ``_`` matches any single
    character, so ``%ai_%`` also matches ``email:sent``; ``\\_`` is an underscore.
    """

    rules: tuple[tuple[str, tuple[str, ...]], ...] = (
        (ISSUE_MANAGEMENT, ("issue:%",)),
        (AI_FEATURES, ("%ai_%",)),
        (FRONTEND_NAVIGATION, ("frontend:%",)),
        (KNOWLEDGE_BASE, ("knowledge\\_base:%",)),
    )
    fallback: str = OTHER

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(label for label, _ in self.rules) + (self.fallback,)


DEFAULT_RULES = CategoryRules()

# Calendar-day key of a missing date: below every day Spark can represent,
# so grouping and joining on the key keeps the null-date group apart.
NULL_DAY_KEY = -(2 ** 31)

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def day_key(date: Column) -> Column:
    """Integer key of a date that is never null (see ``NULL_DAY_KEY``)."""
    return F.coalesce(F.unix_date(date), F.lit(NULL_DAY_KEY))


def day_from_key(key: Column) -> Column:
    """Inverse of ``day_key``."""
    return F.when(key != F.lit(NULL_DAY_KEY), F.date_from_unix_date(key))


def direct_org_id(actor: Column, prefix: str = SYSTEM_ACTOR_PREFIX) -> Column:
    """Organization id of a system actor: the id after the prefix, else null."""
    return F.when(actor.startswith(prefix), F.substring(actor, len(prefix) + 1, 2 ** 31 - 1))


def event_source(actor: Column, prefix: str = SYSTEM_ACTOR_PREFIX) -> Column:
    """``system_level`` for prefixed actors, ``user_level`` otherwise (null too)."""
    return F.when(actor.startswith(prefix), F.lit(SYSTEM_LEVEL)).otherwise(F.lit(USER_LEVEL))


def classify_event(event: Column, rules: CategoryRules = DEFAULT_RULES) -> Column:
    """Feature category of an event name by the first matching rule."""
    expr = None
    for label, patterns in rules.rules:
        cond = None
        for pattern in patterns:
            term = event.like(pattern)
            cond = term if cond is None else (cond | term)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(rules.fallback))


def ai_flag(category: Column) -> Column:
    """1 for AI events, else 0."""
    return F.when(category == F.lit(AI_FEATURES), F.lit(1)).otherwise(F.lit(0))


def feature_of(event: Column) -> Column:
    """AI feature of an event: the text before its first ``:``, or the whole name."""
    return F.substring_index(event, ":", 1)


def is_paying(arr: Column) -> Column:
    """True when ARR is above zero; a missing ARR is not paying."""
    return F.coalesce(arr > F.lit(0), F.lit(False))


def ratio_half_up(num: Column, den: Column, places: int, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half up to ``places`` decimals, as a double.

    The quotient of two ``decimal(20,0)`` values carries 18 decimals, so for
    integer inputs below 10**14 the half-up rounding to at most 4 places is
    exact; no binary double ever sees an unrounded value. Null when ``den``
    is 0 or null.
    """
    return decimal_ratio_half_up(num, den, places, scale).cast("double")


def decimal_ratio_half_up(num: Column, den: Column, places: int, scale: int = 1) -> Column:
    """Like ``ratio_half_up`` but keeps the exact decimal for further arithmetic."""
    n = num.cast("long")
    if scale != 1:
        n = n * F.lit(scale)
    d = den.cast("decimal(20,0)")
    quotient = n.cast("decimal(20,0)") / d
    return F.when(d != F.lit(0), F.round(quotient, places))


def week_start(date: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(date, F.pmod(F.dayofweek(date) + F.lit(5), F.lit(7)))


def month_start(date: Column) -> Column:
    """The first day of a date's calendar month."""
    return F.trunc(date, "month")


def as_date(value: dt.date | str) -> dt.date:
    """Accept ``datetime.date`` or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def window_start(as_of: dt.date | str, days: int) -> dt.date:
    """First date of a trailing window of ``days`` days before ``as_of``."""
    return as_date(as_of) - dt.timedelta(days=days)
