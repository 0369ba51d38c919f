"""Score and tier rules of the weekly marts, as exact decimal expressions.

Weights and thresholds are decimal literals built from text, never Python
floats: ``round(85 * 0.35, 1)`` must be 29.8, which binary doubles get wrong.
Rounding is half up (Spark's ``round`` on decimals). A null input falls to
the last branch of every banded rule.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def dec(value: str | int | Decimal) -> Column:
    """An exact decimal literal."""
    return F.lit(Decimal(str(value)))


def banded(value: Column, bands: tuple[tuple[Decimal | int, str | int | Decimal], ...],
           otherwise, strict: bool = True, as_double: bool = False) -> Column:
    """First band whose threshold ``value`` exceeds (``>``, or ``>=`` when not strict).

    ``as_double`` compares a double column with the threshold as a double,
    which is exact for the whole-number thresholds used here.
    """
    expr = None
    for threshold, result in bands:
        limit = F.lit(float(threshold)) if as_double else dec(threshold)
        cond = value > limit if strict else value >= limit
        out = F.lit(result) if isinstance(result, str) else dec(result)
        expr = F.when(cond, out) if expr is None else expr.when(cond, out)
    fallback = F.lit(otherwise) if isinstance(otherwise, str) else dec(otherwise)
    return expr.otherwise(fallback)


ADOPTION_TIERS = ("Champion", "Adopter", "Growing", "At-Risk")
RETENTION_RISKS = ("Low", "Medium", "High")
REFERENCE_TIERS = ("Tier 1", "Tier 2", "Tier 3", "Not Ready")


@dataclass(frozen=True)
class AdoptionScoring:
    """AI adoption score: ``0.4 * pct + 0.3 * 10 * features + 0.3 * 85``.

    The engagement term is the fixed 85 unless a measured column is given.
    Tiers use the unrounded score: >= 90 Champion, >= 70 Adopter,
    >= 50 Growing, else At-Risk.
    """

    pct_weight: Decimal = Decimal("0.4")
    feature_points: Decimal = Decimal("10")
    feature_weight: Decimal = Decimal("0.3")
    engagement: Decimal = Decimal("85")
    engagement_weight: Decimal = Decimal("0.3")
    tiers: tuple[tuple[Decimal, str], ...] = (
        (Decimal("90"), "Champion"), (Decimal("70"), "Adopter"), (Decimal("50"), "Growing"))
    fallback_tier: str = "At-Risk"

    def raw_score(self, pct: Column, features: Column, engagement: Column | None = None) -> Column:
        """Unrounded score; ``pct`` is the already rounded AI share in percent."""
        engaged = dec(self.engagement) if engagement is None else engagement.cast("decimal(10,2)")
        return (pct.cast("decimal(10,2)") * dec(self.pct_weight)
                + features.cast("decimal(20,0)") * dec(self.feature_points * self.feature_weight)
                + engaged * dec(self.engagement_weight))

    def score(self, raw: Column) -> Column:
        return F.round(raw, 1)

    def tier(self, raw: Column) -> Column:
        return banded(raw, self.tiers, self.fallback_tier, strict=False)


@dataclass(frozen=True)
class ReadinessScoring:
    """Health, reference readiness, retention risk and reference tier.

    Usage: active days / 30 above 0.9, 0.7, 0.5 give 95, 85, 70, else 50.
    Engagement: mean daily actors per seat above 0.75, 0.5 give 95, 80, else 65.
    Both are weighted 0.35 and rounded to one place; support (85 * 0.20) and
    renewal (10) are fixed. Readiness weights health 0.35, ARR points 0.25,
    size points 0.20, tenure points 0.15, plus 5.
    """

    usage_divisor_days: int = 30
    usage_bands: tuple[tuple[Decimal, int], ...] = (
        (Decimal("0.9"), 95), (Decimal("0.7"), 85), (Decimal("0.5"), 70))
    usage_fallback: int = 50
    usage_weight: Decimal = Decimal("0.35")
    engagement_bands: tuple[tuple[Decimal, int], ...] = ((Decimal("0.75"), 95), (Decimal("0.5"), 80))
    engagement_fallback: int = 65
    engagement_weight: Decimal = Decimal("0.35")
    support_score: Decimal = Decimal("85")
    support_weight: Decimal = Decimal("0.20")
    renewal_score: Decimal = Decimal("10")
    health_weight: Decimal = Decimal("0.35")
    arr_points: tuple[tuple[Decimal, int], ...] = ((Decimal("150000"), 100),)
    arr_fallback: int = 75
    arr_weight: Decimal = Decimal("0.25")
    size_points: tuple[tuple[Decimal, int], ...] = ((Decimal("250000"), 100), (Decimal("150000"), 90))
    size_fallback: int = 75
    size_weight: Decimal = Decimal("0.20")
    tenure_since: str = "2023-01-01"
    tenure_months: int = 12
    tenure_long: int = 95
    tenure_short: int = 70
    tenure_weight: Decimal = Decimal("0.15")
    willingness: Decimal = Decimal("5")
    risk_bands: tuple[tuple[Decimal, str], ...] = ((Decimal("90"), "Low"), (Decimal("70"), "Medium"))
    risk_fallback: str = "High"
    case_study_arr: Decimal = Decimal("150000")
    case_study_health: Decimal = Decimal("90")
    tier_bands: tuple[tuple[Decimal, str], ...] = (
        (Decimal("90"), "Tier 1"), (Decimal("85"), "Tier 2"), (Decimal("80"), "Tier 3"))
    tier_fallback: str = "Not Ready"

    def usage_component(self, active_days: Column) -> Column:
        """Compares ``days > fraction * 30`` exactly instead of dividing."""
        bands = tuple((t * self.usage_divisor_days, v) for t, v in self.usage_bands)
        points = banded(active_days.cast("decimal(20,0)"), bands, self.usage_fallback)
        return F.round(points * dec(self.usage_weight), 1)

    def engagement_component(self, actor_days: Column, row_days: Column, seats: Column) -> Column:
        """Mean of daily actors / seats, compared as ``sum > t * rows * seats``.

        Missing seats (no users) give a null mean and the lowest band.
        """
        expr = None
        capacity = row_days.cast("decimal(20,0)") * seats.cast("decimal(20,0)")
        for threshold, value in self.engagement_bands:
            cond = actor_days.cast("decimal(20,0)") > capacity * dec(threshold)
            cond = cond & (seats > F.lit(0))
            expr = F.when(cond, dec(value)) if expr is None else expr.when(cond, dec(value))
        points = expr.otherwise(dec(self.engagement_fallback))
        return F.round(points * dec(self.engagement_weight), 1)

    def fixed_components(self) -> Column:
        return dec(self.support_score * self.support_weight + self.renewal_score)

    def health(self, usage: Column, engagement: Column) -> Column:
        return usage + engagement + self.fixed_components()

    def tenure_points(self, as_of: Column) -> Column:
        """Month boundaries crossed since ``tenure_since``, above 12 or not."""
        since = F.to_date(F.lit(self.tenure_since))
        months = (F.year(as_of) - F.year(since)) * 12 + F.month(as_of) - F.month(since)
        return F.when(months > F.lit(self.tenure_months), dec(self.tenure_long)).otherwise(
            dec(self.tenure_short))

    def readiness(self, health: Column, arr: Column, as_of: Column) -> Column:
        arr_pts = banded(arr, self.arr_points, self.arr_fallback, as_double=True)
        size_pts = banded(arr, self.size_points, self.size_fallback, as_double=True)
        total = (health * dec(self.health_weight) + arr_pts * dec(self.arr_weight)
                 + size_pts * dec(self.size_weight)
                 + self.tenure_points(as_of) * dec(self.tenure_weight) + dec(self.willingness))
        return F.round(total, 1)

    def retention_risk(self, health: Column) -> Column:
        return banded(health, self.risk_bands, self.risk_fallback, strict=False)

    def case_study_ready(self, arr: Column, health: Column) -> Column:
        cond = (arr > F.lit(float(self.case_study_arr))) & (health >= dec(self.case_study_health))
        return F.coalesce(cond, F.lit(False))

    def reference_tier(self, score: Column) -> Column:
        return banded(score, self.tier_bands, self.tier_fallback, strict=False)


DEFAULT_ADOPTION = AdoptionScoring()
DEFAULT_READINESS = ReadinessScoring()
