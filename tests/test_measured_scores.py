"""The measured engagement and measured health scores on hand-sized inputs."""

from __future__ import annotations

import datetime as dt

from fixtures import AS_OF, GOLDEN_EVENTS, GOLDEN_ORGS, event_row, sources
from usagelens.operators.adoption import measured_ai_engagement
from usagelens.operators.readiness import health_with_support_and_renewal
from usagelens.plans.marts import Marts


def test_measured_engagement_replaces_the_fixed_85(spark):
    marts = Marts(spark, sources=sources(spark), as_of=AS_OF)
    got = {r.org_id: r for r in measured_ai_engagement(
        marts.resolved, marts.daily, marts.sources.accounts, AS_OF,
        organizations=marts.sources.organizations).collect()}
    # o1: 2 of its 3 active actors used AI (66.67%): 0.4 x 40 + 3 x 2 + 0.3 x 66.67 = 42.001.
    assert got["o1"].active_users == 3 and got["o1"].ai_user_share == 66.67
    assert (got["o1"].measured_adoption_score, got["o1"].measured_adoption_tier) == (42.0, "At-Risk")
    assert got["o1"].fixed_engagement_score == 47.5
    # o3: its one actor used AI: 40 + 3 + 30 = 73.
    assert (got["o3"].measured_adoption_score, got["o3"].measured_adoption_tier) == (73.0, "Adopter")


def test_health_with_support_and_renewal(spark):
    # Made-up issues for o2: ten created, one SLA breach (10%), on a second active day.
    extra = [event_row(f"i{k}", 1, "issue:created", "u3", "2024-01-29") for k in range(10)]
    extra.append(event_row("s1", 1, "sla:breached", "u3", "2024-01-29"))
    orgs = [GOLDEN_ORGS[0], ("o2", "Birch", None, dt.datetime(2023, 3, 1))]
    src = sources(spark, events=GOLDEN_EVENTS + extra, orgs=orgs)
    marts = Marts(spark, sources=src, as_of=AS_OF)
    got = {r.org_id: r for r in health_with_support_and_renewal(
        marts.daily, marts.resolved, src.users, src.organizations, AS_OF).collect()}
    o2 = got["o2"]
    # Usage 2 days (17.5); 1 actor per day on 1 seat (33.3); 10% breaches (70 x 0.2 = 14.0);
    # renewal on 2024-03-01 is 29 days away (0 points).
    assert (o2.issues_created, o2.sla_breaches) == (10, 1)
    assert (o2.usage_component, o2.engagement_component, o2.support_component) == (17.5, 33.3, 14.0)
    assert (o2.days_to_renewal, o2.renewal_component) == (29, 0.0)
    assert (o2.health_score, o2.retention_risk) == (64.8, "High")
    # Breaches without any created issue are bad support, not unknown support.
    only_breaches = sources(spark, events=[*GOLDEN_EVENTS, extra[-1]], orgs=orgs)
    marts = Marts(spark, sources=only_breaches, as_of=AS_OF)
    breached = {r.org_id: r for r in health_with_support_and_renewal(
        marts.daily, marts.resolved, only_breaches.users, only_breaches.organizations, AS_OF).collect()}["o2"]
    assert (breached.issues_created, breached.sla_breaches) == (0, 1)
    assert breached.support_component < 17.0
    # o1 has no created issues and no creation date: the fixed 85 and 10 apply.
    o1 = got["o1"]
    assert (o1.support_component, o1.renewal_component, o1.health_score) == (17.0, 10.0, 72.5)
