"""Expected results of the customer jobs, as DuckDB SQL over the landed tables.

As in ``duckdb_sql``, each constant states one job at its default parameters.
"""

from __future__ import annotations

from usagelens.plans.duckdb_sql import DAILY_CTE, READINESS_CTE, RESOLVED_CTE, STAGED_CTE, _readiness_cte

_CHURN_CTE = """
outcomes AS (SELECT a.organization_id__c AS org_id, r.churned_on
             FROM primary_account a JOIN crm_renewals r ON r.account_id = a.id)"""

RETENTION_RISK_BACKTEST_SQL = "WITH" + DAILY_CTE + "," + _CHURN_CTE + """,
daily_h AS (SELECT s.as_of, x.* FROM daily x
            JOIN (SELECT unnest([DATE '2024-08-01', DATE '2024-09-01', DATE '2024-10-01']) AS as_of) s
            ON x.activity_date BETWEEN s.as_of - 90 AND s.as_of),""" + _readiness_cte(
    "hist", "as_of", "DATE '0001-01-01'", None, daily="daily_h", extra_key="as_of") + """,
judged AS (SELECT h.*, COALESCE(o.churned_on <= h.as_of + 90, false) AS churned
           FROM hist h JOIN outcomes o USING (org_id) WHERE o.churned_on IS NULL OR o.churned_on > h.as_of)
SELECT as_of, retention_risk, COUNT(*) AS orgs, COUNT(*) FILTER (churned) AS churned_orgs,
       CAST((20000 * COUNT(*) FILTER (churned) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10000 AS churn_rate,
       SUM(arr) AS arr, SUM(arr) FILTER (churned) AS churned_arr
FROM judged GROUP BY as_of, retention_risk"""

RENEWAL_PIPELINE_SQL = "WITH" + READINESS_CTE + """,
due AS (SELECT a.organization_id__c AS org_id, a.current_arr__c AS arr, r.renewal_date,
               CASE WHEN r.renewal_date <= DATE '2025-01-31' THEN 30
                    WHEN r.renewal_date <= DATE '2025-03-02' THEN 60 ELSE 90 END AS horizon_days
        FROM crm_accounts a JOIN crm_renewals r ON r.account_id = a.id
        WHERE a.organization_id__c IS NOT NULL AND r.renewal_date BETWEEN DATE '2025-01-01' AND DATE '2025-04-01'
          AND (r.churned_on IS NULL OR r.churned_on > DATE '2025-01-01'))
SELECT d.org_id, CAST(d.horizon_days AS INTEGER) AS horizon_days, ANY_VALUE(o.name) AS org_name,
       COUNT(*) AS renewing_accounts, MIN(d.renewal_date) AS next_renewal_date, SUM(d.arr) AS renewing_arr,
       ANY_VALUE(h.health_score) AS health_score, ANY_VALUE(h.retention_risk) AS retention_risk
FROM due d LEFT JOIN organizations o ON o.id = d.org_id LEFT JOIN readiness h ON h.org_id = d.org_id
GROUP BY d.org_id, d.horizon_days"""

SUPPORT_TICKET_HEALTH_SQL = "WITH" + READINESS_CTE + """,
counted AS (
  SELECT org_id, COUNT(*) AS tickets, COUNT(*) FILTER (resolved_at IS NULL) AS open_tickets,
         AVG(date_diff('microsecond', created_at, resolved_at) / 3600000000.0) FILTER (resolved_at >= created_at)
           AS mean_resolution_hours,
         COUNT(*) FILTER (satisfaction BETWEEN 0 AND 100) AS rated_tickets,
         SUM(satisfaction) FILTER (satisfaction BETWEEN 0 AND 100) AS stars
  FROM support_tickets
  WHERE org_id IS NOT NULL
    AND CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2024-10-03' AND DATE '2025-01-01'
  GROUP BY org_id),
-- A fifth of the mean, in tenths: 2 * stars / n, half up.
measured AS (SELECT *, COALESCE((4 * stars + rated_tickets) // (2 * rated_tickets), 170) AS tenths FROM counted)
SELECT m.org_id, m.tickets, m.open_tickets, m.mean_resolution_hours, m.rated_tickets,
       CAST(m.stars AS DOUBLE) / NULLIF(m.rated_tickets, 0) AS mean_satisfaction,
       CAST(m.tenths AS DOUBLE) / 10 AS support_component,
       ROUND(h.health_score - 17 + CAST(m.tenths AS DOUBLE) / 10, 1) AS health_score
FROM measured m LEFT JOIN readiness h ON h.org_id = m.org_id"""

USAGE_CONCENTRATION_SQL = "WITH" + RESOLVED_CTE + """,
per_user AS (SELECT org_id, distinct_id, COUNT(*) AS n FROM resolved
             WHERE activity_date BETWEEN DATE '2024-12-02' AND DATE '2025-01-01' AND NOT starts_with(distinct_id, 'org-')
             GROUP BY org_id, distinct_id),
placed AS (SELECT *, SUM(n) OVER (PARTITION BY org_id) AS events,
                  ROW_NUMBER() OVER most AS place, SUM(n) OVER (most ROWS UNBOUNDED PRECEDING) AS so_far
           FROM per_user WINDOW most AS (PARTITION BY org_id ORDER BY n DESC, distinct_id))
SELECT org_id, COUNT(*) AS users, CAST(ANY_VALUE(events) AS BIGINT) AS events,
       MAX(distinct_id) FILTER (place = 1) AS top_user_id,
       CAST((20000 * MAX(n) + ANY_VALUE(events)) // (2 * ANY_VALUE(events)) AS DOUBLE) / 10000 AS top_user_share,
       MIN(place) FILTER (2 * so_far >= events) AS users_for_half
FROM placed GROUP BY org_id"""

USAGE_SHIFT_MONITOR_SQL = "WITH" + DAILY_CTE + """,
weekly AS (SELECT org_id, date_diff('day', activity_date, DATE '2024-12-31') // 7 AS week, SUM(total_event_count) AS n,
                  MAX(current_arr) AS arr
           FROM daily WHERE activity_date BETWEEN DATE '2024-10-02' AND DATE '2024-12-31' GROUP BY 1, 2),
filled AS (SELECT o.org_id, w.week, COALESCE(k.n, 0) AS n, o.arr
           FROM (SELECT org_id, MAX(arr) AS arr FROM weekly GROUP BY org_id) o CROSS JOIN range(13) w(week)
           LEFT JOIN weekly k ON k.org_id = o.org_id AND k.week = w.week),
ranges AS (SELECT org_id, MAX(n) FILTER (week = 0) AS latest, MIN(n) FILTER (week > 0) AS low,
                  MEDIAN(n) FILTER (week > 0) AS median, MAX(n) FILTER (week > 0) AS high, MAX(arr) AS arr
           FROM filled GROUP BY org_id)
SELECT org_id, CAST(latest AS BIGINT) AS latest_events, CAST(low AS BIGINT) AS lowest_events,
       CAST(median AS DOUBLE) AS median_events, CAST(high AS BIGINT) AS highest_events,
       CASE WHEN latest < low THEN 'drop' WHEN latest > high THEN 'rise' ELSE 'steady' END AS shift, arr AS current_arr
FROM ranges"""

USER_SESSIONS_SQL = "WITH" + STAGED_CTE + """,
people AS (SELECT distinct_id, timezone('UTC', "timestamp") AS moment, event_category = 'AI Features' AS is_ai
           FROM staged WHERE event_source = 'user_level' AND distinct_id IS NOT NULL AND "timestamp" IS NOT NULL),
marked AS (SELECT *, COALESCE(moment - LAG(moment) OVER (PARTITION BY distinct_id ORDER BY moment) > INTERVAL 30 MINUTE, true) AS starts
           FROM people),
numbered AS (SELECT *, SUM(CAST(starts AS INTEGER)) OVER (PARTITION BY distinct_id ORDER BY moment) AS session FROM marked)
SELECT n.distinct_id, MIN(moment) AS session_start, MAX(moment) AS session_end, ANY_VALUE(u.org_id) AS org_id,
       COUNT(*) AS events, COUNT(*) FILTER (is_ai) AS ai_events
FROM numbered n LEFT JOIN (SELECT id, MIN(organization_id) AS org_id FROM app_users GROUP BY id) u ON u.id = n.distinct_id
GROUP BY n.distinct_id, session"""
