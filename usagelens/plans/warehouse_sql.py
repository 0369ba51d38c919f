"""Expected result of the scheduled runs, as DuckDB SQL over the landed tables.

Every run is stated from scratch: what a full build over the versions known on
its day gives.
"""

from __future__ import annotations

SCHEDULED_WAREHOUSE_RUNS_SQL = """WITH runs AS (
  SELECT CAST(unnest(generate_series(DATE '2024-12-25', DATE '2025-01-01', INTERVAL 1 DAY)) AS DATE) AS run_date),
known AS (
  SELECT r.run_date, e.*, ROW_NUMBER() OVER (PARTITION BY r.run_date, uuid ORDER BY _airbyte_extracted_at DESC NULLS LAST,
           "timestamp" DESC NULLS LAST, event DESC NULLS LAST, distinct_id DESC NULLS LAST) AS place
  FROM product_events e JOIN runs r ON e._airbyte_extracted_at IS NULL
    OR CAST(timezone('UTC', e._airbyte_extracted_at) AS DATE) <= r.run_date
  WHERE e._airbyte_meta.changes IS NULL),
found AS (
  SELECT k.run_date, CAST(timezone('UTC', k."timestamp") AS DATE) AS day,
         CASE WHEN k.distinct_id LIKE 'org-%' THEN substring(k.distinct_id, 5) ELSE u.organization_id END AS org_id,
         NOT starts_with(k.event, 'issue:') AND k.event LIKE '%ai_%' AS is_ai
  FROM known k LEFT JOIN app_users u ON u.id = k.distinct_id WHERE k.place = 1),
events AS (SELECT * FROM found WHERE org_id IS NOT NULL),
days AS (SELECT run_date, org_id, day, COUNT(*) AS n FROM events GROUP BY ALL),
ai AS (SELECT run_date, org_id, COUNT(*) AS n FROM events
       WHERE is_ai AND day >= run_date - 30 AND run_date IN (DATE '2024-12-25', DATE '2025-01-01') GROUP BY ALL),
-- The second snapshot keeps organizations that only the first one has.
merged AS (SELECT run_date, org_id, n FROM ai
           UNION ALL SELECT DATE '2025-01-01', org_id, n FROM ai a WHERE run_date = DATE '2024-12-25'
             AND NOT EXISTS (SELECT 1 FROM ai b WHERE b.run_date = DATE '2025-01-01' AND b.org_id = a.org_id))
SELECT r.run_date, 'org_daily_activity' AS table_name, COUNT(d.n) AS row_count, COUNT(DISTINCT d.org_id) AS org_count,
       CAST(COALESCE(SUM(d.n), 0) AS BIGINT) AS events
FROM runs r LEFT JOIN days d USING (run_date) GROUP BY r.run_date
UNION ALL
SELECT r.run_date, 'customer_ai_adoption_30d', COUNT(m.n), COUNT(DISTINCT m.org_id), CAST(COALESCE(SUM(m.n), 0) AS BIGINT)
FROM runs r LEFT JOIN merged m USING (run_date) WHERE r.run_date IN (DATE '2024-12-25', DATE '2025-01-01') GROUP BY r.run_date
UNION ALL
SELECT r.run_date, 'reference_readiness_30d', COUNT(DISTINCT d.org_id), COUNT(DISTINCT d.org_id), NULL
FROM runs r LEFT JOIN days d ON d.run_date = r.run_date AND d.day >= r.run_date - 90
WHERE r.run_date IN (DATE '2024-12-25', DATE '2025-01-01') GROUP BY r.run_date"""
