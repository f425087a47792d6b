-- Stored totals per zone for every UTC day, Monday week and month.
WITH p AS (
    SELECT 'day' AS period, CAST(date_trunc('day', time AT TIME ZONE 'UTC') AS DATE) AS period_start, location_id, total_tip FROM tip_history
    UNION ALL
    SELECT 'week', CAST(date_trunc('week', time AT TIME ZONE 'UTC') AS DATE), location_id, total_tip FROM tip_history
    UNION ALL
    SELECT 'month', CAST(date_trunc('month', time AT TIME ZONE 'UTC') AS DATE), location_id, total_tip FROM tip_history
)
SELECT period, period_start, location_id, sum(total_tip) AS total_tip, count(*) AS documents
FROM p
GROUP BY 1, 2, 3
