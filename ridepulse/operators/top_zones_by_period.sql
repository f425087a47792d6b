-- The seven best zones 1 to 263 of every UTC day by summed stored totals.
WITH sums AS (
    SELECT CAST(date_trunc('day', time AT TIME ZONE 'UTC') AS DATE) AS period_start, location_id, sum(total_tip) AS total_tip
    FROM tip_history WHERE location_id BETWEEN 1 AND 263
    GROUP BY 1, 2
)
SELECT period_start, CAST(row_number() OVER (PARTITION BY period_start ORDER BY total_tip DESC, location_id) AS INTEGER) AS rank,
       location_id, total_tip
FROM sums
QUALIFY rank <= 7
