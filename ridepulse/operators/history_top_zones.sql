-- The seven zones 1 to 263 with the highest summed stored totals.
WITH sums AS (
    SELECT location_id, sum(total_tip) AS total_tip
    FROM tip_history WHERE location_id BETWEEN 1 AND 263
    GROUP BY location_id
)
SELECT CAST(row_number() OVER (ORDER BY total_tip DESC, location_id) AS INTEGER) AS rank, location_id, total_tip
FROM sums
ORDER BY total_tip DESC, location_id
LIMIT 7
