-- The leaderboard from history after all rides: latest stored value per zone, zero-filled.
WITH latest AS (
    SELECT location_id, total_tip FROM tip_history
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY seq DESC, time ASC) = 1
), filled AS (
    SELECT d.range::INTEGER AS location_id, coalesce(l.total_tip, 0.0) AS total_tip
    FROM range(1, 264) d LEFT JOIN latest l ON l.location_id = d.range
)
SELECT CAST(row_number() OVER (ORDER BY total_tip DESC, location_id) AS INTEGER) AS rank, location_id, total_tip
FROM filled
ORDER BY total_tip DESC, location_id
LIMIT 7
