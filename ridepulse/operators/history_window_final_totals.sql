-- The final total per zone and window: the stored row of the highest seq.
WITH documents AS (
    SELECT DISTINCT seq, time, location_id, location, total_tip FROM tip_history
), finals AS (
    SELECT location_id, time AS window_end, total_tip, seq AS last_seq, location,
           count(*) OVER (PARTITION BY location_id, time) AS updates
    FROM documents
    QUALIFY row_number() OVER (PARTITION BY location_id, time ORDER BY seq DESC) = 1
)
SELECT location_id, window_end, total_tip, last_seq, updates FROM finals
