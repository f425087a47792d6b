-- Final totals of windows ending on a whole hour, summed per location.
WITH documents AS (
    SELECT DISTINCT seq, time, location_id, location, total_tip FROM tip_history
), finals AS (
    SELECT location_id, time AS window_end, total_tip, seq AS last_seq, location,
           count(*) OVER (PARTITION BY location_id, time) AS updates
    FROM documents
    QUALIFY row_number() OVER (PARTITION BY location_id, time ORDER BY seq DESC) = 1
)
SELECT location, sum(total_tip) AS total_tip, count(*) AS windows
FROM finals
WHERE epoch_us(window_end) % 3600000000 = 0 AND location IS NOT NULL
GROUP BY location
