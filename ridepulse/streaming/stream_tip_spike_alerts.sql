-- First running total per (zone, window) reaching 25, with the zone's earlier final window totals.
WITH rides AS (
    SELECT seq,
           coalesce(PULocationID, 0) AS location_id,
           coalesce(tip_amount, 0.0) AS tip,
           tpep_dropoff_datetime AS event_time,
           epoch_us(tpep_dropoff_datetime) AS t_us
    FROM trips
    WHERE tpep_dropoff_datetime IS NOT NULL
), marked AS (
    SELECT *,
           max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 10 SECOND AS watermark
    FROM rides
), pairs AS (
    SELECT m.seq, m.location_id, m.tip, m.event_time, m.watermark,
           to_timestamp(((floor(m.t_us / 1800000000.0))::BIGINT + k.k) * 1800) AS window_end
    FROM marked m, (VALUES (1), (2)) AS k(k)
), kept AS (
    SELECT * FROM pairs WHERE watermark IS NULL OR window_end > watermark
), running AS (
    SELECT seq, location_id, window_end,
           sum(tip) OVER (PARTITION BY location_id, window_end ORDER BY seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_tip
    FROM kept
), hits AS (
    SELECT * FROM running WHERE total_tip >= 25
    QUALIFY row_number() OVER (PARTITION BY location_id, window_end ORDER BY seq) = 1
), documents AS (
    SELECT DISTINCT seq, time, location_id, total_tip FROM tip_history
), finals AS (
    SELECT location_id, time AS past_end, total_tip AS past_total FROM documents
    QUALIFY row_number() OVER (PARTITION BY location_id, time ORDER BY seq DESC) = 1
)
SELECT h.seq, h.location_id, h.window_end, h.total_tip,
       count(f.past_end) AS windows, avg(f.past_total) AS avg_total, max(f.past_total) AS max_total
FROM hits h LEFT JOIN finals f ON f.location_id = h.location_id AND f.past_end < h.window_end
GROUP BY h.seq, h.location_id, h.window_end, h.total_tip
