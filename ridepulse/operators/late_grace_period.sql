-- Running totals with windows kept open 10 s past the watermark.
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
    SELECT * FROM pairs WHERE watermark IS NULL OR window_end + INTERVAL 10 SECOND > watermark
)
SELECT seq, location_id, window_end,
       sum(tip) OVER (PARTITION BY location_id, window_end ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_tip
FROM kept
