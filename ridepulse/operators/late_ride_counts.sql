-- Usable rides by how many of their two windows are late.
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
), per_ride AS (
    SELECT seq, CAST(sum(CASE WHEN watermark IS NOT NULL AND window_end <= watermark THEN 1 ELSE 0 END) AS INTEGER) AS late_windows
    FROM pairs GROUP BY seq
)
SELECT late_windows, count(*) AS rides FROM per_ride GROUP BY late_windows
