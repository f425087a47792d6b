-- Each usable ride in the two 1 h windows (sliding by 30 min) holding its drop-off.
WITH rides AS (
    SELECT seq,
           coalesce(PULocationID, 0) AS location_id,
           coalesce(tip_amount, 0.0) AS tip,
           tpep_dropoff_datetime AS event_time,
           epoch_us(tpep_dropoff_datetime) AS t_us
    FROM trips
    WHERE tpep_dropoff_datetime IS NOT NULL
)
SELECT seq, location_id, tip,
       to_timestamp(((floor(t_us / 1800000000.0))::BIGINT + k.k) * 1800 - 3600) AS window_start,
       to_timestamp(((floor(t_us / 1800000000.0))::BIGINT + k.k) * 1800) AS window_end
FROM rides, (VALUES (1), (2)) AS k(k)
