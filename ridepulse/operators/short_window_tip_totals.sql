-- Tip total and last seq per pickup zone and 15 min window sliding by 5 min.
WITH rides AS (
    SELECT seq,
           coalesce(PULocationID, 0) AS location_id,
           coalesce(tip_amount, 0.0) AS tip,
           epoch_us(tpep_dropoff_datetime) AS t_us
    FROM trips
    WHERE tpep_dropoff_datetime IS NOT NULL
), pairs AS (
    SELECT r.*, to_timestamp(((floor(r.t_us / 300000000.0))::BIGINT + k.k) * 300) AS window_end
    FROM rides r, range(1, 4) AS k(k)
)
SELECT location_id, window_end, sum(tip) AS total_tip, max(seq) AS last_seq
FROM pairs
GROUP BY location_id, window_end
