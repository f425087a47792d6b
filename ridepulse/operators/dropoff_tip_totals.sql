-- Tip total and last seq per drop-off zone and 1 h window sliding by 30 min.
WITH rides AS (
    SELECT seq,
           coalesce(DOLocationID, 0) AS location_id,
           coalesce(tip_amount, 0.0) AS tip,
           epoch_us(tpep_dropoff_datetime) AS t_us
    FROM trips
    WHERE tpep_dropoff_datetime IS NOT NULL
), pairs AS (
    SELECT r.*, to_timestamp(((floor(r.t_us / 1800000000.0))::BIGINT + k.k) * 1800) AS window_end
    FROM rides r, range(1, 3) AS k(k)
)
SELECT location_id, window_end, sum(tip) AS total_tip, max(seq) AS last_seq
FROM pairs
GROUP BY location_id, window_end
