-- The zone and sliding window with the highest tip total in each hour.
WITH totals AS (
WITH rides AS (
        SELECT seq,
               coalesce(PULocationID, 0) AS location_id,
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
), by_hour AS (
    SELECT to_timestamp(floor((epoch_us(window_end) - 1) / 3600000000.0) * 3600) AS hour_start, *
    FROM totals
)
SELECT hour_start, location_id, window_end, total_tip
FROM by_hour
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY total_tip DESC, location_id, window_end) = 1
