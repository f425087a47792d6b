-- Tip total and ride count per pickup zone and whole UTC hour.
WITH rides AS (
    SELECT seq,
           coalesce(PULocationID, 0) AS location_id,
           coalesce(tip_amount, 0.0) AS tip,
           tpep_dropoff_datetime AS event_time,
           epoch_us(tpep_dropoff_datetime) AS t_us
    FROM trips
    WHERE tpep_dropoff_datetime IS NOT NULL
)
SELECT location_id, to_timestamp(((floor(t_us / 3600000000.0))::BIGINT + 1) * 3600) AS window_end,
       sum(tip) AS total_tip, count(*) AS rides
FROM rides
GROUP BY 1, 2
