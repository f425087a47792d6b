-- The seven zones with the highest latest total, zero-filled over zones 1 to 263.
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
), latest AS (
    SELECT location_id, total_tip FROM running
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY seq DESC, window_end ASC) = 1
), filled AS (
    SELECT d.range::INTEGER AS location_id, coalesce(l.total_tip, 0.0) AS total_tip
    FROM range(1, 264) d LEFT JOIN latest l ON l.location_id = d.range
)
SELECT CAST(row_number() OVER (ORDER BY total_tip DESC, location_id) AS INTEGER) AS rank, location_id, total_tip
FROM filled
ORDER BY total_tip DESC, location_id
LIMIT 7
