-- The changelog rebuilt from trips, with zone centres.
WITH zone_features AS (
    SELECT z.load_id, f.pos, f.feature
    FROM zone_geojson z,
         LATERAL (SELECT unnest(z.features) AS feature, generate_subscripts(z.features, 1) AS pos) f
), usable AS (
    SELECT load_id, pos,
           TRY_CAST(regexp_extract(trim(feature.properties.locationid), '^([0-9]+)(\.0+)?$', 1) AS INTEGER) AS location_id,
           feature.properties.bbox AS b
    FROM zone_features
    WHERE feature.properties IS NOT NULL
      AND regexp_matches(trim(feature.properties.locationid), '^([0-9]+)(\.0+)?$')
      AND len(feature.properties.bbox) = 4
      AND list_count(feature.properties.bbox) = 4
), zone_table AS (
    SELECT location_id,
           (b[2] + b[4]) / 2 AS lat,
           (b[1] + b[3]) / 2 AS lon,
           CAST((b[2] + b[4]) / 2 AS VARCHAR) || ',' || CAST((b[1] + b[3]) / 2 AS VARCHAR) AS location,
           load_id
    FROM usable
    WHERE location_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY load_id DESC, pos DESC) = 1
), rides AS (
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
)
SELECT r.seq, r.location_id, r.window_end AS time, z.location, r.total_tip
FROM running r LEFT JOIN zone_table z USING (location_id)
