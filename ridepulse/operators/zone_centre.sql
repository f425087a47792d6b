-- The box centre of every usable feature.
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
)
SELECT load_id, pos - 1 AS position, location_id, (b[2] + b[4]) / 2 AS lat, (b[1] + b[3]) / 2 AS lon,
       CAST((b[2] + b[4]) / 2 AS VARCHAR) || ',' || CAST((b[1] + b[3]) / 2 AS VARCHAR) AS location
FROM usable WHERE location_id IS NOT NULL
