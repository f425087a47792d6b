-- Every feature of every zone load with its raw id text and box (position from 0).
SELECT z.load_id, f.pos - 1 AS position, f.feature.properties.locationid AS locationid, f.feature.properties.bbox AS bbox
FROM zone_geojson z,
     LATERAL (SELECT unnest(z.features) AS feature, generate_subscripts(z.features, 1) AS pos) f
