-- The seven best zones from the latest-value store, zero-filled over 1 to 263.
WITH valid_kv AS MATERIALIZED (
    SELECT key, CAST(value AS JSON) AS doc
    FROM latest_kv
    WHERE regexp_matches(key, '^L([1-9][0-9]*)$') AND json_valid(value)
), kv AS (
    SELECT TRY_CAST(regexp_extract(key, '^L([1-9][0-9]*)$', 1) AS INTEGER) AS location_id,
           CASE WHEN json_type(doc) = 'OBJECT'
                     AND json_type(doc, '$.total_tip') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
                THEN TRY_CAST(json_extract_string(doc, '$.total_tip') AS DOUBLE) END AS total_tip
    FROM valid_kv
), current_totals AS (
    SELECT location_id, total_tip FROM kv
    WHERE location_id BETWEEN 1 AND 263 AND total_tip IS NOT NULL AND isfinite(total_tip)
), filled AS (
    SELECT d.range::INTEGER AS location_id, coalesce(c.total_tip, 0.0) AS total_tip
    FROM range(1, 264) d LEFT JOIN current_totals c ON c.location_id = d.range
)
SELECT CAST(row_number() OVER (ORDER BY total_tip DESC, location_id) AS INTEGER) AS rank, location_id, total_tip
FROM filled
ORDER BY total_tip DESC, location_id
LIMIT 7
