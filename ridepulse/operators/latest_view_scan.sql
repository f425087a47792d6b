-- Zone totals of valid L<id> keys with a finite total in the latest-value store.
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
)
SELECT location_id, total_tip FROM current_totals
