-- Zones with a current total of at least 100, with their past final window totals.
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
), documents AS (
    SELECT DISTINCT seq, time, location_id, location, total_tip FROM tip_history
), finals AS (
    SELECT location_id, time AS window_end, total_tip, seq AS last_seq, location,
           count(*) OVER (PARTITION BY location_id, time) AS updates
    FROM documents
    QUALIFY row_number() OVER (PARTITION BY location_id, time ORDER BY seq DESC) = 1
), pattern AS (
    SELECT location_id, count(*) AS windows, avg(total_tip) AS avg_total,
           stddev_samp(total_tip) AS stddev_total, max(total_tip) AS max_total
    FROM finals GROUP BY location_id
)
SELECT c.location_id, c.total_tip, coalesce(p.windows, 0) AS windows, p.avg_total,
       CASE WHEN p.windows >= 2 THEN p.stddev_total END AS stddev_total, p.max_total
FROM current_totals c LEFT JOIN pattern p USING (location_id)
WHERE c.total_tip >= 100
