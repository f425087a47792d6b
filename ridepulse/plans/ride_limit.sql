-- The first 1000 rides by arrival order.
SELECT * FROM trips ORDER BY seq LIMIT 1000
