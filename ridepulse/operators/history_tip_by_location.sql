-- Sum of every stored total per location text.
SELECT location, sum(total_tip) AS total_tip, count(*) AS documents
FROM tip_history
WHERE location IS NOT NULL
GROUP BY location
