SELECT *, row_number() OVER (PARTITION BY page ORDER BY team) AS place
FROM (SELECT 'shooting' AS page, team FROM shots UNION SELECT 'passing', team FROM passes)
WHERE team IS NOT NULL
