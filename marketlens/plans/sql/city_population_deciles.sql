WITH r AS (
  SELECT Population, row_number() OVER (ORDER BY Population, ID) AS rn, count(*) OVER () AS n
  FROM city WHERE Population IS NOT NULL),
ps AS (SELECT CAST(CAST(i AS DOUBLE) / 10 AS DECIMAL(3,1)) AS p FROM range(1, 10) AS t(i)),
total AS (SELECT count(*) AS n FROM city WHERE Population IS NOT NULL)
SELECT CAST(ps.p AS DOUBLE) AS p, r.Population AS value
FROM ps CROSS JOIN total
LEFT JOIN r ON r.rn = floor(ps.p * total.n)
