WITH m AS (SELECT Code, Name, CAST(GNP * 1000000 AS DOUBLE) / CAST(Population AS DOUBLE) AS pc FROM country WHERE Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY pc, Code) AS rn, count(*) OVER () AS n FROM m),
q AS (SELECT max(CASE WHEN rn = floor(0.25 * n) THEN pc END) AS q1,
             max(CASE WHEN rn = floor(0.75 * n) THEN pc END) AS q3 FROM r),
t AS (
  SELECT Code, Name, pc, rn, n,
    CASE WHEN rn > 0.9 * n THEN 'High Income' WHEN rn <= 0.1 * n THEN 'Low Income' ELSE 'Mid Income' END AS income_tier,
    CASE WHEN pc > q3 + 1.5 * (q3 - q1) THEN 'High Outlier' WHEN pc < q1 - 1.5 * (q3 - q1) THEN 'Low Outlier'
         ELSE 'Normal' END AS outlier_flag
  FROM r, q),
tot AS (SELECT count(*) AS total FROM country WHERE Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL)
SELECT income_tier, count(*) AS "count", (CASE WHEN CAST((max(total)) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((count(*) * 100) AS HUGEINT)) * sign(CAST((max(total)) AS HUGEINT)) * ((2 * abs(CAST((count(*) * 100) AS HUGEINT)) * 100 + abs(CAST((max(total)) AS HUGEINT))) // (2 * abs(CAST((max(total)) AS HUGEINT)))) / 100.0 END) AS percentage
FROM t, tot GROUP BY income_tier
