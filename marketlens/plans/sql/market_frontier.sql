WITH m AS (SELECT *, CAST(GNP * 100 AS HUGEINT) AS g, CAST(Population AS HUGEINT) AS p FROM country WHERE Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL)
SELECT a.Code, a.Name, a.Population,
       CAST((a.g * 20000 * 100 + a.p) // (2 * a.p) AS DOUBLE) / 100 AS GNPperCapita, a.LifeExpectancy
FROM m a
WHERE NOT EXISTS (
  SELECT 1 FROM m b
  WHERE b.p >= a.p AND b.g * a.p >= a.g * b.p AND b.LifeExpectancy >= a.LifeExpectancy
    AND (b.p > a.p OR b.g * a.p > a.g * b.p OR b.LifeExpectancy > a.LifeExpectancy))
