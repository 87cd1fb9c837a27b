WITH r AS (
  SELECT Continent, Region, count(*) AS n, CAST(sum(GNP) * 100 AS HUGEINT) AS g, CAST(sum(GNPOld) * 100 AS HUGEINT) AS o, CAST(sum(Population) AS HUGEINT) AS p
  FROM country WHERE Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL AND GNPOld > 0 GROUP BY ALL),
f AS (
  SELECT Continent, Region, n,
         sign(g - o) * CAST((abs(g - o) * 20000 + o) // (2 * o) AS DOUBLE) / 100 AS growth,
         CAST((g * 2000000 + p) // (2 * p) AS DOUBLE) / 100 AS income
  FROM r)
SELECT Continent, Region, n AS market_count, growth AS gnp_growth_perc, income AS gnp_per_capita,
       dense_rank() OVER (ORDER BY growth DESC) AS growth_ranking, dense_rank() OVER (ORDER BY income DESC) AS income_ranking
FROM f
