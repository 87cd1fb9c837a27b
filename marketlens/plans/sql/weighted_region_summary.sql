SELECT Continent, Region, count(DISTINCT Code) AS country_count, sum(Population) AS total_population,
  (CASE WHEN CAST((sum(Population)) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((sum(CAST(GNP * 1000000 AS HUGEINT))) AS HUGEINT)) * sign(CAST((sum(Population)) AS HUGEINT)) * ((2 * abs(CAST((sum(CAST(GNP * 1000000 AS HUGEINT))) AS HUGEINT)) * 100 + abs(CAST((sum(Population)) AS HUGEINT))) // (2 * abs(CAST((sum(Population)) AS HUGEINT)))) / 100.0 END) AS weighted_gnp_per_capita,
  (CASE WHEN CAST((sum(Population) * 10) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((sum(CAST(LifeExpectancy * 10 AS HUGEINT) * Population)) AS HUGEINT)) * sign(CAST((sum(Population) * 10) AS HUGEINT)) * ((2 * abs(CAST((sum(CAST(LifeExpectancy * 10 AS HUGEINT) * Population)) AS HUGEINT)) * 100 + abs(CAST((sum(Population) * 10) AS HUGEINT))) // (2 * abs(CAST((sum(Population) * 10) AS HUGEINT)))) / 100.0 END) AS weighted_life_expectancy
FROM country WHERE Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL GROUP BY Continent, Region
