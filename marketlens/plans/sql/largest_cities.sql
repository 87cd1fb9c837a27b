WITH m AS (SELECT * FROM country WHERE Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY CountryCode ORDER BY Population DESC) AS rk
      FROM city WHERE Population IS NOT NULL AND CountryCode IS NOT NULL),
lc AS (
  SELECT m.Continent, m.Code AS country_code, m.Name AS country, m.Population AS country_population,
         r.Name AS city, r.Population AS city_population,
         (CASE WHEN CAST((m.Population) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((r.Population * 100) AS HUGEINT)) * sign(CAST((m.Population) AS HUGEINT)) * ((2 * abs(CAST((r.Population * 100) AS HUGEINT)) * 100 + abs(CAST((m.Population) AS HUGEINT))) // (2 * abs(CAST((m.Population) AS HUGEINT)))) / 100.0 END) AS urban_concentration_perc
  FROM m JOIN r ON r.CountryCode = m.Code WHERE r.rk = 1)
SELECT * FROM lc
