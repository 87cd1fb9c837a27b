SELECT ci.ID AS CityID, ci.Name AS City, ci.Population AS CityPopulation, c.Code AS CountryCode,
  c.Name AS Country, c.Population AS CountryPopulation, c.Continent,
  rank() OVER (PARTITION BY c.Code ORDER BY ci.Population DESC NULLS LAST) AS ranking,
  (CASE WHEN CAST((c.Population) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((ci.Population * 100) AS HUGEINT)) * sign(CAST((c.Population) AS HUGEINT)) * ((2 * abs(CAST((ci.Population * 100) AS HUGEINT)) * 100 + abs(CAST((c.Population) AS HUGEINT))) // (2 * abs(CAST((c.Population) AS HUGEINT)))) / 100.0 END) AS urban_concentration_perc
FROM city ci JOIN country c ON ci.CountryCode = c.Code
