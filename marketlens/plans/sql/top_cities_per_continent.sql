SELECT Continent, position, ID, City, CountryCode, Population FROM (
  SELECT c.Continent, ci.ID, ci.Name AS City, ci.CountryCode, ci.Population,
         row_number() OVER (PARTITION BY c.Continent ORDER BY ci.Population DESC, ci.ID) AS position
  FROM city ci JOIN country c ON ci.CountryCode = c.Code WHERE ci.Population IS NOT NULL) x
WHERE position <= 10
