SELECT c.Code AS CountryCode, c.Name AS Country, c.Population AS CountryPopulation,
  ci.ID AS CityID, ci.Name AS City, ci.Population AS CityPopulation
FROM country c JOIN city ci ON ci.CountryCode = c.Code
