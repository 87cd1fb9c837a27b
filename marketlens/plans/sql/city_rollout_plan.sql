WITH c AS (
  SELECT m.Code, t.ID, t.Name, t.Population,
         sum(t.Population) OVER (PARTITION BY m.Code ORDER BY t.Population DESC, t.ID ROWS UNBOUNDED PRECEDING) AS upto,
         sum(t.Population) OVER (PARTITION BY m.Code) AS total,
         row_number() OVER (PARTITION BY m.Code ORDER BY t.Population DESC, t.ID) AS city_order
  FROM city t JOIN (SELECT Code FROM country WHERE Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL) m ON t.CountryCode = m.Code WHERE t.Population > 0)
SELECT Code, city_order, ID, Name AS city, Population AS city_population, CAST((upto * 20000 + total) // (2 * total) AS DOUBLE) / 100 AS cumulative_perc
FROM c WHERE 2 * (upto - Population) < total
