WITH s AS (
  SELECT DISTINCT l.Language, c.Code, c.Population FROM countrylanguage l JOIN country c ON l.CountryCode = c.Code
  WHERE l.IsOfficial = 'T' AND l.Language IS NOT NULL AND Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL)
SELECT a.Language, count(DISTINCT a.Code) AS market_count, count(*) // 2 AS pair_count,
       (SELECT sum(Population) FROM s WHERE s.Language = a.Language) AS total_population
FROM s a JOIN s b ON a.Language = b.Language AND a.Code <> b.Code
GROUP BY a.Language
