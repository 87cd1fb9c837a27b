SELECT c.Code, c.Name, c.Population, coalesce(a.cc, 0) AS city_count, coalesce(a.cp, 0) AS city_population,
  (CASE WHEN CAST((c.Population) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((coalesce(a.cp, 0) * 100) AS HUGEINT)) * sign(CAST((c.Population) AS HUGEINT)) * ((2 * abs(CAST((coalesce(a.cp, 0) * 100) AS HUGEINT)) * 100 + abs(CAST((c.Population) AS HUGEINT))) // (2 * abs(CAST((c.Population) AS HUGEINT)))) / 100.0 END) AS urban_share_perc
FROM country c LEFT JOIN (
  SELECT CountryCode, count(*) AS cc, sum(CASE WHEN Population >= 0 THEN Population END) AS cp FROM city GROUP BY CountryCode
) a ON a.CountryCode = c.Code
