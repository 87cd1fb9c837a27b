SELECT c.Code, c.Name, t.perc FROM country c
LEFT JOIN (SELECT CountryCode, sum(Percentage) AS perc FROM countrylanguage GROUP BY CountryCode) t ON t.CountryCode = c.Code
ORDER BY t.perc ASC NULLS FIRST, c.Code
