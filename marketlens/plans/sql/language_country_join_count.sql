SELECT count(*) AS n FROM countrylanguage l LEFT JOIN country c ON l.CountryCode = c.Code
