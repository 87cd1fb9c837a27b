SELECT count(DISTINCT c.Code) AS n FROM country c LEFT JOIN countrylanguage l ON c.Code = l.CountryCode
