SELECT c.Code AS CountryCode, c.Name AS Country, l.Language, l.IsOfficial, l.Percentage
FROM country c JOIN countrylanguage l ON l.CountryCode = c.Code
