SELECT 'language_without_country' AS check_name, (SELECT count(*) FROM countrylanguage l WHERE l.CountryCode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM country c WHERE c.Code = l.CountryCode)) AS violations
UNION ALL SELECT 'country_without_language' AS check_name, (SELECT count(*) FROM country c WHERE NOT EXISTS (SELECT 1 FROM countrylanguage l WHERE l.CountryCode = c.Code)) AS violations
UNION ALL SELECT 'capital_without_city' AS check_name, (SELECT count(*) FROM country c WHERE c.Capital IS NOT NULL AND NOT EXISTS (SELECT 1 FROM city ci WHERE ci.ID = c.Capital)) AS violations
UNION ALL SELECT 'city_without_country' AS check_name, (SELECT count(*) FROM city ci WHERE ci.CountryCode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM country c WHERE c.Code = ci.CountryCode)) AS violations
