SELECT 'market_base' AS view_name, (SELECT count(*) FROM country WHERE Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL) AS row_count
UNION ALL SELECT 'country_city_view', (SELECT count(*) FROM country c JOIN city ci ON ci.CountryCode = c.Code)
UNION ALL SELECT 'country_language_view', (SELECT count(*) FROM country c JOIN countrylanguage l ON l.CountryCode = c.Code)
