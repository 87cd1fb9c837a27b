SELECT 'country' AS table_name, count(*) AS row_count FROM country
UNION ALL SELECT 'city', count(*) FROM city
UNION ALL SELECT 'countrylanguage', count(*) FROM countrylanguage
