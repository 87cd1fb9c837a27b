SELECT (SELECT count(*) FROM country) AS country_count, (SELECT count(*) FROM city) AS city_count,
  (SELECT count(*) FROM countrylanguage) AS lang_count
