SELECT * FROM countrylanguage WHERE CountryCode IS NULL OR Language IS NULL
