SELECT * FROM city WHERE CountryCode IS NULL
