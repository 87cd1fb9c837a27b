SELECT * FROM city
WHERE Name IS NOT NULL AND ID IS NOT NULL AND Population IS NOT NULL AND CountryCode IS NOT NULL AND Population >= 0
