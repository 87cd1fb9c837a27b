SELECT Code, Name, Population, LifeExpectancy FROM country WHERE Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL ORDER BY Population, Code LIMIT 10
