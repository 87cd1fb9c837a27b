SELECT * FROM country WHERE Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL
