SELECT m.Name AS Country, ci.Name AS Capital, m.Population AS country_population,
  ci.Population AS capital_population, (CASE WHEN CAST((m.Population) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((ci.Population * 100) AS HUGEINT)) * sign(CAST((m.Population) AS HUGEINT)) * ((2 * abs(CAST((ci.Population * 100) AS HUGEINT)) * 100 + abs(CAST((m.Population) AS HUGEINT))) // (2 * abs(CAST((m.Population) AS HUGEINT)))) / 100.0 END) AS capital_share_perc
FROM (SELECT * FROM country WHERE Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL) m LEFT JOIN city ci ON ci.ID = m.Capital
