WITH m AS (SELECT * FROM country WHERE Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL),
prof AS (SELECT CountryCode, count(DISTINCT Language) AS langs, count(*) FILTER (WHERE IsOfficial = 'T') AS o, count(*) FILTER (WHERE IsOfficial = 'F') AS u FROM countrylanguage WHERE CountryCode IN (SELECT Code FROM country) GROUP BY CountryCode),
r AS (SELECT m.*, prof.langs, ((2 * CAST(GNP * 100 AS HUGEINT) * 1000000000000000 + Population) // (2 * CAST(Population AS HUGEINT))) AS pcs FROM m JOIN prof ON prof.CountryCode = m.Code)
SELECT Continent, count(DISTINCT Code) AS country_count, sum(Population) AS total_population,
  (CASE WHEN CAST((count(*) * 100000000000) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((sum(pcs)) AS HUGEINT)) * sign(CAST((count(*) * 100000000000) AS HUGEINT)) * ((2 * abs(CAST((sum(pcs)) AS HUGEINT)) * 100 + abs(CAST((count(*) * 100000000000) AS HUGEINT))) // (2 * abs(CAST((count(*) * 100000000000) AS HUGEINT)))) / 100.0 END) AS avg_gnp_per_capita,
  (CASE WHEN CAST((count(*)) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((sum(langs)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * ((2 * abs(CAST((sum(langs)) AS HUGEINT)) * 1 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT)))) / 1.0 END) AS avg_language_diversity
FROM r GROUP BY Continent
