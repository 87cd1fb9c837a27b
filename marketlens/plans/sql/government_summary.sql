WITH m AS (SELECT *, ((2 * CAST(GNP * 100 AS HUGEINT) * 1000000000000000 + Population) // (2 * CAST(Population AS HUGEINT))) AS pcs FROM country WHERE Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL AND Population >= 100000),
prof AS (SELECT CountryCode, count(DISTINCT Language) AS langs, count(*) FILTER (WHERE IsOfficial = 'T') AS o, count(*) FILTER (WHERE IsOfficial = 'F') AS u FROM countrylanguage WHERE CountryCode IN (SELECT Code FROM country) GROUP BY CountryCode),
r AS (SELECT m.*, prof.langs, ci.Population AS cap
      FROM m JOIN prof ON prof.CountryCode = m.Code LEFT JOIN city ci ON ci.ID = m.Capital),
s AS (SELECT *, CASE WHEN cap IS NOT NULL THEN sign(cap) * ((2 * abs(CAST(cap AS HUGEINT)) * 100000000000000 + Population) // (2 * CAST(Population AS HUGEINT))) END AS shs FROM r)
SELECT GovernmentForm, count(*) AS country_count,
  (CASE WHEN CAST((count(*)) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((sum(Population)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * ((2 * abs(CAST((sum(Population)) AS HUGEINT)) * 1 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT)))) / 1.0 END) AS avg_population,
  (CASE WHEN CAST((count(*) * 100000000000) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((sum(pcs)) AS HUGEINT)) * sign(CAST((count(*) * 100000000000) AS HUGEINT)) * ((2 * abs(CAST((sum(pcs)) AS HUGEINT)) * 100 + abs(CAST((count(*) * 100000000000) AS HUGEINT))) // (2 * abs(CAST((count(*) * 100000000000) AS HUGEINT)))) / 100.0 END) AS avg_gnp_per_capita,
  (CASE WHEN CAST((count(LifeExpectancy) * 10) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((sum(CAST(LifeExpectancy * 10 AS HUGEINT))) AS HUGEINT)) * sign(CAST((count(LifeExpectancy) * 10) AS HUGEINT)) * ((2 * abs(CAST((sum(CAST(LifeExpectancy * 10 AS HUGEINT))) AS HUGEINT)) * 100 + abs(CAST((count(LifeExpectancy) * 10) AS HUGEINT))) // (2 * abs(CAST((count(LifeExpectancy) * 10) AS HUGEINT)))) / 100.0 END) AS avg_life_exp,
  (CASE WHEN CAST((count(*)) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((sum(langs)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * ((2 * abs(CAST((sum(langs)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT)))) / 100.0 END) AS avg_lang_diversity,
  (CASE WHEN CAST((count(shs) * 1000000000000) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((sum(shs)) AS HUGEINT)) * sign(CAST((count(shs) * 1000000000000) AS HUGEINT)) * ((2 * abs(CAST((sum(shs)) AS HUGEINT)) * 100 + abs(CAST((count(shs) * 1000000000000) AS HUGEINT))) // (2 * abs(CAST((count(shs) * 1000000000000) AS HUGEINT)))) / 100.0 END) AS avg_capital_share_perc
FROM s GROUP BY GovernmentForm HAVING count(*) >= 2
