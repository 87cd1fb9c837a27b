WITH m AS (
  SELECT *, ln(Population) AS lp, CAST(GNP * 1000000 AS DOUBLE) / CAST(Population AS DOUBLE) AS pc FROM country WHERE Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL),
prof AS (SELECT CountryCode, count(DISTINCT Language) AS langs, count(*) FILTER (WHERE IsOfficial = 'T') AS o, count(*) FILTER (WHERE IsOfficial = 'F') AS u FROM countrylanguage WHERE CountryCode IN (SELECT Code FROM country) GROUP BY CountryCode),
b AS (SELECT min(lp) AS lp0, max(lp) AS lp1, min(pc) AS pc0, max(pc) AS pc1 FROM m),
lb AS (SELECT min(langs) AS l0, max(langs) AS l1 FROM prof),
f AS (
  SELECT m.*, prof.langs, prof.o, prof.u,
         (lp - lp0) / NULLIF(lp1 - lp0, 0) AS p,
         (pc - pc0) / NULLIF(pc1 - pc0, 0) AS g,
         (langs - l0) / NULLIF(l1 - l0, 0) AS l
  FROM m JOIN prof ON prof.CountryCode = m.Code, b, lb),
mu AS (SELECT avg(p) AS mp, avg(g) AS mg, avg(l) AS ml FROM f),
seg AS (
  SELECT f.*, CASE WHEN p > mp + 0.1 AND g > mg + 0.1 THEN 'High Value'
                   WHEN p > mp AND g <= mg THEN 'Emerging'
                   WHEN p <= mp AND g > mg + 0.1 THEN 'Niche Premium'
                   WHEN g < mg AND l > ml + 0.1 THEN 'Challenging'
                   ELSE 'Mid-tier' END AS market_type
  FROM f, mu)
SELECT Code, Name, Population, (CASE WHEN CAST((Population) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((CAST(GNP * 100 AS HUGEINT) * 10000) AS HUGEINT)) * sign(CAST((Population) AS HUGEINT)) * ((2 * abs(CAST((CAST(GNP * 100 AS HUGEINT) * 10000) AS HUGEINT)) * 100 + abs(CAST((Population) AS HUGEINT))) // (2 * abs(CAST((Population) AS HUGEINT)))) / 100.0 END) AS GNPperCapita, round(CAST(CAST((p) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS population_norm, round(CAST(CAST((g) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS gnp_norm,
  langs AS lang_diversity, round(CAST(CAST((l) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS lang_norm, market_type FROM seg
