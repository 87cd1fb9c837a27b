WITH m AS (
  SELECT *, ln(Population) AS lp, CAST(GNP * 1000000 AS DOUBLE) / CAST(Population AS DOUBLE) AS pc FROM country WHERE Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL),
b AS (SELECT min(lp) AS lp0, max(lp) AS lp1, min(pc) AS pc0, max(pc) AS pc1,
             min(LifeExpectancy) AS e0, max(LifeExpectancy) AS e1 FROM m),
n AS (
  SELECT m.*,
    round(CAST(CAST(((lp - lp0) / NULLIF(lp1 - lp0, 0)) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS population_norm,
    round(CAST(CAST((lp - lp0 / NULLIF(lp1 - lp0, 0)) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS population_norm_unbracketed,
    round(CAST(CAST(((pc - pc0) / NULLIF(pc1 - pc0, 0)) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS gnp_norm,
    (CASE WHEN CAST(((e1 - e0) * 10) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(((LifeExpectancy - e0) * 10) AS HUGEINT)) * sign(CAST(((e1 - e0) * 10) AS HUGEINT)) * ((2 * abs(CAST(((LifeExpectancy - e0) * 10) AS HUGEINT)) * 100 + abs(CAST(((e1 - e0) * 10) AS HUGEINT))) // (2 * abs(CAST(((e1 - e0) * 10) AS HUGEINT)))) / 100.0 END) AS life_expect_norm
  FROM m, b)
SELECT Code, Name, Population, (CASE WHEN CAST((Population) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((CAST(GNP * 100 AS HUGEINT) * 10000) AS HUGEINT)) * sign(CAST((Population) AS HUGEINT)) * ((2 * abs(CAST((CAST(GNP * 100 AS HUGEINT) * 10000) AS HUGEINT)) * 100 + abs(CAST((Population) AS HUGEINT))) // (2 * abs(CAST((Population) AS HUGEINT)))) / 100.0 END) AS GNPperCapita, LifeExpectancy, population_norm_unbracketed AS population_norm, gnp_norm,
  life_expect_norm, round(CAST(population_norm_unbracketed AS DECIMAL(20,2)) * 0.4 + CAST(gnp_norm AS DECIMAL(20,2)) * 0.35 + CAST(life_expect_norm AS DECIMAL(20,2)) * 0.25, 2)::DOUBLE AS market_potential_score
FROM n ORDER BY market_potential_score DESC NULLS LAST, Code LIMIT 20
