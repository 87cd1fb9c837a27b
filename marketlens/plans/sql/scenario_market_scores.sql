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
  FROM m, b),
w(scenario, wp, wg, wl) AS (VALUES ('balanced', CAST(0.4 AS DECIMAL(24,12)), CAST(0.35 AS DECIMAL(24,12)), CAST(0.25 AS DECIMAL(24,12))), ('size_first', CAST(0.6 AS DECIMAL(24,12)), CAST(0.2 AS DECIMAL(24,12)), CAST(0.2 AS DECIMAL(24,12))), ('wealth_first', CAST(0.2 AS DECIMAL(24,12)), CAST(0.6 AS DECIMAL(24,12)), CAST(0.2 AS DECIMAL(24,12))), ('longevity_first', CAST(0.2 AS DECIMAL(24,12)), CAST(0.2 AS DECIMAL(24,12)), CAST(0.6 AS DECIMAL(24,12))), ('wealth_over_size', CAST(-0.2 AS DECIMAL(24,12)), CAST(0.8 AS DECIMAL(24,12)), CAST(0.4 AS DECIMAL(24,12)))),
s AS (
  SELECT w.scenario, n.Code,
    round(CAST(population_norm AS DECIMAL(20,2)) * wp + CAST(gnp_norm AS DECIMAL(20,2)) * wg
          + CAST(life_expect_norm AS DECIMAL(20,2)) * wl, 2)::DOUBLE AS score
  FROM n, w)
SELECT scenario, Code, score, rank() OVER (PARTITION BY scenario ORDER BY score DESC NULLS LAST) AS ranking FROM s
