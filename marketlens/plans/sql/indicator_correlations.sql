WITH v AS (
  SELECT ln(Population) AS log_population, ln(CAST(GNP * 1000000 AS DOUBLE) / CAST(Population AS DOUBLE)) AS log_gnp_per_capita,
         CAST(LifeExpectancy AS DOUBLE) AS life_expectancy,
         CASE WHEN SurfaceArea > 0 THEN ln(CAST(Population AS DOUBLE) / CAST(SurfaceArea AS DOUBLE)) END AS log_density
  FROM country WHERE Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL)
SELECT 'log_population' AS var_x, 'log_gnp_per_capita' AS var_y, count(*) FILTER (WHERE log_population IS NOT NULL AND log_gnp_per_capita IS NOT NULL) AS n,
  round(CAST(CAST((covar_pop(CASE WHEN log_population IS NOT NULL AND log_gnp_per_capita IS NOT NULL THEN log_population END, CASE WHEN log_population IS NOT NULL AND log_gnp_per_capita IS NOT NULL THEN log_gnp_per_capita END) / NULLIF(sqrt(var_pop(CASE WHEN log_population IS NOT NULL AND log_gnp_per_capita IS NOT NULL THEN log_population END) * var_pop(CASE WHEN log_population IS NOT NULL AND log_gnp_per_capita IS NOT NULL THEN log_gnp_per_capita END)), 0)) AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE AS pearson FROM v
UNION ALL
SELECT 'log_population' AS var_x, 'life_expectancy' AS var_y, count(*) FILTER (WHERE log_population IS NOT NULL AND life_expectancy IS NOT NULL) AS n,
  round(CAST(CAST((covar_pop(CASE WHEN log_population IS NOT NULL AND life_expectancy IS NOT NULL THEN log_population END, CASE WHEN log_population IS NOT NULL AND life_expectancy IS NOT NULL THEN life_expectancy END) / NULLIF(sqrt(var_pop(CASE WHEN log_population IS NOT NULL AND life_expectancy IS NOT NULL THEN log_population END) * var_pop(CASE WHEN log_population IS NOT NULL AND life_expectancy IS NOT NULL THEN life_expectancy END)), 0)) AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE AS pearson FROM v
UNION ALL
SELECT 'log_population' AS var_x, 'log_density' AS var_y, count(*) FILTER (WHERE log_population IS NOT NULL AND log_density IS NOT NULL) AS n,
  round(CAST(CAST((covar_pop(CASE WHEN log_population IS NOT NULL AND log_density IS NOT NULL THEN log_population END, CASE WHEN log_population IS NOT NULL AND log_density IS NOT NULL THEN log_density END) / NULLIF(sqrt(var_pop(CASE WHEN log_population IS NOT NULL AND log_density IS NOT NULL THEN log_population END) * var_pop(CASE WHEN log_population IS NOT NULL AND log_density IS NOT NULL THEN log_density END)), 0)) AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE AS pearson FROM v
UNION ALL
SELECT 'log_gnp_per_capita' AS var_x, 'life_expectancy' AS var_y, count(*) FILTER (WHERE log_gnp_per_capita IS NOT NULL AND life_expectancy IS NOT NULL) AS n,
  round(CAST(CAST((covar_pop(CASE WHEN log_gnp_per_capita IS NOT NULL AND life_expectancy IS NOT NULL THEN log_gnp_per_capita END, CASE WHEN log_gnp_per_capita IS NOT NULL AND life_expectancy IS NOT NULL THEN life_expectancy END) / NULLIF(sqrt(var_pop(CASE WHEN log_gnp_per_capita IS NOT NULL AND life_expectancy IS NOT NULL THEN log_gnp_per_capita END) * var_pop(CASE WHEN log_gnp_per_capita IS NOT NULL AND life_expectancy IS NOT NULL THEN life_expectancy END)), 0)) AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE AS pearson FROM v
UNION ALL
SELECT 'log_gnp_per_capita' AS var_x, 'log_density' AS var_y, count(*) FILTER (WHERE log_gnp_per_capita IS NOT NULL AND log_density IS NOT NULL) AS n,
  round(CAST(CAST((covar_pop(CASE WHEN log_gnp_per_capita IS NOT NULL AND log_density IS NOT NULL THEN log_gnp_per_capita END, CASE WHEN log_gnp_per_capita IS NOT NULL AND log_density IS NOT NULL THEN log_density END) / NULLIF(sqrt(var_pop(CASE WHEN log_gnp_per_capita IS NOT NULL AND log_density IS NOT NULL THEN log_gnp_per_capita END) * var_pop(CASE WHEN log_gnp_per_capita IS NOT NULL AND log_density IS NOT NULL THEN log_density END)), 0)) AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE AS pearson FROM v
UNION ALL
SELECT 'life_expectancy' AS var_x, 'log_density' AS var_y, count(*) FILTER (WHERE life_expectancy IS NOT NULL AND log_density IS NOT NULL) AS n,
  round(CAST(CAST((covar_pop(CASE WHEN life_expectancy IS NOT NULL AND log_density IS NOT NULL THEN life_expectancy END, CASE WHEN life_expectancy IS NOT NULL AND log_density IS NOT NULL THEN log_density END) / NULLIF(sqrt(var_pop(CASE WHEN life_expectancy IS NOT NULL AND log_density IS NOT NULL THEN life_expectancy END) * var_pop(CASE WHEN life_expectancy IS NOT NULL AND log_density IS NOT NULL THEN log_density END)), 0)) AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE AS pearson FROM v
