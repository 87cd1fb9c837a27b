SELECT round(CAST(CAST((covar_pop(x, y) / NULLIF(sqrt(var_pop(x) * var_pop(y)), 0)) AS VARCHAR) AS DECIMAL(38,18)), 3)::DOUBLE AS pearson_correlation
FROM (SELECT ln(Population) AS x, CAST(LifeExpectancy AS DOUBLE) AS y FROM country WHERE Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL) s
