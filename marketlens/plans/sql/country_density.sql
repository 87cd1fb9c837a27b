WITH d AS (
  SELECT Code, Name, Region, Population, SurfaceArea,
    (CASE WHEN CAST((SurfaceArea * 100) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((Population * 100) AS HUGEINT)) * sign(CAST((SurfaceArea * 100) AS HUGEINT)) * ((2 * abs(CAST((Population * 100) AS HUGEINT)) * 100 + abs(CAST((SurfaceArea * 100) AS HUGEINT))) // (2 * abs(CAST((SurfaceArea * 100) AS HUGEINT)))) / 100.0 END) AS population_density,
    CASE WHEN SurfaceArea > 0 AND Population >= 1000 * SurfaceArea THEN 'Extremely Dense'
         WHEN SurfaceArea > 0 AND Population >= 300 * SurfaceArea THEN 'Highly Accessible'
         WHEN SurfaceArea > 0 AND Population >= 100 * SurfaceArea THEN 'Moderately Accessible'
         ELSE 'Logistically Challenging' END AS accessibility_type
  FROM country WHERE Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL)
SELECT * FROM d
