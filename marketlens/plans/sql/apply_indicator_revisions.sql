WITH v AS (SELECT r.* FROM indicator_revision r WHERE (CASE WHEN NOT EXISTS (SELECT 1 FROM country c WHERE c.Code = r.CountryCode) THEN 'unknown_country'
         WHEN r.Indicator IS NULL OR r.Indicator NOT IN ('Population', 'GNP', 'LifeExpectancy', 'SurfaceArea')
           THEN 'unknown_indicator'
         WHEN r.Value IS NULL THEN 'missing_value'
         WHEN r.Value < 0 THEN 'negative_value'
         WHEN r.Indicator = 'Population' AND r.Value <> floor(r.Value) THEN 'fractional_population'
         WHEN r.Indicator = 'LifeExpectancy' AND round(r.Value, 1) >= 1000 THEN 'life_expectancy_out_of_range' END) IS NULL),
lv AS (
  SELECT CountryCode, Indicator, Value, ReportedAt, RevisionID FROM (
    SELECT *, row_number() OVER (PARTITION BY CountryCode, Indicator ORDER BY ReportedAt DESC, RevisionID DESC) AS rn
    FROM v) x WHERE rn = 1),
pv AS (
  SELECT CountryCode,
    max(CASE WHEN Indicator = 'Population' THEN Value END) AS np,
    max(CASE WHEN Indicator = 'GNP' THEN Value END) AS ng,
    max(CASE WHEN Indicator = 'LifeExpectancy' THEN Value END) AS nl,
    max(CASE WHEN Indicator = 'SurfaceArea' THEN Value END) AS ns
  FROM lv GROUP BY CountryCode),
country_r AS (
  SELECT c.* REPLACE (
    coalesce(CAST(pv.np AS BIGINT), c.Population) AS Population,
    coalesce(CAST(pv.ng AS DECIMAL(18,2)), c.GNP) AS GNP,
    coalesce(CAST(round(pv.nl, 1) AS DECIMAL(4,1)), c.LifeExpectancy) AS LifeExpectancy,
    coalesce(CAST(pv.ns AS DECIMAL(18,2)), c.SurfaceArea) AS SurfaceArea)
  FROM country c LEFT JOIN pv ON pv.CountryCode = c.Code)
SELECT * FROM country_r
