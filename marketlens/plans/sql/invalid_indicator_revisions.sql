SELECT * FROM (
  SELECT r.*, CASE WHEN NOT EXISTS (SELECT 1 FROM country c WHERE c.Code = r.CountryCode) THEN 'unknown_country'
         WHEN r.Indicator IS NULL OR r.Indicator NOT IN ('Population', 'GNP', 'LifeExpectancy', 'SurfaceArea')
           THEN 'unknown_indicator'
         WHEN r.Value IS NULL THEN 'missing_value'
         WHEN r.Value < 0 THEN 'negative_value' END AS reason FROM indicator_revision r) x
WHERE reason IS NOT NULL
