WITH v AS (SELECT r.* FROM indicator_revision r WHERE (CASE WHEN NOT EXISTS (SELECT 1 FROM country c WHERE c.Code = r.CountryCode) THEN 'unknown_country'
         WHEN r.Indicator IS NULL OR r.Indicator NOT IN ('Population', 'GNP', 'LifeExpectancy', 'SurfaceArea')
           THEN 'unknown_indicator'
         WHEN r.Value IS NULL THEN 'missing_value'
         WHEN r.Value < 0 THEN 'negative_value' END) IS NULL),
lv AS (
  SELECT CountryCode, Indicator, Value, ReportedAt, RevisionID FROM (
    SELECT *, row_number() OVER (PARTITION BY CountryCode, Indicator ORDER BY ReportedAt DESC, RevisionID DESC) AS rn
    FROM v) x WHERE rn = 1)
SELECT * FROM lv
