WITH v AS (SELECT r.* FROM indicator_revision r WHERE (CASE WHEN NOT EXISTS (SELECT 1 FROM country c WHERE c.Code = r.CountryCode) THEN 'unknown_country'
         WHEN r.Indicator IS NULL OR r.Indicator NOT IN ('Population', 'GNP', 'LifeExpectancy', 'SurfaceArea')
           THEN 'unknown_indicator'
         WHEN r.Value IS NULL THEN 'missing_value'
         WHEN r.Value < 0 THEN 'negative_value' END) IS NULL
       AND r.ReportedAt IS NOT NULL AND r.LoadedAt IS NOT NULL),
k AS (SELECT *, greatest(ReportedAt, LoadedAt) AS known FROM v),
bounds AS (
  SELECT min(year(known) + CASE WHEN known = date_trunc('year', known) THEN 0 ELSE 1 END) AS lo,
         max(year(known) + CASE WHEN known = date_trunc('year', known) THEN 0 ELSE 1 END) AS hi
  FROM k),
years AS (
  SELECT make_timestamptz(g.y, 1, 1, 0, 0, 0, 'UTC') AS "AsOf"
  FROM bounds, generate_series(bounds.lo, bounds.hi) AS g(y)),
seen AS (
  SELECT k.CountryCode, k.Indicator, y."AsOf", k.Value, k.ReportedAt, k.RevisionID,
         row_number() OVER (PARTITION BY k.CountryCode, k.Indicator, y."AsOf" ORDER BY k.ReportedAt DESC, k.RevisionID DESC) AS rn
  FROM k JOIN years y ON k.known <= y."AsOf")
SELECT CountryCode, Indicator, "AsOf", Value, ReportedAt, RevisionID FROM seen WHERE rn = 1
