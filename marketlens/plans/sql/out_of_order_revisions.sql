WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY RevisionID ORDER BY LoadedAt) AS rn FROM indicator_revision) x
  WHERE rn = 1),
p AS (
  SELECT r.RevisionID, r.CountryCode, r.Indicator, r.ReportedAt, r.LoadedAt, s.RevisionID AS newer_revision_id,
         row_number() OVER (PARTITION BY r.RevisionID ORDER BY s.ReportedAt DESC, s.RevisionID DESC) AS k
  FROM d r JOIN d s ON s.CountryCode = r.CountryCode AND s.Indicator = r.Indicator
   AND s.ReportedAt > r.ReportedAt AND s.LoadedAt < r.LoadedAt)
SELECT RevisionID, CountryCode, Indicator, ReportedAt, LoadedAt, newer_revision_id FROM p WHERE k = 1
