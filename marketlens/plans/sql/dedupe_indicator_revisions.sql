SELECT RevisionID, CountryCode, Indicator, Value, ReportedAt, LoadedAt, Source FROM (
  SELECT *, row_number() OVER (PARTITION BY RevisionID ORDER BY LoadedAt) AS rn FROM indicator_revision) x WHERE rn = 1
