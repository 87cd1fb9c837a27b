WITH r AS (SELECT ID, CountryCode, Population, row_number() OVER (ORDER BY Population, ID) AS rn, count(*) OVER () AS n
      FROM city WHERE Population IS NOT NULL),
q AS (SELECT (SELECT count(*) FROM city WHERE Population IS NOT NULL) AS n,
             max(CASE WHEN rn = floor(0.25 * n) THEN Population END) AS q1,
             max(CASE WHEN rn = floor(0.75 * n) THEN Population END) AS q3 FROM r)
SELECT ID, CountryCode, Population,
  CASE WHEN Population > q3 + 1.5 * (q3 - q1) THEN 'High Outlier' WHEN Population < q1 - 1.5 * (q3 - q1) THEN 'Low Outlier'
       ELSE 'Normal' END AS outlier_flag
FROM r, q
