SELECT ID, rn AS row_num,
  CASE WHEN rn > 0.9 * n THEN 'Top' WHEN rn <= 0.1 * n THEN 'Bottom' ELSE 'Middle' END AS tier
FROM (SELECT ID, row_number() OVER (ORDER BY Population, ID) AS rn, count(*) OVER () AS n FROM city WHERE Population IS NOT NULL) r
