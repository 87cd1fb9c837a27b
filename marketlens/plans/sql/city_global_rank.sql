SELECT ID, Population, row_number() OVER (ORDER BY Population, ID) AS row_num, count(*) OVER () AS n
FROM city WHERE Population IS NOT NULL
