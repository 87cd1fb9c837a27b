WITH r AS (
  SELECT l.Language, l.Percentage, c.Code, c.Name AS cname, c.Population AS pop
  FROM countrylanguage l JOIN country c ON l.CountryCode = c.Code),
g AS (
  SELECT Language, count(DISTINCT Code) AS country_count,
         CAST(sum(round(pop * Percentage, 0)) AS DECIMAL(38,0)) AS total_global_speakers,
         CAST(sum(CAST(Percentage * 10 AS BIGINT)) AS DOUBLE) / CAST(count(Percentage) * 10 AS DOUBLE) AS avg_perc_per_country,
         max(Percentage) AS max_perc_country
  FROM r GROUP BY Language),
lead AS (
  SELECT Language, cname FROM (
    SELECT Language, cname, row_number() OVER (PARTITION BY Language ORDER BY Percentage DESC, Code) AS rn
    FROM r WHERE Language IS NOT NULL AND Percentage IS NOT NULL) x WHERE rn = 1)
SELECT g.Language, country_count, total_global_speakers, avg_perc_per_country, max_perc_country,
  lead.cname AS CountryName,
  CASE WHEN country_count >= 15 AND avg_perc_per_country >= 10 THEN 'Global Reach'
       WHEN country_count >= 7 AND avg_perc_per_country >= 15 THEN 'Regional Powerhouse'
       ELSE 'Localized' END AS reach_category
FROM g LEFT JOIN lead ON lead.Language = g.Language
ORDER BY country_count DESC, g.Language ASC NULLS FIRST
LIMIT 100
