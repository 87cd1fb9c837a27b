WITH m AS (SELECT Code, Name, Region FROM country WHERE Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL),
prof AS (SELECT CountryCode, count(DISTINCT Language) AS langs, count(*) FILTER (WHERE IsOfficial = 'T') AS o, count(*) FILTER (WHERE IsOfficial = 'F') AS u FROM countrylanguage WHERE CountryCode IN (SELECT Code FROM country) GROUP BY CountryCode)
SELECT prof.CountryCode AS CountryCode, m.Name, m.Region, prof.langs AS language_count, prof.o AS official_language_count,
  CASE WHEN prof.langs > 0 THEN (CASE WHEN CAST((prof.langs) AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((prof.u) AS HUGEINT)) * sign(CAST((prof.langs) AS HUGEINT)) * ((2 * abs(CAST((prof.u) AS HUGEINT)) * 100 + abs(CAST((prof.langs) AS HUGEINT))) // (2 * abs(CAST((prof.langs) AS HUGEINT)))) / 100.0 END) END AS localization_risk,
  CASE WHEN prof.langs >= 8 THEN 'Extreme Diversity' WHEN prof.langs >= 4 THEN 'High Diversity' ELSE 'Low Diversity' END
    AS language_diversity_level,
  CASE WHEN prof.o >= 3 THEN 'Multi-official' WHEN prof.o = 1 THEN 'Single Official' ELSE '-' END
    AS official_language_structure
FROM m LEFT JOIN prof ON prof.CountryCode = m.Code
