WITH spelled AS (
  SELECT *, trim(nfc_normalize(Language), E' \t\r\n') AS lang, trim(nfc_normalize(CountryCode), E' \t\r\n') AS given,
         lower(trim(nfc_normalize(IsOfficial), E' \t\r\n')) AS official
  FROM countrylanguage),
codes AS (SELECT DISTINCT Code, lower(trim(nfc_normalize(Code), E' \t\r\n')) AS alike FROM country),
matched AS (
  SELECT *, lower(lang) AS lang_key,
         CASE WHEN CountryCode IN (SELECT Code FROM codes) THEN CountryCode
              WHEN (SELECT count(*) FROM codes WHERE alike = lower(given)) = 1 THEN (SELECT min(Code) FROM codes WHERE alike = lower(given)) END AS Code
  FROM spelled WHERE lang <> '' AND given <> ''),
usable AS (SELECT * FROM matched WHERE Code IS NOT NULL),
names AS (
  SELECT lang_key, lang, row_number() OVER (PARTITION BY lang_key ORDER BY count(*) DESC, encode(lang)) AS place
  FROM usable GROUP BY lang_key, lang)
SELECT u.Code AS CountryCode, any_value(n.lang) AS Language,
       CASE WHEN bool_or(official = 't') THEN 'T' WHEN bool_or(official = 'f') THEN 'F' END AS IsOfficial,
       max(Percentage) FILTER (Percentage BETWEEN 0 AND 100) AS Percentage
FROM usable u JOIN names n ON u.lang_key = n.lang_key AND n.place = 1
GROUP BY u.Code, u.lang_key
