SELECT 'vv_market_assessment' AS view_name, (SELECT count(*) FROM country WHERE Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL) AS row_count
UNION ALL SELECT 'vv_market_segmentation', (SELECT count(*) FROM country m WHERE Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL
  AND EXISTS (SELECT 1 FROM countrylanguage l WHERE l.CountryCode = m.Code))
UNION ALL SELECT 'vv_language_complexity', (SELECT count(*) FROM country WHERE Population > 0 AND GNP > 0 AND LifeExpectancy IS NOT NULL)
