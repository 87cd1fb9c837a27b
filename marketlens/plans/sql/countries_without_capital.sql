SELECT * FROM country WHERE Capital IS NULL
