SELECT * FROM city WHERE Name IS NULL OR ID IS NULL OR Population IS NULL OR Population < 0
