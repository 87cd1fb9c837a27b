SELECT * FROM country WHERE Name IS NULL OR Code IS NULL OR Population IS NULL OR SurfaceArea IS NULL OR LifeExpectancy IS NULL OR GNP IS NULL OR Population < 0 OR SurfaceArea <= 0
