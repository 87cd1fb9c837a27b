SELECT count(*) AS n FROM country c LEFT JOIN city ci ON c.Capital = ci.ID
