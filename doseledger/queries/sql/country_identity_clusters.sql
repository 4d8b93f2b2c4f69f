WITH RECURSIVE names AS (
    SELECT DISTINCT country AS code, nullif(nameworken, '') AS name
    FROM spending WHERE country IS NOT NULL
), reach(origin, code) AS (
    SELECT code, code FROM names
    UNION
    SELECT origin, b.code FROM reach JOIN names a USING (code) JOIN names b ON b.name = a.name
)
SELECT origin AS country_code, min(code) AS cluster_code, count(DISTINCT code) AS n_codes,
       count(DISTINCT name) AS n_names
FROM reach JOIN names USING (code)
GROUP BY origin
