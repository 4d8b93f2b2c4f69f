-- uses: country_year_mart
SELECT *
FROM (SELECT unnest(['region', 'gavi', 'world']) AS level,
             unnest([region, gavi, 'World']) AS label, *
      FROM country_year_mart)
WHERE per_infant IS NOT NULL AND label IS NOT NULL
