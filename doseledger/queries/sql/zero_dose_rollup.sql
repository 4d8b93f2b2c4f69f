-- uses: zero_dose_countries, country_dimension
SELECT year, level, region, gavi, count(*) AS n_countries, sum(zerodose) AS zerodose
FROM (SELECT year, zerodose, unnest(['region_gavi', 'region', 'gavi', 'world']) AS level,
             unnest([r, r, 'All', 'All']) AS region, unnest([g, 'All', g, 'All']) AS gavi
      FROM (SELECT year, zerodose, coalesce(region, 'Unknown') AS r, coalesce(gavi, 'Unknown') AS g
            FROM zero_dose_countries LEFT JOIN country_dimension USING (country_code)))
GROUP BY ALL
