-- uses: country_year_mart
WITH banded AS (
    SELECT *, CASE WHEN gov_share IS NULL THEN 0 WHEN gov_share <= 0.2 THEN 1
                   WHEN gov_share <= 0.4 THEN 2 WHEN gov_share <= 0.6 THEN 3
                   WHEN gov_share <= 0.8 THEN 4 ELSE 5 END AS band
    FROM country_year_mart
), moves AS (
    SELECT coalesce(b.gavi, 'Unknown') AS gavi, b.year, a.band AS from_band, b.band AS to_band,
           count(*) AS n_countries
    FROM banded a JOIN banded b ON b.country_code = a.country_code AND b.year = a.year + 1
    GROUP BY ALL
)
SELECT *, n_countries / sum(n_countries) OVER (PARTITION BY gavi, year, from_band) AS probability
FROM moves
